"""Alerts for rides that don't end in time, raised and withdrawn as events arrive.

Spark's streaming aggregation keeps one small row per ride: its START and its earliest END.
Rides that a batch touches are stored by the time at which they are due.  Whether a ride is
alerted depends only on its row and on the clock, so a batch compares the alerts that should
stand with those that do.  It looks at the rides that fell due since the batch before, and at
the days of those that it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.changelog import fold_changelog
from tidemark.operators.joins import interval
from tidemark.plans.taxi import parse_trips, ride_events
from tidemark.session import scratch_dir
from tidemark.sources.tables import load
from tidemark.streaming.jobs import arrival_replay, run_replay
from tidemark.streaming.time_store import DAY, TimeStore, spans_of

LIMIT_MS = 7_200_000
MAX_DELAY_MS = 60_000
ALERT = ["ride_id", "taxi_id", "driver_id", "start_time", "due_time"]
ALERT_SCHEMA = "is_add boolean, ride_id long, taxi_id string, driver_id string, start_time timestamp, due_time timestamp"
RIDE_SCHEMA = "ride_id long, taxi_id string, driver_id string, start_time timestamp, due_time timestamp, in_time boolean, latest_ms long"


class RideAlertStream:
    """Changes (``is_add``) to the alerts on a stream of ride events.

    A ride is alerted once the latest event time, less ``max_delay_ms``, reaches its START plus
    ``limit_ms`` while no END up to then is known.  An END that arrives later but lies in time
    withdraws the alert.  Events of any other kind than START and END only move the clock.  Any
    event may be repeated; repeated STARTs of a ride are copies.
    """

    def __init__(self, spark: SparkSession, root: str, limit_ms: int = LIMIT_MS, max_delay_ms: int = MAX_DELAY_MS):
        self.spark, self.root, self.limit_ms, self.max_delay_ms = spark, root, limit_ms, max_delay_ms
        self.rides = TimeStore(spark, f"{root}/rides", StructType.fromDDL(RIDE_SCHEMA))
        self.alerts = TimeStore(spark, f"{root}/alerts", StructType.fromDDL(ALERT_SCHEMA))

    def start(self, events: DataFrame) -> StreamingQuery:
        start = F.struct("event_time", "taxi_id", "driver_id")
        rides = events.groupBy("ride_id").agg(
            F.min(F.when(F.col("kind") == "START", start)).alias("start"),
            F.min(F.when(F.col("kind") == "END", F.col("event_time"))).alias("end_time"),
            F.max(F.unix_millis("event_time")).alias("latest_ms"),
        )
        due = F.col("start.event_time") + interval(self.limit_ms)
        touched = rides.select(
            "ride_id", "start.taxi_id", "start.driver_id", F.col("start.event_time").alias("start_time"), due.alias("due_time"),
            F.coalesce(F.col("end_time") <= due, F.lit(False)).alias("in_time"), "latest_ms",
        )
        writer = touched.writeStream.outputMode("update").foreachBatch(self.process)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Rides without a START have no due time yet, but they move the clock.
        touched = self.rides.add(batch, F.coalesce(F.unix_millis("due_time"), F.col("latest_ms")), batch_id)
        before, now = self._clock(touched, batch_id)
        spans = set(spans_of(touched))
        if now is not None:
            spans |= {x for x in self.rides.spans(batch_id) if x <= now and (before is None or x + DAY > before)}
        # An END in time stays one, so a ride is open if all its rows say so.
        due = self.rides.read(spans, batch_id).where(F.unix_millis("due_time") <= F.lit(now).cast("long"))
        changes = due.groupBy(*ALERT).agg(F.bool_or("in_time").alias("_ended")).where("NOT _ended").select(*ALERT, F.lit(1).alias("_n"))
        if batch_id:
            standing = self.alerts.read(spans, batch_id - 1).select(*ALERT, F.when(F.col("is_add"), -1).otherwise(1).alias("_n"))
            changes = changes.unionByName(standing).groupBy(*ALERT).agg(F.sum("_n").alias("_n")).where("_n != 0")
        self.alerts.add(changes.withColumn("is_add", F.col("_n") > 0), F.unix_millis("due_time"), batch_id)

    def _clock(self, touched: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        """The clock before and after a batch, in milliseconds; null until there is an event."""
        read = self.spark.read.schema("ms long")
        before = read.parquet(f"{self.root}/clock/batch={batch_id - 1}").first()["ms"] if batch_id else None
        latest = F.max("latest_ms") - F.lit(self.max_delay_ms)
        path = f"{self.root}/clock/batch={batch_id}"
        touched.agg(F.greatest(latest, F.lit(before).cast("long")).alias("ms")).write.mode("overwrite").parquet(path)
        return before, read.parquet(path).first()["ms"]

    def changes(self) -> DataFrame:
        return self.alerts.read_all().select("is_add", *ALERT)


def replay_ride_alerts(
    events: DataFrame, order: tuple[str, ...] = ("ingest_time", "ride_id", "kind"), slices: int = 2, stop_after: int | None = 1,
    limit_ms: int = LIMIT_MS, max_delay_ms: int = MAX_DELAY_MS,
) -> DataFrame:
    """All changes to the alerts when stored ``events`` arrive in ``order`` and then end.

    At the end, the clock is moved past every due time, which alerts the rides still open.
    """
    spark = events.sparkSession
    root = scratch_dir(spark, "ride-alerts")
    latest = events.agg(F.max("event_time").alias("event_time"))
    end = latest.select(
        F.lit(None).cast("long").alias("ride_id"),
        F.lit("END OF INPUT").alias("kind"),
        (F.col("event_time") + F.make_dt_interval(secs=F.lit((limit_ms + max_delay_ms) / 1000 + 1))).alias("event_time"),
    )
    feeder = arrival_replay(events, list(order), slices, f"{root}/input")
    run_replay(feeder, lambda stream: RideAlertStream(spark, f"{root}/job", limit_ms, max_delay_ms).start(stream), stop_after, end)
    return RideAlertStream(spark, f"{root}/job", limit_ms, max_delay_ms).changes()


def long_ride_alerts(spark: SparkSession, base: str, limit_ms: int = LIMIT_MS, max_delay_ms: int = MAX_DELAY_MS) -> DataFrame:
    """Rides without an END within two hours, as alerted by a stream of the stored ride events.

    ``at_end`` marks the alerts that only the end of the input raised.
    """
    events = load(spark, base, "ride_event")
    alerts = fold_changelog(replay_ride_alerts(events, limit_ms=limit_ms, max_delay_ms=max_delay_ms), ALERT)
    clock = events.agg((F.unix_millis(F.max("event_time")) - max_delay_ms).alias("clock_ms"))
    return alerts.join(F.broadcast(clock)).select(*ALERT, (F.unix_millis("due_time") > F.col("clock_ms")).alias("at_end"))


def long_rides_stream(spark: SparkSession, base: str, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Rides of the stored trip lines that take over two hours, as alerted while their events pass by in time order."""
    # The replay reads its events several times, so lines are parsed once before it. They are stored with those that
    # aren't valid: a filter would be moved in front of the parser and split each line again for every field.
    path = f"{scratch_dir(spark, 'parsed-rides')}/trips"
    parse_trips(load(spark, base, "ride_csv")).drop("line").write.parquet(path)
    events = ride_events(spark.read.parquet(path)).select("ride_id", "kind", "event_time", "taxi_id", "driver_id")
    changes = replay_ride_alerts(events, ("event_time", "ride_id", "kind"), limit_ms=limit_ms)
    return fold_changelog(changes, ALERT).drop("due_time")


LONG_RIDE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ride_id, kind, event_time, taxi_id, driver_id FROM ride_event)
SELECT ride_id, taxi_id, driver_id, event_time AS start_time, event_time + INTERVAL 2 HOUR AS due_time,
       event_time + INTERVAL 2 HOUR > (SELECT max(event_time) FROM e) - INTERVAL 60 SECOND AS at_end
FROM e s WHERE kind = 'START' AND NOT EXISTS (
  SELECT 1 FROM e x WHERE x.kind = 'END' AND x.ride_id = s.ride_id AND x.event_time <= s.event_time + INTERVAL 2 HOUR)
"""
