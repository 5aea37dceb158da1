"""A store of clean click events, each kept once however often its line is delivered.

Events lie in one folder per UTC day of their time.  Deliveries of an event agree in that
time, so a batch is compared with the events of the days it names and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import field, split_fields, strip_carriage_returns
from tidemark.session import scratch_dir
from tidemark.sources.tables import load
from tidemark.streaming.jobs import arrival_replay, run_replay

FIRST_BAD_MILLIS = 253_402_300_800_000  # the year 10000
EVENT = ["ts", "channel", "event_uuid", "behavior"]
EVENT_SCHEMA = "first_offset long, ts long, channel string, event_uuid string, behavior string, day date, batch long"
QUARANTINE_SCHEMA = "offset long, line string, batch long"


def clean_lines(lines: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``offset``, ``line`` and the fields of each click line; ``ts`` is null if the line is invalid.

    Fields are separated by tabs, or by pipes in a line without any tab.  Columns in ``carried`` come along.
    """
    text = strip_carriage_returns("line")
    fields = F.when(F.contains(text, F.lit("\t")), split_fields(text, "\t")).otherwise(split_fields(text, "|"))
    cut = lines.select("offset", "line", *carried, fields.alias("_f"))
    part = lambda n: field(F.col("_f"), n)
    time = F.when((F.size("_f") == 4) & part(1).rlike("^[0-9]+\\z"), part(1).try_cast("bigint"))
    return cut.select(
        "offset", "line", F.when(time < FIRST_BAD_MILLIS, time).alias("ts"), F.lower(F.trim(part(2))).alias("channel"),
        part(3).alias("event_uuid"), F.upper(F.trim(part(4))).alias("behavior"), *carried,
    )


class ClickEventStore:
    """Events and invalid lines under ``root``; a stream started again there repeats neither."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tagged = clean_lines(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        path = f"{self.root}/quarantine/batch={batch_id}"
        tagged.where("ts IS NULL").select("offset", "line").write.mode("overwrite").parquet(path)
        day = F.to_date(F.timestamp_millis("ts")).alias("day")
        new = tagged.where("ts IS NOT NULL").groupBy(*EVENT, day, "batch").agg(F.min("offset").alias("first_offset"))
        if batch_id:
            # What this batch itself stored before a failure doesn't count: it is written again.
            stored = self._stored().where(F.col("batch") < batch_id)
            new = new.join(stored.select("day", *EVENT), ["day", *EVENT], "left_anti")
        (
            new.select("first_offset", *EVENT, "day", "batch")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(f"{self.root}/events")
        )

    def start(self, stream: DataFrame):
        return stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint").start()

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.root}/events")

    def events(self) -> DataFrame:
        return self._stored().select("first_offset", "ts", F.timestamp_millis("ts").alias("event_time"), *EVENT[1:])

    def quarantined(self) -> DataFrame:
        """``offset`` and ``line`` of every invalid line."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self.root}/quarantine").drop("batch")


def click_event_store(spark: SparkSession, base: str, slices: int = 2, stop_after: int | None = 1) -> DataFrame:
    """All stored click lines as events, from a stream in offset order that is stopped and restarted."""
    root = scratch_dir(spark, "click-events")
    feeder = arrival_replay(load(spark, base, "click_lines"), ["offset"], slices, f"{root}/input")
    run_replay(feeder, lambda stream: ClickEventStore(spark, f"{root}/store").start(stream), stop_after)
    return ClickEventStore(spark, f"{root}/store").events()


CLICK_EVENT_STORE_SQL = """
WITH c AS (SELECT "offset" AS o, replace(line, chr(13), '') AS l FROM click_lines),
f AS (SELECT o, string_split(l, CASE WHEN contains(l, chr(9)) THEN chr(9) ELSE '|' END) AS f FROM c),
v AS (SELECT o, TRY_CAST(f[1] AS BIGINT) AS ts, lower(trim(f[2], ' ')) AS channel, f[3] AS event_uuid, upper(trim(f[4], ' ')) AS behavior
      FROM f WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+'))
SELECT min(o) AS first_offset, ts, epoch_ms(ts) AS event_time, channel, event_uuid, behavior
FROM v WHERE ts < 253402300800000 GROUP BY ALL
"""
