"""Each taxi's working day, and where taxis wait for their next ride, from raw trip and fare lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.named import register_functions
from tidemark.operators.scan import Agg, running
from tidemark.plans.taxi import (
    CELL_CENTERS_SQL,
    FARES_TO_RECORDS_SQL,
    RIDE_START_CELLS_SQL,
    TRIPS_TO_RIDE_EVENTS_SQL,
    fares_of,
    parse_trips,
)
from tidemark.sources.tables import load

DAY_MS = 86_400_000


def covered_ms(spans: DataFrame, keys: list[str], start: str = "start_ms", end: str = "end_ms") -> DataFrame:
    """How long at least one of the spans [start, end) of each key lasts, as ``covered_ms``.

    In order of their starts, each span adds what lies behind the latest end before it.
    That end comes from a scan over ranges of the starts, so a busy key is spread over tasks.
    """
    ordered = running(spans, [start, end], {"_before": Agg("max", end, inclusive=False)}, partition_by=keys)
    added = F.greatest(F.col(end) - F.greatest(F.col(start), F.coalesce("_before", start)), F.lit(0))
    return ordered.groupBy(*keys).agg(F.sum(added).alias("covered_ms"))


def split_by_day(spans: DataFrame, start: str = "start_ms", end: str = "end_ms") -> DataFrame:
    """Spans [start, end) in epoch ms, cut at midnight (UTC), with the ``day`` of each part, in days since 1970."""
    first, last = F.floor(F.col(start) / DAY_MS), F.floor((F.col(end) - 1) / DAY_MS)
    begin = F.col("day") * DAY_MS
    return spans.withColumn("day", F.explode(F.sequence(first, last))).withColumns(
        {start: F.greatest(F.col(start), begin), end: F.least(F.col(end), begin + DAY_MS)}
    )


def taxi_days(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per taxi and day that a ride touches: rides begun, time occupied and takings.

    ``trips`` have ``ride_id``, ``taxi_id``, ``pickup`` and ``dropoff``; those that don't end after
    their start are left out.  ``fares`` have ``ride_id`` and ``total``.
    """
    rides = trips.where("dropoff > pickup").select(
        "ride_id", "taxi_id", F.unix_millis("pickup").alias("start_ms"), F.unix_millis("dropoff").alias("end_ms")
    )
    occupied = covered_ms(split_by_day(rides.drop("ride_id")), ["taxi_id", "day"])
    paid = fares.groupBy("ride_id").agg(F.sum(F.col("total").cast("decimal(20,2)")).alias("total"))
    begun = (
        rides.join(paid, "ride_id", "left")
        .groupBy("taxi_id", F.floor(F.col("start_ms") / DAY_MS).alias("day"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("total").alias("takings"))
        .withColumnsRenamed({"taxi_id": "_taxi", "day": "_day"})
    )
    same = F.col("taxi_id").eqNullSafe(F.col("_taxi")) & (F.col("day") == F.col("_day"))
    return occupied.join(begun, same, "left").select(
        "taxi_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.col("covered_ms").alias("occupied_ms"),
        F.coalesce("takings", F.lit(0)).cast("decimal(20,2)").alias("takings"),
    )


def taxi_day_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Working days of all taxis in the stored trip and fare lines."""
    return taxi_days(parse_trips(load(spark, base, "ride_csv")).where("valid"), fares_of(spark, base))


TAXI_DAY_SHEET_SQL = f"""
WITH r AS (SELECT ride_id, taxi_id, other_time AS s, event_time AS e FROM ({TRIPS_TO_RIDE_EVENTS_SQL})
           WHERE kind = 'END' AND event_time > other_time),
d AS (SELECT taxi_id, unnest(range(s::DATE::TIMESTAMP, e, INTERVAL 1 DAY)) AS day, s, e FROM r),
p AS (SELECT taxi_id, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM d),
m AS (SELECT *, max(e) OVER (PARTITION BY taxi_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b FROM p),
o AS (SELECT taxi_id, day, sum(greatest(epoch_ms(e) - epoch_ms(greatest(s, coalesce(b, s))), 0))::BIGINT AS ms FROM m GROUP BY ALL),
f AS (SELECT ride_id, sum(total) AS total FROM ({FARES_TO_RECORDS_SQL}) GROUP BY ride_id),
b AS (SELECT taxi_id, s::DATE AS day, count(*) AS rides, sum(total) AS takings FROM r LEFT JOIN f USING (ride_id) GROUP BY ALL)
SELECT o.taxi_id, o.day::DATE AS day, coalesce(b.rides, 0)::BIGINT AS rides, o.ms AS occupied_ms,
       coalesce(b.takings, 0)::DECIMAL(20,2) AS takings
FROM o LEFT JOIN b ON o.taxi_id IS NOT DISTINCT FROM b.taxi_id AND o.day::DATE = b.day
"""


def waits(trips: DataFrame) -> DataFrame:
    """When each taxi stands idle between rides: ``ride_id`` of the ride before, ``idle_from`` and ``next_start``.

    A taxi is idle from an end at which none of its rides is under way; of rides that end together, the
    smallest id counts.  Rides that don't end after their start are left out.  The latest end so far comes
    from a scan over ranges of the starts, so a busy taxi is spread over tasks.
    """
    rides = trips.where("dropoff > pickup").select("ride_id", "taxi_id", "pickup", "dropoff")
    end = F.struct("dropoff", (-F.col("ride_id")).alias("back"))
    ordered = running(rides, ["pickup", "dropoff", "ride_id"], {"last": Agg("max", end, inclusive=False)}, ["taxi_id"])
    return ordered.where("pickup > last.dropoff").select(
        (-F.col("last.back")).alias("ride_id"), F.col("last.dropoff").alias("idle_from"), F.col("pickup").alias("next_start")
    )


def cell_waits(trips: DataFrame) -> DataFrame:
    """How many waits begin in each grid cell, and their median length.

    Rides that leave the city's box have no cell, but keep their taxi busy.  A median needs one count
    for each length of a wait, which are whole seconds, not one for each wait.
    """
    register_functions(trips.sparkSession)
    return trips.sparkSession.sql(
        """
        SELECT cell, waits, median_wait_ms, cell_center_lon(cell) AS center_lon, cell_center_lat(cell) AS center_lat
        FROM (
          SELECT cell_id(end_lon, end_lat) AS cell, count(*) AS waits, median(time_diff_ms(next_start, idle_from)) AS median_wait_ms
          FROM {waits} JOIN {trips} USING (ride_id)
          WHERE in_city_box(start_lon, start_lat) AND in_city_box(end_lon, end_lat)
          GROUP BY cell_id(end_lon, end_lat)
        )
        """,
        waits=waits(trips),
        trips=trips,
    )


def taxi_waits_by_cell(spark: SparkSession, base: str) -> DataFrame:
    """:func:`cell_waits` of the stored trip lines."""
    return cell_waits(parse_trips(load(spark, base, "ride_csv")).where("valid"))


TAXI_WAITS_BY_CELL_SQL = f"""
WITH r AS (SELECT ride_id, taxi_id, other_time AS s, event_time AS e FROM ({TRIPS_TO_RIDE_EVENTS_SQL})
           WHERE kind = 'END' AND event_time > other_time),
d AS (SELECT taxi_id, e, min(ride_id) AS ride_id FROM r GROUP BY ALL),
i AS (SELECT * FROM d WHERE NOT EXISTS (
        SELECT 1 FROM r WHERE r.taxi_id IS NOT DISTINCT FROM d.taxi_id AND r.s <= d.e AND r.e > d.e)),
w AS (SELECT i.ride_id, min(epoch_ms(r.s) - epoch_ms(i.e)) AS ms
      FROM i JOIN r ON r.taxi_id IS NOT DISTINCT FROM i.taxi_id AND r.s > i.e GROUP BY i.ride_id),
c AS (SELECT end_cell AS cell, count(*) AS waits, median(ms)::DOUBLE AS median_wait_ms
      FROM w JOIN ({RIDE_START_CELLS_SQL}) USING (ride_id) GROUP BY end_cell)
SELECT cell, waits, median_wait_ms, center_lon, center_lat FROM c JOIN ({CELL_CENTERS_SQL}) USING (cell)
"""
