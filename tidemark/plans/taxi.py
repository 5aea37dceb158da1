"""Taxi trip preparation: raw CSV lines to a time-ordered ride event log.

Raw files are stored one text line per row (``path``, ``line_no``, ``line``).
Lines are numbered across all files in (path, line_no) order, headers included,
and that number is the ride id, so a ride and its fare (same file stem and
line) share it whatever the file splits.  Lines are split on commas with no
quoting; a line that does not fit is quarantined with its path, line number and
text.  Each valid trip gives a START and an END event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.geo import CityBox, GeoGrid
from tidemark.functions.text import field, is_decimal_text, is_integer_text, split_fields, strip_carriage_returns
from tidemark.functions.time import parse_datetime_strict, time_diff_ms
from tidemark.operators.scan import Agg, number_rows, running
from tidemark.operators.windows import windowed_agg
from tidemark.session import checkpoint_root, scratch_dir
from tidemark.sources.tables import load

HOUR = 3_600_000
BOX = CityBox()
GRID = GeoGrid()
EVENT_COLUMNS = [
    "ride_id", "kind", "event_time", "other_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passengers", "taxi_id", "driver_id",
]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total"]


def number_lines(raw: DataFrame, name: str = "line_id", block_lines: int = 1_000_000, most_sent: int = 2_000_000) -> DataFrame:
    """Gap-free line numbers across files, in (path, line_no) order.

    Lines are counted per file and block of ``block_lines``, and the counts of all earlier
    blocks are joined back.  Where a block's ``line_no`` has neither gaps nor repeats, that and
    ``line_no`` itself give the number, so texts stay where they are read; only lines of other
    blocks are sorted.  Up to ``most_sent`` blocks are sent to all tasks.
    """
    spots = raw.select("path", "line_no", F.floor(F.col("line_no") / block_lines).alias("_block"))
    counted = spots.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("line_no").alias("_distinct"),
        F.min("line_no").alias("_low"), F.max("line_no").alias("_high"),
    )
    dense = F.coalesce((F.col("_n") == F.col("_distinct")) & (F.col("_n") == F.col("_high") - F.col("_low") + 1), F.lit(False))
    blocks = running(counted, ["path", "_block"], {"_before": Agg("sum", "_n", inclusive=False)}).select(
        F.col("path").alias("_path"), F.col("_block").alias("_at"), "_low", "_before", dense.alias("_dense")
    )
    checkpoint_root(raw.sparkSession)
    blocks = blocks.checkpoint(eager=True)
    side = F.broadcast(blocks) if blocks.count() <= most_sent else blocks
    block = F.floor(F.col("line_no") / block_lines)
    placed = raw.join(side, F.col("path").eqNullSafe(F.col("_path")) & block.eqNullSafe(F.col("_at")))
    numbered = placed.where("_dense").select(*raw.columns, (F.col("_before") + F.col("line_no") - F.col("_low") + 1).alias(name))
    if blocks.where("NOT _dense").isEmpty():
        return numbered
    within = F.row_number().over(Window.partitionBy("_path", "_at").orderBy(F.col("line_no").asc_nulls_first()))
    return numbered.unionByName(placed.where("NOT _dense").select(*raw.columns, (F.col("_before") + within).alias(name)))


def number_raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw ride line with its global line number."""
    numbered = number_lines(load(spark, base, "ride_csv"))
    return numbered.select("path", "line_no", F.col("line_id").cast("bigint"))


NUMBER_RAW_LINES_SQL = """
SELECT path, line_no, row_number() OVER (ORDER BY path, line_no) AS line_id FROM ride_csv
"""


def _optional_decimal(text) -> F.Column:
    return (text == "") | is_decimal_text(text)


def parse_trips(raw: DataFrame) -> DataFrame:
    """Numbered trip lines with parsed fields and a ``valid`` flag."""
    numbered = number_lines(raw, "ride_id")
    f = split_fields(strip_carriage_returns("line"), ",")
    pick = numbered.select("ride_id", "path", "line_no", "line", f.alias("_f"))

    def g(n):
        return field(F.col("_f"), n)

    pickup, dropoff = parse_datetime_strict(g(6)), parse_datetime_strict(g(7))
    passengers_ok = (g(8) == "") | (is_integer_text(g(8)) & g(8).try_cast("int").isNotNull())
    valid = (F.size("_f") >= 14) & pickup.isNotNull() & dropoff.isNotNull() & passengers_ok
    for n in (11, 12, 13, 14):
        valid = valid & is_decimal_text(g(n))
    return pick.select(
        "ride_id", "path", "line_no", "line",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        pickup.alias("pickup"), dropoff.alias("dropoff"),
        g(11).try_cast("double").alias("start_lon"), g(12).try_cast("double").alias("start_lat"),
        g(13).try_cast("double").alias("end_lon"), g(14).try_cast("double").alias("end_lat"),
        F.when(g(8) != "", g(8).try_cast("int")).alias("passengers"),
        g(1).alias("taxi_id"), g(2).alias("driver_id"),
    )


def ride_events(trips: DataFrame) -> DataFrame:
    """START and END rows for each valid trip (no position yet)."""
    ok = trips.where(F.col("valid"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    start = F.struct(
        F.lit("START").alias("kind"), F.col("pickup").alias("event_time"), epoch.alias("other_time")
    )
    end = F.struct(
        F.lit("END").alias("kind"), F.col("dropoff").alias("event_time"), F.col("pickup").alias("other_time")
    )
    both = ok.select("*", F.explode(F.array(start, end)).alias("_e"))
    return both.select(
        "ride_id", "_e.kind", "_e.event_time", "_e.other_time", "start_lon", "start_lat", "end_lon", "end_lat",
        "passengers", "taxi_id", "driver_id",
    )


def order_events(events: DataFrame) -> DataFrame:
    """Add ``position`` 1..2m by event_time, other_time, ride_id, START before END."""
    keyed = events.withColumn("_kind_order", F.when(F.col("kind") == "START", 0).otherwise(1))
    numbered = number_rows(keyed, ["event_time", "other_time", "ride_id", "_kind_order"], "position")
    return numbered.select(*EVENT_COLUMNS, F.col("position").cast("bigint"))


def trips_to_ride_events(
    spark: SparkSession,
    base: str,
    events_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The time-ordered ride event log from raw trip lines.

    With ``events_path`` the log is also written as CSV files in position
    order; with ``quarantine_path`` invalid lines are written there.
    """
    trips = parse_trips(load(spark, base, "ride_csv"))
    out = order_events(ride_events(trips))
    if quarantine_path:
        trips.where(~F.col("valid")).select("path", "line_no", "line").write.parquet(
            quarantine_path
        )
    if events_path:
        write_event_log(out, events_path)
    return out


def trips_to_ride_events_job(spark: SparkSession, base: str) -> DataFrame:
    """trips_to_ride_events writing the CSV event log and the quarantine to a fresh scratch folder."""
    root = scratch_dir(spark, "ride-events")
    return trips_to_ride_events(spark, base, f"{root}/events", f"{root}/quarantine")


# Text keeps its blanks and quotes when it is written and read back.
CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_event_log(events: DataFrame, path: str) -> None:
    """Write events as CSV files whose order follows ``position``."""
    (
        events.repartitionByRange("position")
        .sortWithinPartitions("position")
        .drop("position")
        .write
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def _trips_sql() -> str:
    dt = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    dec = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"

    def ts(i):
        return f"CASE WHEN regexp_full_match(f[{i}], {dt}) THEN try_strptime(f[{i}], '%Y-%m-%d %H:%M:%S') END"

    return f"""
WITH n AS (SELECT row_number() OVER (ORDER BY path, line_no) AS ride_id,
                  string_split(replace(line, chr(13), ''), ',') AS f FROM ride_csv),
p AS (SELECT ride_id, f, {ts(6)} AS pickup, {ts(7)} AS dropoff FROM n),
v AS (SELECT * FROM p WHERE len(f) >= 14 AND pickup IS NOT NULL AND dropoff IS NOT NULL
        AND (f[8] = '' OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
        AND regexp_full_match(f[11], {dec}) AND regexp_full_match(f[12], {dec})
        AND regexp_full_match(f[13], {dec}) AND regexp_full_match(f[14], {dec})),
e AS (SELECT ride_id, k.kind,
             CASE WHEN k.kind = 'START' THEN pickup ELSE dropoff END AS event_time,
             CASE WHEN k.kind = 'START' THEN TIMESTAMP '1970-01-01 00:00:00' ELSE pickup END AS other_time,
             CAST(f[11] AS DOUBLE) AS start_lon, CAST(f[12] AS DOUBLE) AS start_lat,
             CAST(f[13] AS DOUBLE) AS end_lon, CAST(f[14] AS DOUBLE) AS end_lat,
             CASE WHEN f[8] = '' THEN NULL ELSE CAST(f[8] AS INTEGER) END AS passengers,
             f[1] AS taxi_id, f[2] AS driver_id, k.o AS kind_order
      FROM v, (VALUES ('START', 0), ('END', 1)) k(kind, o))
SELECT ride_id, kind, event_time, other_time, start_lon, start_lat, end_lon, end_lat, passengers, taxi_id,
       driver_id, row_number() OVER (ORDER BY event_time, other_time, ride_id, kind_order) AS position
FROM e
"""


TRIPS_TO_RIDE_EVENTS_SQL = _trips_sql()


def parse_fares(raw: DataFrame) -> DataFrame:
    numbered = number_lines(raw, "ride_id")
    f = split_fields(strip_carriage_returns("line"), ",")
    pick = numbered.select("ride_id", "path", "line_no", "line", f.alias("_f"))

    def g(n):
        return field(F.col("_f"), n)

    start = parse_datetime_strict(g(4))
    valid = (F.size("_f") >= 11) & start.isNotNull()
    for n in (9, 10, 11):
        valid = valid & _optional_decimal(g(n))

    def money(n):
        return F.when(g(n) != "", g(n).try_cast("decimal(10,2)"))

    return pick.select(
        "ride_id", "path", "line_no", "line", F.coalesce(valid, F.lit(False)).alias("valid"),
        g(1).alias("taxi_id"), g(2).alias("driver_id"), start.alias("start_time"), g(5).alias("payment_type"),
        money(9).alias("tip"), money(10).alias("tolls"), money(11).alias("total"),
    )


def fares_to_records(
    spark: SparkSession, base: str, records_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Fare records keyed by line number from raw fare lines."""
    fares = parse_fares(load(spark, base, "fare_csv"))
    out = fares.where(F.col("valid")).select(F.col("ride_id").cast("bigint"), *FARE_COLUMNS[1:])
    if quarantine_path:
        fares.where(~F.col("valid")).select("path", "line_no", "line").write.parquet(
            quarantine_path
        )
    if records_path:
        out.write.options(**CSV_OPTIONS).csv(records_path)
    return out


def fares_to_records_job(spark: SparkSession, base: str) -> DataFrame:
    """fares_to_records writing the CSV records and the quarantine to a fresh scratch folder."""
    root = scratch_dir(spark, "fare-records")
    return fares_to_records(spark, base, f"{root}/records", f"{root}/quarantine")


def _fares_sql() -> str:
    dt = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    dec = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"

    def ok(i):
        return f"(f[{i}] = '' OR regexp_full_match(f[{i}], {dec}))"

    def money(i):
        return f"CASE WHEN f[{i}] = '' THEN NULL ELSE TRY_CAST(f[{i}] AS DECIMAL(10,2)) END"

    return f"""
WITH n AS (SELECT row_number() OVER (ORDER BY path, line_no) AS ride_id,
                  string_split(replace(line, chr(13), ''), ',') AS f FROM fare_csv),
p AS (SELECT *, CASE WHEN regexp_full_match(f[4], {dt}) THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS st
      FROM n)
SELECT ride_id, f[1] AS taxi_id, f[2] AS driver_id, st AS start_time, f[5] AS payment_type,
       {money(9)} AS tip, {money(10)} AS tolls, {money(11)} AS total
FROM p WHERE len(f) >= 11 AND st IS NOT NULL AND {ok(9)} AND {ok(10)} AND {ok(11)}
"""


FARES_TO_RECORDS_SQL = _fares_sql()


def events_of(spark: SparkSession, base: str) -> DataFrame:
    return ride_events(parse_trips(load(spark, base, "ride_csv")))


def in_box(events: DataFrame, box: CityBox = BOX) -> DataFrame:
    """Events of rides whose start and end points both lie in the box.

    START and END rows carry the same coordinates, so the test needs no join.
    """
    return events.where(
        box.contains(F.col("start_lon"), F.col("start_lat")) & box.contains(F.col("end_lon"), F.col("end_lat"))
    )


def rides_in_city_box(spark: SparkSession, base: str) -> DataFrame:
    """START rows of rides that start and end inside the city's bounding box."""
    starts = in_box(events_of(spark, base)).where(F.col("kind") == "START")
    return starts.select(
        "ride_id", "taxi_id", F.col("event_time").alias("start_time"), "start_lon", "start_lat", "end_lon", "end_lat"
    )


BOX_SQL = ("start_lon BETWEEN -74.05 AND -73.7 AND end_lon BETWEEN -74.05 AND -73.7 "
           "AND start_lat BETWEEN 40.5 AND 41.0 AND end_lat BETWEEN 40.5 AND 41.0")

RIDES_IN_CITY_BOX_SQL = f"""
SELECT ride_id, taxi_id, event_time AS start_time, start_lon, start_lat, end_lon, end_lat
FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE kind = 'START' AND {BOX_SQL}
"""


def cells(events: DataFrame, grid: GeoGrid = GRID) -> DataFrame:
    return events.withColumn("start_cell", grid.cell_id(F.col("start_lon"), F.col("start_lat"))).withColumn(
        "end_cell", grid.cell_id(F.col("end_lon"), F.col("end_lat"))
    )


def ride_start_cells(spark: SparkSession, base: str) -> DataFrame:
    """Grid cells of each in-box ride's start and end; the area id equals the start cell."""
    starts = cells(in_box(events_of(spark, base)).where(F.col("kind") == "START"))
    return starts.select(
        "ride_id", "start_cell", "end_cell",
        GRID.area_id(F.col("start_lon"), F.col("start_lat")).alias("start_area"),
    )


def _cell_sql(lon: str, lat: str) -> str:
    return f"CAST(floor(({lon} - -74.05) / 0.0014) + floor((41.0 - {lat}) / 0.00125) * 250 AS INTEGER)"


RIDE_START_CELLS_SQL = f"""
SELECT ride_id, {_cell_sql('start_lon', 'start_lat')} AS start_cell, {_cell_sql('end_lon', 'end_lat')} AS end_cell,
       {_cell_sql('start_lon', 'start_lat')} AS start_area
FROM ({RIDES_IN_CITY_BOX_SQL})
"""


def with_center(df: DataFrame, cell: str, grid: GeoGrid = GRID) -> DataFrame:
    return df.withColumn("center_lon", grid.center_lon(F.col(cell))).withColumn(
        "center_lat", grid.center_lat(F.col(cell))
    )


def cell_centers(spark: SparkSession, base: str) -> DataFrame:
    """Centre longitude and latitude of every grid cell used by an in-box ride."""
    used = ride_start_cells(spark, base)
    ids = used.select(F.col("start_cell").alias("cell")).union(used.select(F.col("end_cell").alias("cell"))).distinct()
    return with_center(ids, "cell")


def _center_sql(cell: str) -> str:
    return (f"-74.05 + 0.0014 * ({cell} % 250) + 0.0014 / 2 AS center_lon, "
            f"41.0 - 0.00125 * ({cell} // 250) - 0.00125 / 2 AS center_lat")


CELL_CENTERS_SQL = f"""
WITH c AS (SELECT start_cell AS cell FROM ({RIDE_START_CELLS_SQL})
           UNION SELECT end_cell FROM ({RIDE_START_CELLS_SQL}))
SELECT cell, {_center_sql('cell')} FROM c
"""


def cell_hourly_counts(spark: SparkSession, base: str, size_ms: int = HOUR) -> DataFrame:
    """Departures (START at its start cell) and arrivals (END at its end cell) per cell and hour."""
    ev = cells(in_box(events_of(spark, base)))
    ev = ev.withColumn("cell", F.when(F.col("kind") == "START", F.col("start_cell")).otherwise(F.col("end_cell")))
    counts = windowed_agg(ev, "event_time", size_ms, ["kind", "cell"], [F.count(F.lit(1)).alias("cnt")])
    return with_center(counts, "cell")


CELL_HOURLY_COUNTS_SQL = f"""
WITH e AS (SELECT kind, event_time,
                  CASE WHEN kind = 'START' THEN {_cell_sql('start_lon', 'start_lat')}
                       ELSE {_cell_sql('end_lon', 'end_lat')} END AS cell,
                  epoch_us(event_time) // 1000 AS ms
           FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE {BOX_SQL}),
c AS (SELECT kind, cell, ms - ms % 3600000 AS ws, count(*)::BIGINT AS cnt FROM e GROUP BY ALL)
SELECT kind, cell, epoch_ms(ws) AS win_start, epoch_ms(ws + 3600000) AS win_end, cnt, {_center_sql('cell')}
FROM c
"""


def durations(events: DataFrame) -> DataFrame:
    ends = events.where(F.col("kind") == "END")
    return ends.select(
        "ride_id", "taxi_id", F.col("other_time").alias("start_time"),
        time_diff_ms("event_time", "other_time").alias("duration_ms"),
        "start_lon", "start_lat", "end_lon", "end_lat",
    )


def ride_durations(spark: SparkSession, base: str) -> DataFrame:
    """Milliseconds from each ride's start to its end (negative when reversed)."""
    return durations(events_of(spark, base)).select("ride_id", "taxi_id", "start_time", "duration_ms")


RIDE_DURATIONS_SQL = f"""
SELECT ride_id, taxi_id, other_time AS start_time,
       (epoch_ms(event_time) - epoch_ms(other_time))::BIGINT AS duration_ms
FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE kind = 'END'
"""


def cell_ride_durations(spark: SparkSession, base: str, size_ms: int = HOUR) -> DataFrame:
    """Ride count, mean and longest duration per start cell and hour of start."""
    d = in_box(durations(events_of(spark, base)))
    d = d.withColumn("start_cell", GRID.cell_id(F.col("start_lon"), F.col("start_lat")))
    return windowed_agg(
        d, "start_time", size_ms, ["start_cell"],
        [
            F.count(F.lit(1)).alias("rides"),
            F.avg(F.col("duration_ms").cast("double")).alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        ],
    )


CELL_RIDE_DURATIONS_SQL = f"""
WITH d AS (SELECT {_cell_sql('start_lon', 'start_lat')} AS start_cell, epoch_ms(other_time) AS ms,
                  (epoch_ms(event_time) - epoch_ms(other_time))::BIGINT AS duration_ms
           FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE kind = 'END' AND {BOX_SQL})
SELECT start_cell, epoch_ms(ms - ms % 3600000) AS win_start, epoch_ms(ms - ms % 3600000 + 3600000) AS win_end,
       count(*)::BIGINT AS rides, avg(duration_ms::DOUBLE) AS avg_duration_ms, max(duration_ms) AS max_duration_ms
FROM d GROUP BY ALL
"""


def long_rides(spark: SparkSession, base: str, limit_ms: int = 2 * HOUR) -> DataFrame:
    """START rows with no END within ``limit_ms`` after them (an END before the start counts as within)."""
    ev = events_of(spark, base)
    starts = ev.where(F.col("kind") == "START").alias("s")
    ends = ev.where(F.col("kind") == "END").select("ride_id", "event_time").alias("e")
    cond = (F.col("s.ride_id") == F.col("e.ride_id")) & (
        F.col("e.event_time") <= F.col("s.event_time") + F.expr(f"INTERVAL {limit_ms} MILLISECONDS")
    )
    missing = starts.join(ends, cond, "left_anti")
    return missing.select("ride_id", "taxi_id", "driver_id", F.col("event_time").alias("start_time"))


LONG_RIDES_SQL = f"""
WITH e AS ({TRIPS_TO_RIDE_EVENTS_SQL})
SELECT s.ride_id, s.taxi_id, s.driver_id, s.event_time AS start_time
FROM e s WHERE s.kind = 'START' AND NOT EXISTS (
  SELECT 1 FROM e x WHERE x.kind = 'END' AND x.ride_id = s.ride_id
    AND x.event_time <= s.event_time + INTERVAL 2 HOUR)
"""


def fares_of(spark: SparkSession, base: str) -> DataFrame:
    return parse_fares(load(spark, base, "fare_csv")).where(F.col("valid"))


def ride_fare_join(spark: SparkSession, base: str) -> DataFrame:
    """Each ride's END row with its fare, and whether taxi, driver and start agree."""
    ends = events_of(spark, base).where(F.col("kind") == "END").alias("r")
    fares = fares_of(spark, base).alias("f")
    joined = ends.join(fares, F.col("r.ride_id") == F.col("f.ride_id"))
    agree = (
        (F.col("f.taxi_id") == F.col("r.taxi_id"))
        & (F.col("f.driver_id") == F.col("r.driver_id"))
        & (F.col("f.start_time") == F.col("r.other_time"))
    )
    return joined.select(
        F.col("r.ride_id").alias("ride_id"), F.col("r.taxi_id").alias("taxi_id"),
        F.col("r.driver_id").alias("driver_id"), F.col("r.other_time").alias("start_time"),
        F.col("r.event_time").alias("end_time"), time_diff_ms("r.event_time", "r.other_time").alias("duration_ms"),
        F.col("r.passengers").alias("passengers"), F.col("f.payment_type").alias("payment_type"),
        F.col("f.tip").alias("tip"), F.col("f.total").alias("total"),
        F.coalesce(agree, F.lit(False)).alias("consistent"),
    )


RIDE_FARE_JOIN_SQL = f"""
SELECT r.ride_id, r.taxi_id, r.driver_id, r.other_time AS start_time, r.event_time AS end_time,
       (epoch_ms(r.event_time) - epoch_ms(r.other_time))::BIGINT AS duration_ms, r.passengers,
       f.payment_type, f.tip, f.total,
       coalesce(f.taxi_id = r.taxi_id AND f.driver_id = r.driver_id AND f.start_time = r.other_time, false)
         AS consistent
FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) r JOIN ({FARES_TO_RECORDS_SQL}) f ON r.ride_id = f.ride_id
WHERE r.kind = 'END'
"""


def hourly_tips(fares: DataFrame, size_ms: int = HOUR) -> DataFrame:
    """Tips per driver and hour, with the hour's top driver flagged.

    The top driver is found by two small aggregations per hour (largest total,
    then the smallest driver id holding it) joined back, not by a window over
    all drivers of an hour.
    """
    tips = windowed_agg(
        fares, "start_time", size_ms, ["driver_id"],
        [F.coalesce(F.sum("tip"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("tips")],
    )
    best = tips.groupBy("win_start").agg(F.max("tips").alias("_best"))
    top = (
        tips.join(best, "win_start")
        .where(F.col("tips") == F.col("_best"))
        .groupBy("win_start")
        .agg(F.min("driver_id").alias("_top"))
    )
    flagged = tips.join(top, "win_start", "left")
    return flagged.select(
        "driver_id", "win_start", "win_end", "tips",
        F.coalesce(F.col("driver_id") == F.col("_top"), F.lit(False)).alias("is_top"),
    )


def driver_hourly_tips(spark: SparkSession, base: str) -> DataFrame:
    return hourly_tips(fares_of(spark, base))


DRIVER_HOURLY_TIPS_SQL = f"""
WITH f AS (SELECT driver_id, tip, epoch_ms(start_time) AS ms FROM ({FARES_TO_RECORDS_SQL})),
t AS (SELECT driver_id, ms - ms % 3600000 AS ws, coalesce(sum(tip), 0)::DECIMAL(20,2) AS tips FROM f GROUP BY ALL)
SELECT driver_id, epoch_ms(ws) AS win_start, epoch_ms(ws + 3600000) AS win_end, tips,
       row_number() OVER (PARTITION BY ws ORDER BY tips DESC, driver_id) = 1 AS is_top
FROM t
"""


RIDE_EVENT_TABLE_SQL = f"""
SELECT ride_id, kind, event_time, other_time, start_lon, start_lat, end_lon, end_lat, passengers, taxi_id,
       driver_id
FROM ({TRIPS_TO_RIDE_EVENTS_SQL})
"""


def cell_pair_flows(spark: SparkSession, base: str, size_ms: int = HOUR) -> DataFrame:
    """Rides per (start cell, end cell) and hour of departure, for in-box rides:
    the origin-destination flows between grid cells."""
    starts = cells(in_box(events_of(spark, base)).where(F.col("kind") == "START"))
    return windowed_agg(
        starts, "event_time", size_ms, ["start_cell", "end_cell"],
        [F.count(F.lit(1)).alias("rides"), F.sum(F.coalesce("passengers", F.lit(0))).cast("bigint").alias("passengers")],
    )


CELL_PAIR_FLOWS_SQL = f"""
WITH s AS (SELECT {_cell_sql('start_lon', 'start_lat')} AS start_cell, {_cell_sql('end_lon', 'end_lat')} AS end_cell,
                  epoch_us(event_time) // 1000 AS ms, passengers
           FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE kind = 'START' AND {BOX_SQL})
SELECT start_cell, end_cell, epoch_ms(ms - ms % 3600000) AS win_start, epoch_ms(ms - ms % 3600000 + 3600000) AS win_end,
       count(*)::BIGINT AS rides, sum(coalesce(passengers, 0))::BIGINT AS passengers
FROM s GROUP BY ALL
"""


def driver_shifts(spark: SparkSession, base: str, off_duty_ms: int = 4 * HOUR) -> DataFrame:
    """Each driver's work shifts: runs of ride starts separated by more than
    ``off_duty_ms``; the shift ends ``off_duty_ms`` after its last start."""
    from tidemark.operators.sessions import sessionize

    starts = events_of(spark, base).where((F.col("kind") == "START") & F.col("driver_id").isNotNull())
    timed = starts.withColumn("_t", F.unix_millis("event_time"))
    shifts = sessionize(timed, "driver_id", "_t", off_duty_ms, chunk_ms=6 * HOUR, distinct_of="taxi_id")
    return shifts.select(
        "driver_id", F.col("session_start").alias("shift_start"), F.col("session_end").alias("shift_end"),
        F.col("views").alias("rides"), F.col("distinct").alias("taxis"),
    )


DRIVER_SHIFTS_SQL = f"""
WITH r AS (SELECT driver_id AS k, epoch_ms(event_time) AS t, taxi_id
           FROM ({TRIPS_TO_RIDE_EVENTS_SQL}) WHERE kind = 'START' AND driver_id IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY k ORDER BY t) <= 14400000 THEN 0 ELSE 1 END AS nw FROM r),
s AS (SELECT *, sum(nw) OVER (PARTITION BY k ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT k AS driver_id, epoch_ms(min(t)) AS shift_start, epoch_ms(max(t) + 14400000) AS shift_end,
       count(*)::BIGINT AS rides, count(DISTINCT taxi_id)::BIGINT AS taxis
FROM s GROUP BY k, sid
"""


def fare_tip_ratio_per_cell(spark: SparkSession, base: str, size_ms: int = HOUR) -> DataFrame:
    """Tips as a share of fare totals, per start cell and hour of rides inside the city's box.

    The share is that of the sums, so dear rides count for more.  Fares without a tip or a total
    are left out.  Both inputs keep the columns that are needed before they meet by ride id.
    """
    starts = cells(in_box(events_of(spark, base)).where(F.col("kind") == "START"))
    rides = starts.select("ride_id", F.col("event_time").alias("start_time"), "start_cell")
    fares = fares_of(spark, base).where("tip IS NOT NULL AND total IS NOT NULL").select("ride_id", "tip", "total")
    sums = [F.count(F.lit(1)).alias("rides"), *[F.sum(x).cast("decimal(20,2)").alias(y) for x, y in (("tip", "tips"), ("total", "total"))]]
    found = windowed_agg(rides.join(fares, "ride_id"), "start_time", size_ms, ["start_cell"], sums)
    total = F.col("total").cast("double")
    return found.withColumn("tip_ratio", F.when(total != 0, F.col("tips").cast("double") / total))


FARE_TIP_RATIO_PER_CELL_SQL = f"""
WITH p AS (SELECT start_cell, epoch_ms(start_time) AS ms, tip, total
           FROM ({RIDE_START_CELLS_SQL}) JOIN ({RIDES_IN_CITY_BOX_SQL}) USING (ride_id)
           JOIN (SELECT ride_id, tip, total FROM ({FARES_TO_RECORDS_SQL})) USING (ride_id)
           WHERE tip IS NOT NULL AND total IS NOT NULL),
g AS (SELECT start_cell, ms - ((ms % 3600000) + 3600000) % 3600000 AS ws, count(*)::BIGINT AS rides,
             sum(tip)::DECIMAL(20,2) AS tips, sum(total)::DECIMAL(20,2) AS total FROM p GROUP BY ALL)
SELECT start_cell, epoch_ms(ws) AS win_start, epoch_ms(ws + 3600000) AS win_end, rides, tips, total,
       CASE WHEN total <> 0 THEN tips::DOUBLE / total::DOUBLE END AS tip_ratio
FROM g
"""
