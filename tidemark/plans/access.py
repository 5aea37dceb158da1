"""Page-view jobs over the page access stream and the pre-counted access table.

page_access rows are page views delivered at least once (exact copies happen),
in ingest order; ``access_time`` is the event time in epoch milliseconds.
Regions and user ids are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import classify, firings
from tidemark.operators.scan import number_rows
from tidemark.operators.sessions import sessionize
from tidemark.operators.watermarks import bounded_trace
from tidemark.operators.windows import windowed_agg
from tidemark.session import scratch_dir
from tidemark.sources.tables import load

ARRIVAL = ["ingest_time", "access_id"]
TWO_MINUTES = 120_000
HOUR = 3_600_000


def _timed(pa: DataFrame) -> DataFrame:
    return pa.where(F.col("region").isNotNull() & F.col("access_time").isNotNull()).withColumn(
        "_ts", F.timestamp_millis("access_time")
    )


def page_views(pa: DataFrame, size_ms: int = TWO_MINUTES, slide_ms: int | None = None) -> DataFrame:
    """Page views per region and window: region, win_start, win_end, pv."""
    return windowed_agg(
        _timed(pa), "_ts", size_ms, ["region"], [F.count(F.lit(1)).alias("pv")], slide_ms
    )


def region_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per region in two-minute tumbling windows (late rows included)."""
    return page_views(load(spark, base, "page_access"))


REGION_PAGE_VIEWS_SQL = """
SELECT region,
       epoch_ms(access_time - access_time % 120000) AS win_start,
       epoch_ms(access_time - access_time % 120000 + 120000) AS win_end,
       count(*)::BIGINT AS pv
FROM page_access
WHERE region IS NOT NULL AND access_time IS NOT NULL
GROUP BY ALL
"""


def region_page_views_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Page views per region in ten-minute windows sliding every five minutes."""
    return page_views(load(spark, base, "page_access"), 600_000, 300_000)


REGION_PAGE_VIEWS_SLIDING_SQL = """
SELECT region, epoch_ms(s) AS win_start, epoch_ms(s + 600000) AS win_end, count(*)::BIGINT AS pv
FROM (SELECT region, access_time - access_time % 300000 - k * 300000 AS s
      FROM page_access, (VALUES (0), (1)) v(k)
      WHERE region IS NOT NULL AND access_time IS NOT NULL)
GROUP BY ALL
"""


def visitors(pa: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """pv and distinct visitors per region and hour.

    The exact form counts distinct user ids through Spark's two-level distinct
    aggregation (shuffled by region, window and user), so a busy region is
    spread over tasks.  The approximate form keeps one HyperLogLog++ sketch per
    group, whose registers merge by maximum, so the estimate does not depend on
    partitioning or arrival order.
    """
    uv = (
        F.approx_count_distinct("user_id", rsd).alias("uv_approx")
        if approximate
        else F.count_distinct("user_id").alias("uv")
    )
    out = windowed_agg(_timed(pa), "_ts", HOUR, ["region"], [F.count(F.lit(1)).alias("pv"), uv])
    name = "uv_approx" if approximate else "uv"
    return out.withColumn(name, F.col(name).cast("bigint"))


def unique_visitors_per_region(spark: SparkSession, base: str) -> DataFrame:
    return visitors(load(spark, base, "page_access"))


UNIQUE_VISITORS_PER_REGION_SQL = """
SELECT region,
       epoch_ms(access_time - access_time % 3600000) AS win_start,
       epoch_ms(access_time - access_time % 3600000 + 3600000) AS win_end,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv
FROM page_access
WHERE region IS NOT NULL AND access_time IS NOT NULL
GROUP BY ALL
"""


def approx_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return visitors(load(spark, base, "page_access"), approximate=True)


def region_sessions(spark: SparkSession, base: str, gap_ms: int = 180_000) -> DataFrame:
    """Activity sessions per region, split by gaps of more than ``gap_ms``."""
    pa = load(spark, base, "page_access").where(
        F.col("region").isNotNull() & F.col("access_time").isNotNull()
    )
    return sessionize(pa, "region", "access_time", gap_ms)


def _sessions_sql(key: str, gap: int, extra: str = "") -> str:
    return f"""
WITH r AS (SELECT {key} AS k, access_time AS t, page_url FROM page_access
           WHERE {key} IS NOT NULL AND access_time IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY k ORDER BY t) <= {gap} THEN 0 ELSE 1 END AS nw
      FROM r),
s AS (SELECT *, sum(nw) OVER (PARTITION BY k ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT k AS {key}, epoch_ms(min(t)) AS session_start, epoch_ms(max(t) + {gap}) AS session_end,
       count(*)::BIGINT AS views{extra}
FROM s GROUP BY k, sid
"""


REGION_SESSIONS_SQL = _sessions_sql("region", 180_000)


def user_sessions(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Visitor sessions split by more than ``gap_ms`` of inactivity, with distinct pages."""
    pa = load(spark, base, "page_access").where(
        F.col("user_id").isNotNull() & F.col("access_time").isNotNull()
    )
    out = sessionize(pa, "user_id", "access_time", gap_ms, distinct_of="page_url")
    return out.withColumnRenamed("distinct", "pages")


USER_SESSIONS_SQL = _sessions_sql("user_id", 1_800_000, ", count(DISTINCT page_url)::BIGINT AS pages")


def chained_view_totals(spark: SparkSession, base: str, view: str = "region_page_views") -> DataFrame:
    """Register windowed page views as a view, then total them per region and day."""
    page_views(load(spark, base, "page_access")).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT region, to_date(win_start) AS day,
               CAST(sum(pv) AS BIGINT) AS pv_total, count(*) AS windows
        FROM {view}
        GROUP BY region, to_date(win_start)
        """
    )


CHAINED_VIEW_TOTALS_SQL = f"""
WITH v AS ({REGION_PAGE_VIEWS_SQL})
SELECT region, CAST(win_start AS DATE) AS day, sum(pv)::BIGINT AS pv_total, count(*)::BIGINT AS windows
FROM v GROUP BY ALL
"""


def bounded_watermark_trace(spark: SparkSession, base: str, delay_ms: int = 5_000) -> DataFrame:
    """Each access in arrival order with the watermark before and after it."""
    pa = load(spark, base, "page_access").select("access_id", "access_time", "ingest_time")
    out = bounded_trace(pa, ARRIVAL, "access_time", delay_ms)
    return out.select(
        F.col("arrival_no").cast("bigint"), "access_id", "access_time", "wm_before", "wm_after"
    )


BOUNDED_WATERMARK_TRACE_SQL = """
SELECT row_number() OVER (ORDER BY ingest_time, access_id) AS arrival_no, access_id, access_time,
       max(access_time) OVER (ORDER BY ingest_time, access_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm_before,
       max(access_time) OVER (ORDER BY ingest_time, access_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000 AS wm_after
FROM page_access
"""


def late_access_drops(
    spark: SparkSession,
    base: str,
    delay_ms: int = 5_000,
    size_ms: int = TWO_MINUTES,
    dropped_path: str | None = None,
) -> DataFrame:
    """Label each access on_time, dropped or no_time under a bounded watermark.

    With ``dropped_path`` the dropped rows are also written there as a side table.
    """
    pa = load(spark, base, "page_access").select("access_id", "access_time", "ingest_time")
    numbered = number_rows(pa, ARRIVAL, "arrival_no")
    labeled = classify(numbered, "access_time", ARRIVAL, size_ms, delay_ms)
    out = labeled.select(
        F.col("arrival_no").cast("bigint"),
        "access_id",
        F.timestamp_millis("_ws").alias("win_start"),
        F.coalesce(F.col("status"), F.lit("no_time")).alias("status"),
    )
    if dropped_path:
        out.where(F.col("status") == "dropped").write.parquet(dropped_path)
    return out


def late_access_drops_job(spark: SparkSession, base: str) -> DataFrame:
    """late_access_drops with the dropped rows written to a side table in a fresh scratch folder."""
    return late_access_drops(spark, base, dropped_path=scratch_dir(spark, "dropped-accesses"))


LATE_ACCESS_DROPS_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY ingest_time, access_id) AS arrival_no, access_id, access_time,
         max(access_time) OVER (ORDER BY ingest_time, access_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM page_access)
SELECT arrival_no, access_id, epoch_ms(access_time - access_time % 120000) AS win_start,
       CASE WHEN access_time IS NULL THEN 'no_time'
            WHEN wm IS NULL OR wm < access_time - access_time % 120000 + 120000 - 1 THEN 'on_time'
            ELSE 'dropped' END AS status
FROM r
"""


def region_late_refires(
    spark: SparkSession,
    base: str,
    size_ms: int = TWO_MINUTES,
    delay_ms: int = 5_000,
    lateness_ms: int = 60_000,
) -> DataFrame:
    """Firings of two-minute region windows with one minute of allowed lateness."""
    return region_late_refires_with_drops(spark, base, size_ms, delay_ms, lateness_ms)[0]


def region_late_refires_with_drops(
    spark: SparkSession, base: str, size_ms: int = TWO_MINUTES, delay_ms: int = 5_000,
    lateness_ms: int = 60_000,
) -> tuple[DataFrame, DataFrame]:
    """Firings plus dropped-row counts per region."""
    pa = load(spark, base, "page_access").where(
        F.col("region").isNotNull() & F.col("access_time").isNotNull()
    )
    return firings(pa, "region", "access_time", ARRIVAL, size_ms, delay_ms, lateness_ms)


def region_late_drops(spark: SparkSession, base: str) -> DataFrame:
    """Page accesses dropped per region by the two-minute windows with one
    minute of allowed lateness: rows that came too late even to refire."""
    return region_late_refires_with_drops(spark, base)[1]


def refire_sql(table: str, key: str, t: str, arrival: str, size: int, delay: int, lateness: int,
               where: str) -> str:
    """DuckDB statement of the firing model, evaluated row by row in arrival order."""
    return f"""
WITH r AS (
  SELECT {key} AS key, {t} AS t, row_number() OVER (ORDER BY {arrival}) AS arr FROM {table} WHERE {where}),
w AS (
  SELECT *, max(t) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
            max(t) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {delay} AS wm_after,
            t - t % {size} AS ws, t - t % {size} + {size} AS we
  FROM r),
c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < we - 1 THEN 'on'
                 WHEN wm < we - 1 + {lateness} THEN 're' ELSE 'drop' END AS st
  FROM w),
ontime AS (SELECT key, ws, we, count(*) AS size FROM c WHERE st = 'on' GROUP BY ALL),
trig AS (SELECT o.*, (SELECT min(arr) FROM w WHERE w.wm_after >= o.we - 1) AS trig FROM ontime o),
re AS (
  SELECT c.key, c.ws, c.we, c.arr AS trig,
         coalesce(o.size, 0) + row_number() OVER (PARTITION BY c.key, c.ws ORDER BY c.arr) AS size
  FROM c LEFT JOIN ontime o ON o.key = c.key AND o.ws = c.ws
  WHERE c.st = 're'),
f AS (
  SELECT key, ws, we, false AS is_refire, size, size AS new_rows, trig FROM trig
  UNION ALL
  SELECT key, ws, we, true AS is_refire, size, 1 AS new_rows, trig FROM re)
SELECT key,
       row_number() OVER (PARTITION BY key ORDER BY trig NULLS LAST, we, size)::BIGINT AS fire_seq,
       epoch_ms(ws) AS win_start, epoch_ms(we) AS win_end, is_refire, size::BIGINT AS size,
       sum(size) OVER (PARTITION BY key ORDER BY trig NULLS LAST, we, size
                       ROWS UNBOUNDED PRECEDING)::BIGINT AS fired_total,
       sum(new_rows) OVER (PARTITION BY key ORDER BY trig NULLS LAST, we, size
                           ROWS UNBOUNDED PRECEDING)::BIGINT AS event_total
FROM f
"""


REGION_LATE_REFIRES_SQL = refire_sql(
    "page_access", "region", "access_time", "ingest_time, access_id", 120_000, 5_000, 60_000,
    "region IS NOT NULL AND access_time IS NOT NULL",
)


def access_sums(ac: DataFrame, size_ms: int = 600_000, slide_ms: int = 300_000) -> DataFrame:
    rows = ac.withColumn("_ts", F.timestamp_millis("access_time"))
    out = windowed_agg(
        rows, "_ts", size_ms, [],
        [F.sum("access_count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")],
        slide_ms,
    )
    return out


def sliding_access_sums(spark: SparkSession, base: str) -> DataFrame:
    """Pre-counted accesses summed in ten-minute windows sliding every five minutes."""
    return access_sums(load(spark, base, "access_count"))


SLIDING_ACCESS_SUMS_SQL = """
SELECT epoch_ms(s) AS win_start, epoch_ms(s + 600000) AS win_end,
       sum(access_count)::BIGINT AS total, count(*)::BIGINT AS rows
FROM (SELECT access_count, access_time - access_time % 300000 - k * 300000 AS s
      FROM access_count, (VALUES (0), (1)) v(k))
GROUP BY s
"""


def arrival_slices(pa: DataFrame, slice_rows: int) -> DataFrame:
    """Number rows in arrival order and cut them into slices of ``slice_rows``."""
    numbered = number_rows(pa, ARRIVAL, "arrival_no")
    return numbered.select(
        F.col("arrival_no").cast("bigint"),
        (F.floor((F.col("arrival_no") - 1) / F.lit(slice_rows)) + 1).cast("bigint").alias("slice_no"),
        "access_id", "access_time", "region", "user_id", "page_url", "ingest_time",
    )


REPLAY_IN_ARRIVAL_ORDER_SQL = """
SELECT arrival_no, (arrival_no - 1) // 10000 + 1 AS slice_no,
       access_id, access_time, region, user_id, page_url, ingest_time
FROM (SELECT row_number() OVER (ORDER BY ingest_time, access_id) AS arrival_no, * FROM page_access)
"""


def drops_sql(table: str, key: str, t: str, arrival: str, size: int, delay: int, lateness: int, where: str) -> str:
    """DuckDB statement counting the rows the firing model drops, per key."""
    return f"""
WITH r AS (SELECT {key} AS key, {t} AS t, row_number() OVER (ORDER BY {arrival}) AS arr FROM {table} WHERE {where}),
w AS (SELECT *, max(t) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
             t - t % {size} + {size} AS we FROM r)
SELECT key, count(*)::BIGINT AS dropped FROM w WHERE wm >= we - 1 + {lateness} GROUP BY key
"""


REGION_LATE_DROPS_SQL = drops_sql(
    "page_access", "region", "access_time", "ingest_time, access_id", 120_000, 5_000, 60_000,
    "region IS NOT NULL AND access_time IS NOT NULL",
)
