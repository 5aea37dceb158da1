"""How long each event stream has to be waited for, from the order in which its rows arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running
from tidemark.session import checkpoint_root
from tidemark.sources.tables import load
from tidemark.streaming.click_store import clean_lines

#: The event time of each stream's table.
EVENT_TIMES = {
    "page_access": "access_time",
    "access_count": "access_time",
    "click_lines": "ts",
    "keyed_event": "rt",
    "trade_order": "order_time",
    "payment": "pay_time",
    "ride_event": "event_time",
}
KEEP_PERMILLE = (900, 990, 999, 1000)


def arrivals(rows: DataFrame, stream: str, event_time: str) -> DataFrame:
    """Rows in the form that :func:`delays` takes; the first column, then ``kind``, settles ties of arrival."""
    first, types = rows.columns[0], dict(rows.dtypes)
    text = F.col(first) if types[first] == "string" else F.col("kind") if "kind" in types else F.lit(None)
    number = F.lit(None) if types[first] == "string" else F.col(first)
    time = F.unix_millis(event_time) if types[event_time] == "timestamp" else F.col(event_time)
    return rows.select(
        F.lit(stream).alias("stream"), "ingest_time", number.cast("long").alias("number"), text.cast("string").alias("text"), time.alias("t")
    ).where("t IS NOT NULL")


def delays(rows: DataFrame, keep_permille: tuple[int, ...] = KEEP_PERMILLE) -> DataFrame:
    """The smallest watermark delay with which each share of a stream's rows is on time.

    A row lags by how far its time lies below the latest one that arrived before it.  Both the latest
    times and the running counts of lags come from scans over ranges, so a large stream is spread over tasks.
    """
    checkpoint_root(rows.sparkSession)
    seen = running(rows, ["ingest_time", "number", "text", "t"], {"latest": Agg("max", "t", inclusive=False)}, ["stream"])
    lag = F.greatest(F.col("latest") - F.col("t"), F.lit(0)).alias("lag")
    counts = seen.groupBy("stream", lag).agg(F.count("*").alias("n")).checkpoint()
    sizes = counts.groupBy("stream").agg(F.sum("n").alias("row_count"))
    shares = F.explode(F.array(*map(F.lit, keep_permille))).alias("keep_permille")
    upto = running(counts, ["lag"], {"upto": Agg("sum", "n")}, ["stream"])
    return (
        upto.join(sizes, "stream")
        .select("*", shares)
        .where("upto * 1000 >= keep_permille * row_count")
        .groupBy("stream", "keep_permille", "row_count")
        .agg(F.min("lag").alias("delay_ms"))
    )


def stream_delay_report(spark: SparkSession, base: str) -> DataFrame:
    """:func:`delays` of all stored event streams; exact copies of a row count once."""
    tables = {name: load(spark, base, name).distinct() for name in EVENT_TIMES}
    tables["click_lines"] = clean_lines(tables["click_lines"], ("ingest_time",))
    return delays(reduce(DataFrame.unionByName, [arrivals(rows, name, EVENT_TIMES[name]) for name, rows in tables.items()]))


STREAM_DELAY_REPORT_SQL = """
WITH f AS (SELECT "offset" AS o, ingest_time, replace(line, chr(13), '') AS l FROM (SELECT DISTINCT * FROM click_lines)),
c AS (SELECT o, ingest_time, string_split(l, CASE WHEN contains(l, chr(9)) THEN chr(9) ELSE '|' END) AS f FROM f),
r AS (
  SELECT 'page_access' AS stream, ingest_time, access_id AS number, '' AS text, access_time AS t FROM (SELECT DISTINCT * FROM page_access)
  UNION ALL SELECT 'access_count', ingest_time, row_id, '', access_time FROM (SELECT DISTINCT * FROM access_count)
  UNION ALL SELECT 'click_lines', ingest_time, o, '', TRY_CAST(f[1] AS BIGINT) FROM c
            WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) < 253402300800000
  UNION ALL SELECT 'keyed_event', ingest_time, ev_id, '', rt FROM (SELECT DISTINCT * FROM keyed_event)
  UNION ALL SELECT 'trade_order', ingest_time, 0, order_id, epoch_ms(order_time) FROM (SELECT DISTINCT * FROM trade_order)
  UNION ALL SELECT 'payment', ingest_time, pay_id, '', epoch_ms(pay_time) FROM (SELECT DISTINCT * FROM payment)
  UNION ALL SELECT 'ride_event', ingest_time, ride_id, kind, epoch_ms(event_time) FROM (SELECT DISTINCT * FROM ride_event)
), g AS (
  SELECT stream, greatest(coalesce(max(t) OVER w, t) - t, 0) AS lag FROM r WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY stream ORDER BY ingest_time NULLS FIRST, number NULLS FIRST, text NULLS FIRST, t
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), n AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY lag) AS place, count(*) OVER (PARTITION BY stream) AS row_count FROM g)
SELECT stream, k::INT AS keep_permille, row_count, lag AS delay_ms
FROM n, (SELECT unnest([900, 990, 999, 1000]) AS k) WHERE place = (k * row_count + 999) // 1000
"""
