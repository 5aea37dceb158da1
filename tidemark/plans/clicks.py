"""Clickstream jobs over raw app click lines.

A good line is ``ts<TAB>channel<TAB>event uuid<TAB>behaviour`` with ``ts`` in
epoch ms.  Lines may carry carriage returns, use another separator, have the
wrong field count or a non-numeric time; such lines are quarantined with their
offset rather than failing the job.  Redelivered lines have new offsets and
count as separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import field, format_delimited, is_integer_text, split_fields, strip_carriage_returns
from tidemark.functions.time import format_millis
from tidemark.operators.joins import window_self_join
from tidemark.operators.lateness import ON_TIME, classify
from tidemark.session import scratch_dir
from tidemark.sources.tables import load

TAB = "\t"
MINUTE = 60_000
# The largest epoch milliseconds, either side of zero, that a timestamp can hold, less a day:
# the bounds of a window around a valid time are timestamps too.
LAST_MILLIS = 9_223_372_036_854_775 - 86_400_000
TOPIC = "behavior-window-counts"


def parse_lines(lines: DataFrame, delimiter: str = TAB, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed events with a ``valid`` flag; invalid lines have null fields. Columns in ``carried`` come along."""
    parts = split_fields(strip_carriage_returns("line"), delimiter)
    ts_text = field(parts, 1)
    fits = is_integer_text(ts_text) & ts_text.try_cast("bigint").between(-LAST_MILLIS, LAST_MILLIS)
    valid = (F.size(parts) == 4) & F.coalesce(fits, F.lit(False))
    ts = F.when(valid, ts_text.try_cast("bigint"))
    return lines.select(
        "offset",
        "ingest_time",
        valid.alias("valid"),
        ts.alias("ts"),
        F.timestamp_millis(ts).alias("event_time"),
        F.when(valid, field(parts, 2)).alias("channel"),
        F.when(valid, field(parts, 3)).alias("event_uuid"),
        F.when(valid, field(parts, 4)).alias("behavior"),
        *carried,
    )


def quarantine(lines: DataFrame, delimiter: str = TAB) -> DataFrame:
    """Invalid lines with their offset and original text."""
    return parse_lines(lines, delimiter, ("line",)).where("NOT valid").select("offset", "ingest_time", "line")


def parse_click_lines(
    spark: SparkSession, base: str, delimiter: str = TAB, quarantine_path: str | None = None
) -> DataFrame:
    """Every click line as a typed event or a flagged invalid line."""
    lines = load(spark, base, "click_lines")
    parsed = parse_lines(lines, delimiter)
    if quarantine_path:
        quarantine(lines, delimiter).write.parquet(quarantine_path)
    return parsed


def parsed_lines_sql(delim_sql: str = "chr(9)") -> str:
    return f"""
SELECT "offset", ingest_time, valid,
       CASE WHEN valid THEN TRY_CAST(f[1] AS BIGINT) END AS ts,
       CASE WHEN valid THEN epoch_ms(TRY_CAST(f[1] AS BIGINT)) END AS event_time,
       CASE WHEN valid THEN f[2] END AS channel,
       CASE WHEN valid THEN f[3] END AS event_uuid,
       CASE WHEN valid THEN f[4] END AS behavior
FROM (SELECT *, coalesce(len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                         AND TRY_CAST(f[1] AS BIGINT) BETWEEN -{LAST_MILLIS} AND {LAST_MILLIS}, false) AS valid
      FROM (SELECT "offset", ingest_time, string_split(replace(line, chr(13), ''), {delim_sql}) AS f
            FROM click_lines))
"""


PARSE_CLICK_LINES_SQL = parsed_lines_sql()


def parse_click_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """parse_click_lines with its quarantine written to a fresh scratch folder."""
    return parse_click_lines(spark, base, quarantine_path=scratch_dir(spark, "click-quarantine"))


def behavior_counts(
    parsed: DataFrame, size_ms: int = MINUTE, delay_ms: int = 5_000
) -> tuple[DataFrame, DataFrame]:
    """Kept-line counts per window, channel and behaviour, plus dropped lines.

    A valid line is dropped when an earlier valid line (by offset) already
    pushed the watermark (largest ts minus ``delay_ms``) to its window end
    minus 1 ms.  Returns (counts with result lines, dropped lines).
    """
    valid = parsed.where(F.col("valid"))
    labeled = classify(valid, "ts", ["offset"], size_ms, delay_ms)
    kept = labeled.where(F.col("status") == ON_TIME)
    counts = kept.groupBy("_ws", "channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))
    start = F.timestamp_millis("_ws")
    end = F.timestamp_millis(F.col("_ws") + F.lit(size_ms))
    out = counts.select(
        start.alias("win_start"),
        end.alias("win_end"),
        "channel",
        "behavior",
        "cnt",
        format_delimited([format_millis(start), format_millis(end), F.col("channel"), F.col("behavior"), F.col("cnt")]).alias("line"),
    )
    dropped = labeled.where(F.col("status") != ON_TIME).select("offset", "ts", "channel", "behavior")
    return out, dropped


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counts of kept click events per channel and behaviour, as tab lines."""
    return behavior_counts(parse_lines(load(spark, base, "click_lines")))[0]


def behavior_counts_sql(size: int = 60_000, delay: int = 5_000) -> str:
    return f"""
WITH v AS (SELECT * FROM ({PARSE_CLICK_LINES_SQL}) WHERE valid),
w AS (SELECT *, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
             ts - ((ts % {size}) + {size}) % {size} AS ws FROM v),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + {size} - 1),
c AS (SELECT ws, channel, behavior, count(*)::BIGINT AS cnt FROM k GROUP BY ALL)
SELECT epoch_ms(ws) AS win_start, epoch_ms(ws + {size}) AS win_end, channel, behavior, cnt,
       strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S.%g') || chr(9) || strftime(epoch_ms(ws + {size}), '%Y-%m-%d %H:%M:%S.%g')
       || chr(9) || channel || chr(9) || behavior || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM c
"""


CHANNEL_BEHAVIOR_COUNTS_SQL = behavior_counts_sql()


def topic_records(counts: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per result line: topic, null key, the line as value."""
    return counts.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("record_key"), F.col("line").alias("value")
    )


def kafka_window_records(spark: SparkSession, base: str, topic: str = TOPIC) -> DataFrame:
    """Behaviour count lines as records for a message topic."""
    return topic_records(channel_behavior_counts(spark, base), topic)


KAFKA_WINDOW_RECORDS_SQL = f"""
SELECT 'behavior-window-counts' AS topic, NULL::VARCHAR AS record_key, line AS value
FROM ({CHANNEL_BEHAVIOR_COUNTS_SQL})
"""

PAIR_COLUMNS = ["offset", "ts", "channel", "event_uuid", "behavior"]


def self_join_pairs(parsed: DataFrame, size_ms: int = 5_000, salt: int = 1) -> DataFrame:
    valid = parsed.where(F.col("valid"))
    return window_self_join(valid, ["behavior"], "ts", size_ms, PAIR_COLUMNS, salt=salt, salt_by="offset")


def behavior_window_self_join(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """All ordered pairs of valid lines with one behaviour in one five-second window."""
    return self_join_pairs(parse_lines(load(spark, base, "click_lines")), size_ms)


BEHAVIOR_WINDOW_SELF_JOIN_SQL = f"""
WITH v AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM ({PARSE_CLICK_LINES_SQL}) WHERE valid)
SELECT l."offset" AS l_offset, l.ts AS l_ts, l.channel AS l_channel, l.event_uuid AS l_event_uuid,
       l.behavior AS l_behavior, r."offset" AS r_offset, r.ts AS r_ts, r.channel AS r_channel,
       r.event_uuid AS r_event_uuid, r.behavior AS r_behavior
FROM v l JOIN v r ON l.behavior = r.behavior AND l.ws = r.ws
"""


def pair_counts(parsed: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Lines and self-join pairs per behaviour and window, without building pairs."""
    valid = parsed.where(F.col("valid"))
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_ms))
    counts = valid.groupBy("behavior", start.alias("_ws")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(
        "behavior",
        F.timestamp_millis("_ws").alias("win_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("win_end"),
        "lines",
        (F.col("lines") * F.col("lines")).alias("pairs"),
    )


def behavior_window_pair_counts(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    return pair_counts(parse_lines(load(spark, base, "click_lines")), size_ms)


BEHAVIOR_WINDOW_PAIR_COUNTS_SQL = f"""
WITH v AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM ({PARSE_CLICK_LINES_SQL}) WHERE valid)
SELECT behavior, epoch_ms(ws) AS win_start, epoch_ms(ws + 5000) AS win_end, count(*)::BIGINT AS lines,
       (count(*) * count(*))::BIGINT AS pairs
FROM v GROUP BY behavior, ws
"""
