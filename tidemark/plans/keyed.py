"""Jobs over two keyed event streams (left ``L`` and right ``R`` in one table).

``rt`` is the event time in epoch ms; arrival order is ``ingest_time`` then
``ev_id``.  One key is much busier than the rest, so band joins bucket by time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.custom import apply_per_window_batches
from tidemark.operators.joins import band_join
from tidemark.operators.lateness import firings
from tidemark.operators.watermarks import punctuated_trace
from tidemark.operators.windows import windowed_agg
from tidemark.sources.tables import load

ARRIVAL = ["ingest_time", "ev_id"]


def sides(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["key", "ev_id", "tag", "rt"]
    left = events.where(F.col("side") == "L").select(
        "key", *[F.col(c).alias(f"l_{c}") for c in cols[1:]]
    )
    right = events.where(F.col("side") == "R").select(
        "key", *[F.col(c).alias(f"r_{c}") for c in cols[1:]]
    )
    return left, right


def band_pairs(events: DataFrame, band_ms: int = 3_000) -> DataFrame:
    left, right = sides(events)
    pairs = band_join(left, right, "key", "l_rt", "r_rt", -band_ms, band_ms)
    return pairs.select("key", "l_ev_id", "l_tag", "l_rt", "r_ev_id", "r_tag", "r_rt")


def band_join_pairs(spark: SparkSession, base: str, band_ms: int = 3_000) -> DataFrame:
    """Left/right pairs of one key within ``band_ms`` either way, ends inclusive."""
    return band_pairs(load(spark, base, "keyed_event"), band_ms)


BAND_JOIN_PAIRS_SQL = """
SELECT l.key, l.ev_id AS l_ev_id, l.tag AS l_tag, l.rt AS l_rt, r.ev_id AS r_ev_id, r.tag AS r_tag, r.rt AS r_rt
FROM keyed_event l JOIN keyed_event r
  ON l.key = r.key AND l.rt BETWEEN r.rt - 3000 AND r.rt + 3000
WHERE l.side = 'L' AND r.side = 'R'
"""


def band_join_window_counts(
    spark: SparkSession, base: str, band_ms: int = 3_000, size_ms: int = 4_000
) -> DataFrame:
    """Band-join pairs counted per key in tumbling windows of the right time."""
    pairs = band_pairs(load(spark, base, "keyed_event"), band_ms).withColumn(
        "_ts", F.timestamp_millis("r_rt")
    )
    return windowed_agg(pairs, "_ts", size_ms, ["key"], [F.count(F.lit(1)).alias("cnt")])


BAND_JOIN_WINDOW_COUNTS_SQL = f"""
SELECT key, epoch_ms(r_rt - r_rt % 4000) AS win_start, epoch_ms(r_rt - r_rt % 4000 + 4000) AS win_end,
       count(*)::BIGINT AS cnt
FROM ({BAND_JOIN_PAIRS_SQL}) GROUP BY ALL
"""


def punctuated_watermark_trace(spark: SparkSession, base: str) -> DataFrame:
    """Each event's punctuated watermark (largest time so far minus 1 ms)."""
    ev = load(spark, base, "keyed_event").select("ev_id", "rt", "ingest_time")
    return punctuated_trace(ev, ARRIVAL, "rt").select("ev_id", "rt", "wm_after", "behind")


PUNCTUATED_WATERMARK_TRACE_SQL = """
SELECT ev_id, rt,
       max(rt) OVER (ORDER BY ingest_time, ev_id ROWS UNBOUNDED PRECEDING) - 1 AS wm_after,
       coalesce(rt - 1 < max(rt) OVER (ORDER BY ingest_time, ev_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, false) AS behind
FROM keyed_event
"""


def late_refire_totals(
    spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000
) -> DataFrame:
    """Ten-second windows per key with allowed lateness; firings with running totals."""
    return late_refire_totals_with_drops(spark, base, size_ms, delay_ms, lateness_ms)[0]


def late_refire_totals_with_drops(
    spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000
) -> tuple[DataFrame, DataFrame]:
    ev = load(spark, base, "keyed_event").where(F.col("key").isNotNull())
    return firings(ev, "key", "rt", ARRIVAL, size_ms, delay_ms, lateness_ms)


def keyed_late_drops(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events dropped per key by the ten-second windows with 5 s lateness."""
    return late_refire_totals_with_drops(spark, base)[1]


def _late_refire_sql() -> str:
    from tidemark.plans.access import refire_sql

    return refire_sql("keyed_event", "key", "rt", "ingest_time, ev_id", 10_000, 3_000, 5_000, "key IS NOT NULL")


LATE_REFIRE_TOTALS_SQL = _late_refire_sql()


def _drops_sql() -> str:
    from tidemark.plans.access import drops_sql

    return drops_sql("keyed_event", "key", "rt", "ingest_time, ev_id", 10_000, 3_000, 5_000, "key IS NOT NULL")


KEYED_LATE_DROPS_SQL = _drops_sql()

# Token separators: any run of characters other than ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"


def token_lines(events: DataFrame) -> DataFrame:
    """Build ``key, rt`` text lines and split them back into (code, ts)."""
    line = F.concat(F.coalesce(F.col("key"), F.lit("")), F.lit(", "), F.col("rt").cast("string"))
    raw = F.split(line, NON_WORD, -1)
    tokens = F.when(F.get(raw, 0) == "", F.slice(raw, 2, F.greatest(F.size(raw) - 1, F.lit(0)))).otherwise(raw)
    ts_text = F.get(tokens, 1)
    valid = (F.size(tokens) >= 2) & F.coalesce(
        ts_text.rlike("^[0-9]+$") & ts_text.try_cast("bigint").isNotNull(), F.lit(False)
    )
    return events.select(
        "ev_id",
        line.alias("line"),
        valid.alias("valid"),
        F.when(valid, F.get(tokens, 0)).alias("code"),
        F.when(valid, ts_text.try_cast("bigint")).alias("ts"),
    )


def parse_token_lines(spark: SparkSession, base: str) -> DataFrame:
    """Free-form lines split on runs of non-word characters into code and time."""
    return token_lines(load(spark, base, "keyed_event"))


PARSE_TOKEN_LINES_SQL = """
WITH l AS (SELECT ev_id, coalesce(key, '') || ', ' || CAST(rt AS VARCHAR) AS line FROM keyed_event),
t AS (SELECT ev_id, line, string_split_regex(line, '[^A-Za-z0-9_]+') AS tk0 FROM l),
u AS (SELECT ev_id, line, CASE WHEN tk0[1] = '' THEN tk0[2:] ELSE tk0 END AS tk FROM t),
v AS (SELECT ev_id, line, tk,
             coalesce(len(tk) >= 2 AND regexp_full_match(tk[2], '[0-9]+')
                      AND TRY_CAST(tk[2] AS BIGINT) IS NOT NULL, false) AS valid FROM u)
SELECT ev_id, line, valid, CASE WHEN valid THEN tk[1] END AS code,
       CASE WHEN valid THEN TRY_CAST(tk[2] AS BIGINT) END AS ts
FROM v
"""

GROUP_SUMMARY_SCHEMA = (
    "source string, key string, win_start timestamp, win_end timestamp, label string, events long, "
    "first_ms long, last_ms long, ids string"
)


def summarize_groups(frame: pd.DataFrame) -> pd.DataFrame:
    """Example window function: per source, key and window, one row per label
    present, with its event count, time span and event ids in time order.

    It receives whole key-windows (possibly many) and works with vectorized
    pandas group operations.
    """
    ordered = frame.sort_values(["source", "key", "win_start_ms", "label", "t", "id"])
    grouped = ordered.groupby(["source", "key", "win_start_ms", "win_end_ms", "label"], sort=False, dropna=False)
    out = grouped.agg(
        events=("t", "size"), first_ms=("t", "min"), last_ms=("t", "max"),
        ids=("id", lambda s: " ".join(s.astype(str))),
    ).reset_index()
    for name in ("win_start", "win_end"):  # in milliseconds, as nanoseconds end in the year 2262
        out[name] = pd.Series(out[f"{name}_ms"].to_numpy().astype("datetime64[ms]"), out.index).dt.tz_localize("UTC")
    return out[["source", "key", "win_start", "win_end", "label", "events", "first_ms", "last_ms", "ids"]]


def window_groups(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events (key, side) and valid click lines (behaviour, channel) in
    one shape: source, key, t (ms), label, id."""
    from tidemark.plans.clicks import parse_lines

    ev = load(spark, base, "keyed_event").where(F.col("key").isNotNull()).select(
        F.lit("keyed_event").alias("source"), "key", F.col("rt").alias("t"), F.col("side").alias("label"),
        F.col("ev_id").cast("string").alias("id"),
    )
    clicks = parse_lines(load(spark, base, "click_lines")).where(F.col("valid")).select(
        F.lit("click_lines").alias("source"), F.col("behavior").alias("key"), F.col("ts").alias("t"),
        F.col("channel").alias("label"), F.col("offset").cast("string").alias("id"),
    )
    return ev.unionByName(clicks)


def per_window_custom_function(
    spark: SparkSession, base: str, size_ms: int = 10_000, fn=summarize_groups,
    schema: str = GROUP_SUMMARY_SCHEMA,
) -> DataFrame:
    """Run ``fn`` over whole (source, key, ten-second window) groups of keyed
    events and click lines."""
    return apply_per_window_batches(
        window_groups(spark, base), ["source", "key"], "t", size_ms, fn, schema, order_by=["t", "id"]
    )
