"""Gap sessions per key, split so that the rows of a key never meet in a single task.

A session ends where the next event of the same key comes more than ``gap``
after the previous one; events exactly ``gap`` apart share a session.  The
session end is the last event time plus the gap.

Rows are first cut into (key, time chunk) pieces, and sessions are found inside
each piece with a window over that piece only.  The pieces' fragments (a few per
chunk) are then merged per key: a fragment joins the previous session when it
starts no more than ``gap`` after the latest event seen so far.  A busy key is
therefore spread over its chunks.  The merge step puts a key's fragments into one
task: as they lie more than ``gap`` apart within a chunk, their number depends on the
time that the table spans, not on its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    df: DataFrame,
    key: str,
    t_ms: str,
    gap_ms: int,
    chunk_ms: int = 3_600_000,
    distinct_of: str | None = None,
) -> DataFrame:
    """Return key, session_start, session_end (timestamps), views[, distinct].

    ``df`` must already exclude rows whose key or time should not count.
    With ``distinct_of`` the result also has ``distinct`` = number of distinct
    non-null values of that column in the session.
    """
    chunk = F.floor(F.col(t_ms) / F.lit(chunk_ms))
    rows = df.select(F.col(key).alias("_k"), F.col(t_ms).alias("_t"), chunk.alias("_c"),
                     *( [F.col(distinct_of).alias("_d")] if distinct_of else []))
    in_chunk = Window.partitionBy("_k", "_c").orderBy("_t")
    gap_before = F.col("_t") - F.lag("_t").over(in_chunk)
    rows = rows.withColumn("_new", F.when(gap_before.isNull() | (gap_before > gap_ms), 1).otherwise(0))
    rows = rows.withColumn(
        "_ls", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    frags = rows.groupBy("_k", "_c", "_ls").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    per_key = Window.partitionBy("_k").orderBy("_first", "_c")
    latest_before = F.max("_last").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    frags = frags.withColumn(
        "_newsess",
        F.when(latest_before.isNull() | (F.col("_first") - latest_before > gap_ms), 1).otherwise(0),
    ).withColumn("_sid", F.sum("_newsess").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))

    sessions = frags.groupBy("_k", "_sid").agg(
        F.min("_first").alias("_start"),
        (F.max("_last") + F.lit(gap_ms)).alias("_end"),
        F.sum("_n").alias("views"),
    )
    cols: list[Column] = [
        F.col("_k").alias(key),
        F.timestamp_millis("_start").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"),
        F.col("views").cast("bigint").alias("views"),
    ]
    if distinct_of:
        mapping = frags.select("_k", "_c", "_ls", "_sid")
        distinct = (
            rows.join(mapping, ["_k", "_c", "_ls"])
            .groupBy("_k", "_sid")
            .agg(F.count_distinct("_d").alias("distinct"))
        )
        sessions = sessions.join(distinct, ["_k", "_sid"])
        cols.append(F.col("distinct").cast("bigint").alias("distinct"))
    return sessions.select(*cols)
