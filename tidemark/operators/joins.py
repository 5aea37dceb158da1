"""Joins: equi-joins, time-bounded (interval and band) joins and window joins.

Batch equi-joins are left to Catalyst and AQE: they pick broadcast or
sort-merge from runtime sizes and split skewed partitions of inner joins.

Band joins on a busy key compare every pair that shares the key.  When a key is
hot, :func:`band_join` adds a time bucket to the join key: the left row goes to
the bucket holding its time, and the right row to the (at most two) buckets its
band overlaps, so each pair meets exactly once and a busy key is spread over
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval(ms: int) -> Column:
    """A day-time interval literal of ``ms`` milliseconds (usable in stream joins)."""
    return F.expr(f"INTERVAL {int(ms)} MILLISECONDS")


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_t: str,
    right_t: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Pairs with equal non-null ``key`` and ``right_t + lower <= left_t <= right_t + upper``.

    Times are epoch milliseconds.  ``left`` and ``right`` must not share column
    names other than ``key``.  ``bucket_ms`` defaults to the band width (at least
    1 ms), which bounds each right row to two buckets.
    """
    width = bucket_ms or max(upper_ms - lower_ms, 1)
    if width < upper_ms - lower_ms:
        raise ValueError("bucket_ms must be at least the band width")
    lb = left.where(F.col(key).isNotNull()).withColumn(
        "_bkt", F.floor(F.col(left_t) / F.lit(width))
    )
    first = F.floor((F.col(right_t) + F.lit(lower_ms)) / F.lit(width))
    last = F.floor((F.col(right_t) + F.lit(upper_ms)) / F.lit(width))
    rb = right.where(F.col(key).isNotNull()).withColumn(
        "_bkt", F.explode(F.sequence(first, last))
    )
    cond = (
        (lb[key] == rb[key])
        & (lb["_bkt"] == rb["_bkt"])
        & (lb[left_t] >= rb[right_t] + F.lit(lower_ms))
        & (lb[left_t] <= rb[right_t] + F.lit(upper_ms))
    )
    joined = lb.join(rb, cond, "inner")
    keep = [lb[key]] + [lb[c] for c in left.columns if c != key] + [
        rb[c] for c in right.columns if c != key
    ]
    return joined.select(*keep)


def window_self_join(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_ms: int,
    columns: Sequence[str],
    salt: int = 1,
    salt_by: str | None = None,
) -> DataFrame:
    """Every ordered pair (l, r) of rows with equal ``keys`` in the same tumbling
    window, including each row with itself; output ``l_*`` and ``r_*`` columns.

    A group of ``n`` rows gives ``n * n`` pairs, all of which are the result.
    With ``salt > 1`` the left side is split by ``hash(salt_by) mod salt`` and the
    right side is copied once per salt value, so one hot group is paired by
    ``salt`` tasks instead of one.
    """
    win = F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms))
    base = df.withColumn("_win", win)
    left = base.select(
        *[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)],
        F.col("_win").alias("_lw"),
        *[F.col(c).alias(f"l_{c}") for c in columns],
        (F.pmod(F.xxhash64(F.col(salt_by or columns[0])), F.lit(salt)) if salt > 1 else F.lit(0)).alias("_ls"),
    )
    right = base.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        F.col("_win").alias("_rw"),
        *[F.col(c).alias(f"r_{c}") for c in columns],
        (F.explode(F.sequence(F.lit(0), F.lit(salt - 1))) if salt > 1 else F.lit(0)).alias("_rs"),
    )
    cond = (F.col("_lw") == F.col("_rw")) & (F.col("_ls") == F.col("_rs"))
    for i in range(len(keys)):
        cond = cond & (F.col(f"_lk{i}") == F.col(f"_rk{i}"))
    pairs = left.join(right, cond, "inner")
    return pairs.select(*[f"l_{c}" for c in columns], *[f"r_{c}" for c in columns])


def busy_join(left: DataFrame, right: DataFrame, keys: Sequence[str], split_by: str, most: int) -> DataFrame:
    """An inner join on non-null ``keys`` that spreads groups with over ``most`` rows of ``left``.

    Such groups are found by counting.  Their left rows are dealt by ``split_by``, a column that
    tells them apart, into parts of about ``most`` rows, and their right rows go to each part.  Only
    groups that are counted as busy are copied, so all others cost what a plain join costs.
    """
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    busy = sizes.select(*keys, F.ceil(F.col("_n") / F.lit(most)).cast("int").alias("_parts"))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = left.join(busy, list(keys), "left").withColumn("_part", F.pmod(F.hash(split_by), parts)).drop("_parts")
    copied = right.join(busy, list(keys), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"]).drop("_part")
