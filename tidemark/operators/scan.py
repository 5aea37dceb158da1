"""Ordered scans (running counts, sums, maxima) without a single-task window.

Watermarks, arrival numbers, line numbers and per-key running totals all depend
on a global order.  ``Window.orderBy`` with no partition would move the whole
table into one task, and ``Window.partitionBy(key)`` puts a hot key (one region
or customer can hold a third of the rows) into one task.  The scan here splits
the order itself:

1. The rows are cut into ``n`` contiguous, balanced ranges of the sort key.
   When the leading sort key is a number or a timestamp, the range is a pure
   function of that value: ``approxQuantile`` (one pass over one column, with
   a bounded sketch) gives ``n - 1`` split points and a binary search
   (``Bucketizer``) maps each row to its range, so nothing is shuffled or
   written for the ranges.  Equal leading values share a range, and the later
   keys order rows within it.  Otherwise ``repartitionByRange`` samples the
   composite key, the range index is stored as a column, and the result is
   checkpointed to the shared checkpoint folder so the ranges stay fixed if an
   executor is lost and the plan is recomputed.
2. A window per (range, partition key) computes local running values.
3. Totals per (range, partition key) are aggregated (map-side combined), and a
   group that spans several ranges gets a carry from its earlier ranges.  The
   carry table is broadcast only when its size is bounded by ``2 * n`` (global
   scans, and ranges cut on the composite key); otherwise it is joined on the
   columns the window is already partitioned by.
4. Local values are combined with the carry.

``n`` defaults to the session's shuffle partition count; raise it so one range
fits comfortably in a task at the target scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint_root

BUCKET = "_tm_range"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` is count, sum, max or min.

    ``inclusive`` includes the current row; otherwise only earlier rows count.
    Sums treat null as zero; max and min ignore nulls and are null before the
    first non-null value.
    """

    kind: str
    column: Column | str | None = None
    inclusive: bool = True


def default_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism, 1)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _sortable_number(df: DataFrame, key: str) -> Column | None:
    """The key as a double whose order follows the key's order, if it has one."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(F.col(key).cast("timestamp")).cast("double")
    elif isinstance(dtype, T.DateType):
        value = F.unix_date(F.col(key)).cast("double")
    elif isinstance(dtype, _NUMERIC):
        value = F.col(key).cast("double")
    else:
        return None
    # Nulls sort first, like the scan's ordering.
    return F.coalesce(value, F.lit(float("-inf")))


def quantile_ranges(df: DataFrame, key: str, value: Column, n: int) -> DataFrame:
    """Tag rows with a range index computed from approximate quantiles of ``value``."""
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    probe = df.select(value.alias("_tm_q"))
    splits = probe.approxQuantile("_tm_q", [i / n for i in range(1, n)], 1.0 / (10 * n))
    inner = sorted({s for s in splits if s not in (float("inf"), float("-inf"))})
    if not inner:  # empty input, or one value only
        return df.withColumn(BUCKET, F.lit(0))
    edges = [float("-inf"), *inner, float("inf")]
    bucketizer = Bucketizer(splits=edges, inputCol="_tm_q", outputCol=BUCKET, handleInvalid="keep")
    tagged = bucketizer.transform(df.withColumn("_tm_q", value))
    return tagged.withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_tm_q")


def range_buckets(
    df: DataFrame, keys: Sequence[str], num_ranges: int | None = None, by_value: bool = True
) -> DataFrame:
    """Tag rows with the index of their contiguous key range.

    Range ``i`` holds only keys below those of range ``i + 1``.  The index is
    either a pure function of the leading key (numbers and timestamps) or
    materialized by a checkpoint, so later stages can group and join on it safely.
    """
    n = num_ranges or default_ranges(df)
    value = _sortable_number(df, keys[0]) if by_value else None
    if value is not None:
        return quantile_ranges(df, keys[0], value, n)
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    tagged = tagged.withColumn(BUCKET, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _value(spec: Agg) -> Column:
    if spec.kind == "count":
        return F.lit(1).cast("bigint")
    col = F.col(spec.column) if isinstance(spec.column, str) else spec.column
    if spec.kind == "sum":
        return F.coalesce(col, F.lit(0))
    return col


def _null_free(df: DataFrame, part: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Encode partition keys as (is-null flag, value or a typed default) pairs.

    Two rows get equal encodings exactly when their keys are equal with nulls
    equal to nulls, so grouping, windows and the carry join can all use plain
    equality on the same columns (and share one partitioning).
    """
    cols = []
    for i, p in enumerate(part):
        dtype = df.schema[p].dataType
        default = F.lit("").cast(dtype) if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        df = df.withColumn(f"_tm_pn{i}", F.col(p).isNull()).withColumn(
            f"_tm_pv{i}", F.coalesce(F.col(p), default)
        )
        cols += [f"_tm_pn{i}", f"_tm_pv{i}"]
    return df, cols


def running(
    df: DataFrame,
    order_by: Sequence[str],
    aggs: Mapping[str, Agg],
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates over ``order_by`` within each ``partition_by`` group.

    ``order_by`` should make the order total (add a unique id as the last key);
    rows that tie on every key are numbered in an arbitrary but fixed order.
    Null partition keys form one group of their own.

    With a numeric or time leading order key, ranges are slices of that value
    for every group alike, so a group holding a third of the rows is spread
    over all ranges; the carry table then has one row per (range, group) a
    group spans and is joined on the same columns the window is partitioned
    by.  Otherwise ranges are cut on (group, order) and checkpointed; each
    range boundary is crossed by at most one group, so the carry table has
    fewer than ``2n`` rows and is broadcast.
    """
    order = list(order_by)
    values = {name: _value(spec) for name, spec in aggs.items()}
    staged = df
    for name, val in values.items():
        staged = staged.withColumn(f"_tm_v_{name}", val)
    staged, pk = _null_free(staged, list(partition_by))
    n = num_ranges or default_ranges(df)
    leading = _sortable_number(staged, order[0])
    if leading is not None:
        ranged = quantile_ranges(staged, order[0], leading, n)
        carry_is_bounded = not pk
    else:
        ranged = range_buckets(staged, pk + order, n, by_value=False)
        carry_is_bounded = True

    w = Window.partitionBy(BUCKET, *pk).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)

    local = ranged
    for name, spec in aggs.items():
        v = F.col(f"_tm_v_{name}")
        if spec.kind in ("count", "sum"):
            incl = F.sum(v).over(w_incl)
            local = local.withColumn(f"_tm_l_{name}", incl if spec.inclusive else incl - v)
        else:
            fn = F.max if spec.kind == "max" else F.min
            local = local.withColumn(
                f"_tm_l_{name}", fn(v).over(w_incl if spec.inclusive else w_excl)
            )

    # Totals per (range, group); only groups spanning several ranges need a carry.
    totals = []
    for name, spec in aggs.items():
        v = F.col(f"_tm_v_{name}")
        if spec.kind in ("count", "sum"):
            totals.append(F.sum(v).alias(f"_tm_t_{name}"))
        elif spec.kind == "max":
            totals.append(F.max(v).alias(f"_tm_t_{name}"))
        else:
            totals.append(F.min(v).alias(f"_tm_t_{name}"))
    summary = ranged.groupBy(BUCKET, *pk).agg(*totals)
    seg = Window.partitionBy(*pk) if pk else Window.partitionBy(F.lit(0))
    spanning = (
        summary.withColumn("_tm_nranges", F.count(F.lit(1)).over(seg))
        .where(F.col("_tm_nranges") > 1)
        .drop("_tm_nranges")
    )
    before = seg.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, spec in aggs.items():
        t = F.col(f"_tm_t_{name}")
        fn = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[spec.kind]
        carry_cols.append(fn(t).over(before).alias(f"_tm_c_{name}"))
    carries = (
        spanning.select(BUCKET, *pk, *carry_cols, F.row_number().over(seg.orderBy(BUCKET)).alias("_tm_pos"))
        .where(F.col("_tm_pos") > 1)
        .drop("_tm_pos")
    )
    # Broadcast only when the carry table's size is bounded by the range count.
    side = F.broadcast(carries) if carry_is_bounded else carries
    joined = local.join(side, [BUCKET, *pk], "left")

    out_cols = [F.col(c) for c in df.columns]
    for name, spec in aggs.items():
        out_cols.append(
            _combine(spec.kind, F.col(f"_tm_c_{name}"), F.col(f"_tm_l_{name}")).alias(name)
        )
    return joined.select(*out_cols)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_no",
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order (per ``partition_by`` group), gap free."""
    return running(df, order_by, {name: Agg("count")}, partition_by, num_ranges)
