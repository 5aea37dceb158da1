"""Late data under a bounded-disorder watermark, with optional allowed lateness.

Rules (all times in ms, ``wm`` is the watermark in force when a row arrives,
that is the largest event time among earlier rows minus the delay ``D``):

* a row's tumbling window is ``[s, e)`` with ``s = t - t mod W``;
* the row is on time if there is no watermark yet or ``wm < e - 1``;
* with allowed lateness ``L`` it refires its window if ``wm < e - 1 + L``;
* otherwise it is dropped.

Evaluating ``wm`` row by row needs a global order, but the rule only asks
whether *some earlier row* has ``t >= e - 1 + D`` (+ ``L``).  So for every
window end we look up the first arrival among rows above that threshold.  The
threshold ``e + (D - 1)`` is always on the grid ``W`` shifted by ``D - 1``, so
rows are summarized per shifted grid cell (minimum arrival key), and a suffix
minimum over cells (a distributed scan over a table of at most
``time span / W`` rows) answers every window at once by an equi-join.  No step
sorts the stream in one task, and a busy key only appears in map-side combined
aggregates.

Firings follow the same model.  A key-window with on-time rows fires once, at
the first arrival that lifts the watermark to ``e - 1`` (or at end of input),
with the count of its on-time rows.  Each refire row fires its window again at
its own arrival with the full count so far.  Per key, firings are numbered by
trigger arrival, then window end, end-of-input last; ``fired_total`` sums their
sizes (so refires count earlier rows again) and ``event_total`` counts each row
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running
from tidemark.session import checkpoint_root

ON_TIME = "on_time"
REFIRE = "refire"
DROPPED = "dropped"


def first_arrival_from(
    rows: DataFrame,
    t_col: str,
    arrival: Column,
    size_ms: int,
    shift_ms: int,
    needed: DataFrame,
    num_ranges: int | None = None,
) -> DataFrame:
    """For each ``idx`` in ``needed``, the smallest arrival among rows with
    ``t >= idx * size + shift`` (null if none).

    Returns columns ``idx`` and ``first``.
    """
    cell = F.floor((F.col(t_col) - F.lit(shift_ms)) / F.lit(size_ms))
    per_cell = (
        rows.where(F.col(t_col).isNotNull())
        .groupBy(cell.alias("idx"))
        .agg(F.min(arrival).alias("_arr"))
    )
    wanted = needed.select("idx").distinct().withColumn("_arr", F.lit(None).cast(per_cell.schema["_arr"].dataType))
    cells = (
        per_cell.unionByName(wanted)
        .groupBy("idx")
        .agg(F.min("_arr").alias("_arr"))
        .withColumn("_neg", -F.col("idx"))
    )
    suffix = running(cells, ["_neg"], {"first": Agg("min", "_arr")}, num_ranges=num_ranges)
    return suffix.join(needed.select("idx").distinct(), "idx").select("idx", "first")


def classify(
    rows: DataFrame,
    t_col: str,
    arrival_cols: Sequence[str],
    size_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``_ws``/``_we`` (window bounds in ms), ``_arr`` (arrival struct),
    ``status`` (on_time, refire, dropped; null when the time is null) and
    ``_trigger`` (first arrival that closes the window; null = end of input).

    Every row with a non-null time contributes to the watermark.
    """
    arrival = F.struct(*[F.col(c) for c in arrival_cols])
    base = rows.withColumn("_arr", arrival).withColumn(
        "_ws", F.col(t_col) - F.pmod(F.col(t_col), F.lit(size_ms))
    ).withColumn("_we", F.col("_ws") + F.lit(size_ms))
    needed = base.where(F.col(t_col).isNotNull()).select((F.col("_we") / F.lit(size_ms)).cast("bigint").alias("idx"))
    close = first_arrival_from(base, t_col, F.col("_arr"), size_ms, delay_ms - 1, needed, num_ranges)
    out = base.withColumn("idx", (F.col("_we") / F.lit(size_ms)).cast("bigint"))
    # One threshold row per window end: sized by the time span, not the volume.
    out = out.join(close.withColumnRenamed("first", "_trigger"), "idx", "left")
    # A row is never the first to cross its own window's threshold when the
    # delay is positive; with a zero delay it may be, and then it is on time.
    on_time = F.col("_trigger").isNull() | (F.col("_arr") <= F.col("_trigger"))
    if lateness_ms > 0:
        late = first_arrival_from(
            base, t_col, F.col("_arr"), size_ms, delay_ms - 1 + lateness_ms, needed, num_ranges
        )
        out = out.join(late.withColumnRenamed("first", "_last_call"), "idx", "left")
        refire = F.col("_last_call").isNull() | (F.col("_arr") <= F.col("_last_call"))
        status = F.when(on_time, ON_TIME).when(refire, REFIRE).otherwise(DROPPED)
    else:
        status = F.when(on_time, ON_TIME).otherwise(DROPPED)
    out = out.withColumn("status", F.when(F.col(t_col).isNotNull(), status))
    return out.drop("idx", *(["_last_call"] if lateness_ms > 0 else []))


def firings(
    rows: DataFrame,
    key_col: str,
    t_col: str,
    arrival_cols: Sequence[str],
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    num_ranges: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Window firings per key with running totals, plus dropped-row counts per key.

    ``rows`` must hold only rows whose key and time count (both non-null).
    Returns (firings, drops): firings has key, fire_seq, win_start, win_end,
    is_refire, size, fired_total, event_total; drops has key and dropped.
    """
    labeled = classify(rows, t_col, arrival_cols, size_ms, delay_ms, lateness_ms, num_ranges)
    # Labels feed three branches (on-time counts, refires, drops): materialize once.
    checkpoint_root(rows.sparkSession)
    labeled = labeled.select(
        F.col(key_col).alias("_key"), "_ws", "_we", "_arr", "_trigger", "status"
    ).checkpoint(eager=True)

    on_time = labeled.where(F.col("status") == ON_TIME).groupBy("_key", "_ws", "_we").agg(
        F.count(F.lit(1)).alias("_on"), F.first("_trigger").alias("_trig")
    )
    refires = labeled.where(F.col("status") == REFIRE).select("_key", "_ws", "_we", "_arr")
    for i, c in enumerate(arrival_cols):
        refires = refires.withColumn(f"_a{i}", F.col("_arr")[c])
    refires = running(
        refires,
        [f"_a{i}" for i in range(len(arrival_cols))],
        {"_rank": Agg("count")},
        partition_by=["_key", "_ws"],
        num_ranges=num_ranges,
    )
    refires = refires.join(
        on_time.select("_key", "_ws", "_on"), ["_key", "_ws"], "left"
    ).select(
        "_key", "_ws", "_we", F.col("_arr").alias("_trig"), F.lit(True).alias("is_refire"),
        (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_rank")).alias("size"),
        F.lit(1).cast("bigint").alias("_new"),
    )
    first_fire = on_time.select(
        "_key", "_ws", "_we", "_trig", F.lit(False).alias("is_refire"),
        F.col("_on").alias("size"), F.col("_on").alias("_new"),
    )
    fired = first_fire.unionByName(refires)
    fired = fired.withColumn("_at_end", F.col("_trig").isNull())
    for i, c in enumerate(arrival_cols):
        fired = fired.withColumn(f"_t{i}", F.col("_trig")[c])
    order = ["_at_end", *[f"_t{i}" for i in range(len(arrival_cols))], "_we", "size"]
    numbered = running(
        fired,
        order,
        {
            "fire_seq": Agg("count"),
            "fired_total": Agg("sum", "size"),
            "event_total": Agg("sum", "_new"),
        },
        partition_by=["_key"],
        num_ranges=num_ranges,
    )
    out = numbered.select(
        F.col("_key").alias("key"),
        F.col("fire_seq").cast("bigint"),
        F.timestamp_millis("_ws").alias("win_start"),
        F.timestamp_millis("_we").alias("win_end"),
        "is_refire",
        F.col("size").cast("bigint"),
        F.col("fired_total").cast("bigint"),
        F.col("event_total").cast("bigint"),
    )
    drops = (
        labeled.where(F.col("status") == DROPPED)
        .groupBy(F.col("_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return out, drops
