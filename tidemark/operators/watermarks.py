"""Watermark traces over an arrival order, computed as distributed scans.

* bounded disorder: after each row, the largest event time seen so far minus a
  delay (one watermark per stream, not per key);
* punctuated: each row proposes its time minus 1 ms, and a proposal lower than
  the current watermark is ignored, so the watermark is the running maximum;
* markers: marker rows carry watermark values; the watermark is the running
  maximum of markers, so a mistyped small marker never moves it back.

All three are running maxima over the arrival order, so they use
:func:`tidemark.operators.scan.running` and never sort the stream in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def bounded_trace(
    df: DataFrame,
    arrival_order: Sequence[str],
    time_col: str,
    delay_ms: int,
    number_as: str | None = "arrival_no",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` (null until a time has been seen)."""
    aggs = {
        "_mx_in": Agg("max", time_col, inclusive=True),
        "_mx_ex": Agg("max", time_col, inclusive=False),
    }
    if number_as:
        aggs[number_as] = Agg("count")
    out = running(df, arrival_order, aggs, num_ranges=num_ranges)
    return (
        out.withColumn("wm_before", F.col("_mx_ex") - F.lit(delay_ms))
        .withColumn("wm_after", F.col("_mx_in") - F.lit(delay_ms))
        .drop("_mx_in", "_mx_ex")
    )


def punctuated_trace(
    df: DataFrame, arrival_order: Sequence[str], time_col: str, num_ranges: int | None = None
) -> DataFrame:
    """Add ``wm_after`` (largest time so far minus 1) and ``behind``.

    ``behind`` is true when the row's own proposal (time - 1) is lower than the
    watermark before it; the first row is never behind.
    """
    out = running(
        df,
        arrival_order,
        {"_mx_in": Agg("max", time_col), "_mx_ex": Agg("max", time_col, inclusive=False)},
        num_ranges=num_ranges,
    )
    proposal = F.col(time_col) - F.lit(1)
    wm_before = F.col("_mx_ex") - F.lit(1)
    return (
        out.withColumn("wm_after", F.col("_mx_in") - F.lit(1))
        .withColumn("behind", F.coalesce(proposal < wm_before, F.lit(False)))
        .drop("_mx_in", "_mx_ex")
    )


def marker_trace(
    df: DataFrame,
    arrival_order: Sequence[str],
    marker_col: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``wm`` (after the row) and ``wm_in_force`` (before it) from marker values."""
    out = running(
        df,
        arrival_order,
        {"wm": Agg("max", marker_col), "wm_in_force": Agg("max", marker_col, inclusive=False)},
        num_ranges=num_ranges,
    )
    return out
