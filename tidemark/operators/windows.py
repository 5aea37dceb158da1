"""Event-time window aggregations (tumbling, sliding) keyed by any columns.

These are plain ``groupBy(keys, window)`` aggregations, so Spark combines
partial counts map-side before the shuffle and the same code runs on a
streaming DataFrame (with ``withWatermark``) or a batch one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def event_window(ts: Column | str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Epoch-aligned window struct (start, end) for a timestamp column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if slide_ms is None or slide_ms == size_ms:
        return F.window(col, duration(size_ms))
    return F.window(col, duration(size_ms), duration(slide_ms))


def windowed_agg(
    df: DataFrame,
    ts: str,
    size_ms: int,
    keys: Sequence[str],
    aggs: Sequence[Column],
    slide_ms: int | None = None,
    key_first: bool = True,
) -> DataFrame:
    """Aggregate per key and window; output keys, win_start, win_end, aggregates.

    Rows with a null event time are left out (they belong to no window).
    """
    grouped = df.groupBy(*keys, event_window(ts, size_ms, slide_ms).alias("_w")).agg(*aggs)
    bounds = [F.col("_w.start").alias("win_start"), F.col("_w.end").alias("win_end")]
    names = [a for a in grouped.columns if a not in (*keys, "_w")]
    head = [*keys, *bounds] if key_first else [*bounds, *keys]
    return grouped.select(*head, *names)
