"""Replay stored page accesses as a stream in their recorded arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.access import arrival_slices
from tidemark.session import scratch_dir
from tidemark.sources.tables import load
from tidemark.streaming.runner import SliceFeeder, drain


def replay(
    spark: SparkSession, rows: DataFrame, slice_rows: int = 10_000, root: str | None = None, slices_at_once: int = 8,
    most_batches: int = 12,
) -> DataFrame:
    """Deliver ``rows`` in slices (arrival order) through a file stream, ``slices_at_once`` to a batch.

    A batch takes seconds however few rows it has.  So a table of more than ``most_batches``
    such batches is delivered with more slices to each.

    Returns what the stream wrote: every row once, with arrival_no and slice_no.
    """
    root = root or scratch_dir(spark, "replay")
    at_once = max(slices_at_once, -(-rows.count() // (slice_rows * most_batches)))
    feeder = SliceFeeder(arrival_slices(rows, slice_rows), "slice_no", root, at_once)
    feeder.feed(feeder.slices[0])
    out = f"{root}/delivered"
    query = (
        feeder.stream()
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .start(out)
    )
    try:
        drain(query)
        for k in feeder.slices[1:]:
            feeder.feed(k)
            drain(query)
    finally:
        query.stop()
    return spark.read.schema(feeder.schema).parquet(out)


def replay_in_arrival_order(spark: SparkSession, base: str, slice_rows: int = 10_000) -> DataFrame:
    """page_access replayed as a stream, slice by slice, in arrival order."""
    return replay(spark, load(spark, base, "page_access"), slice_rows)
