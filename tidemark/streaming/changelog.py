"""Outer joins without a time bound on streams, emitted as changelogs.

Spark refuses stream-stream outer joins without a time bound.  Here each
micro-batch joins its new rows to those of earlier batches with the operator of
the batch form (:class:`tidemark.operators.changelog.OuterJoin`).  The rows of
both sides are the state: typed tables, one per batch, with each row's place
among those of its key.  So a key that holds much of the table is joined by many
tasks, like any other part of it.

Rows must arrive in the join's order.  Each batch's state and changes are written under
its id and overwritten if it runs again, so a stopped stream goes on without loss or
repeats.  State is never evicted, as any row may still match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidemark.operators.changelog import OuterJoin


class OuterJoinStream:
    """Keeps the changelog of ``join`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, join: OuterJoin):
        self.spark, self.root, self.join = spark, root, join

    def process(self, batch: DataFrame, batch_id: int) -> None:
        earlier, emitted = None, 0
        if batch_id:
            before = self.spark.read.parquet(f"{self.root}/rows").where(F.col("batch") < batch_id)
            keys = batch.where(F.col(self.join.key).isNotNull()).select(self.join.key).distinct()
            earlier = before.join(keys, self.join.key, "left_semi")
            emitted = before.agg(F.sum("_emit")).first()[0] or 0
        path = f"{self.root}/rows/batch={batch_id}"
        placed = self.join.placed(batch, earlier, emitted)
        placed.write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(placed.schema).parquet(path)
        self.join.changes(stored, earlier).write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")

    def start(self, stream: DataFrame):
        return stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint").start()

    def changes(self) -> DataFrame:
        """``seq``, ``is_add`` and the payload of all changes so far."""
        written = self.spark.read.parquet(f"{self.root}/changes")
        return written.select("seq", "is_add", *self.join.payload)
