"""Rows of a stream stored by event time, so that a batch reads only the times that it needs.

Rows may arrive however late: their time tells where the rows that they belong with are
stored.  So a job keeps nothing in memory between batches, and the cost of a batch depends on
the spans of time that it names, not on the length of the history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

DAY = 86_400_000


class TimeStore:
    """Rows with the columns of ``rows``, in one folder per span of ``span_ms`` and batch.

    ``span`` is the first millisecond of a row's span, and ``batch`` the batch that brought it.
    """

    def __init__(self, spark: SparkSession, path: str, rows: StructType, span_ms: int = DAY):
        self.spark, self.path, self.span_ms = spark, path, span_ms
        self.columns = rows.fieldNames()
        self.schema = StructType(rows.fields).add("span", LongType()).add("batch", LongType())

    def add(self, rows: DataFrame, time_ms: Column, batch_id: int) -> DataFrame:
        """Store the rows of a batch and return them; rows without a time are left out.

        A batch that runs again after a failure replaces its own rows.
        """
        placed = rows.select(*self.columns, (time_ms - F.pmod(time_ms, F.lit(self.span_ms))).alias("span"))
        (
            placed.where("span IS NOT NULL")
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("span", "batch")
            .parquet(self.path)
        )
        return self.read_all().where(F.col("batch") == batch_id)

    def read(self, spans: Iterable[int], last_batch: int) -> DataFrame:
        """The rows in ``spans`` that came with batches up to ``last_batch``."""
        return self.read_all().where(F.col("span").isin(sorted(spans)) & (F.col("batch") <= last_batch))

    def spans(self, last_batch: int) -> list[int]:
        """All spans that have rows of batches up to ``last_batch``."""
        return spans_of(self.read_all().where(F.col("batch") <= last_batch))

    def read_all(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def spans_of(rows: DataFrame) -> list[int]:
    """The spans in which ``rows`` lie: one number for each stored day, or whatever a span is."""
    return [r[0] for r in rows.select("span").distinct().collect()]
