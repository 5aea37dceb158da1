"""Caller code over whole event-time windows of a stream, rerun where late rows change them.

Rows are stored by window.  A batch adds its rows to their windows, and the caller's function
then runs again over all rows of those keys and windows, and no others.  Its newest results
replace the earlier ones.

Rows that agree in all columns that the function needs are stored and handed over as one,
with their number ``n``, so a busy key's window stays as small as its distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidemark.operators.custom import ship_by_value
from tidemark.session import scratch_dir
from tidemark.streaming.jobs import run_available, table_stream

HOUR = 3_600_000
WINDOW = "win_start_ms"


class WindowFunctionStream:
    """Runs ``fn`` over every (``keys``, window) group of a stream and keeps the results current.

    ``fn`` gets a frame with the keys, ``win_start_ms``, ``columns`` and ``n``, and returns any
    number of rows of ``schema``.  Rows with a null time belong to no window.  State lies under
    ``root``: a job started again there goes on where the last one stopped.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows: StructType, keys: Sequence[str], time_ms: str, size_ms: int,
        columns: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    ):
        self.spark, self.root, self.size_ms, self.time_ms = spark, root, size_ms, time_ms
        self.group = [*keys, WINDOW]
        self.columns, self.fn = list(columns), ship_by_value(fn)
        self.stored = StructType([rows[x] for x in (*keys, *columns)]).add("n", LongType()).add(WINDOW, LongType()).add("batch", LongType())
        self.groups = StructType([rows[x] for x in keys]).add(WINDOW, LongType()).add("batch", LongType())
        own = StructType.fromDDL(schema)
        self.results = StructType([*self.groups.fields[:-1], *own.fields])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start = F.col(self.time_ms) - F.pmod(F.col(self.time_ms), F.lit(self.size_ms))
        counted = batch.where(F.col(self.time_ms).isNotNull()).withColumn(WINDOW, start).groupBy(*self.group, *self.columns)
        (
            counted.agg(F.count(F.lit(1)).alias("n"))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")  # a repeated batch replaces its own files only
            .partitionBy(WINDOW, "batch")
            .parquet(f"{self.root}/rows")
        )
        stored = self.spark.read.schema(self.stored).parquet(f"{self.root}/rows").where(F.col("batch") <= batch_id)
        path = f"{self.root}/touched/batch={batch_id}"
        stored.where(F.col("batch") == batch_id).select(*self.group).distinct().write.mode("overwrite").parquet(path)
        touched = self.spark.read.schema(StructType(self.groups.fields[:-1])).parquet(path)
        # Windows of one batch are few; naming them keeps all other windows' files unread.
        windows = [r[0] for r in touched.select(WINDOW).distinct().collect()]
        same = [stored[x].eqNullSafe(touched[x]) for x in self.group]
        whole = stored.where(F.col(WINDOW).isin(windows)).join(touched, same, "left_semi")
        frames = whole.groupBy(*self.group, *self.columns).agg(F.sum("n").alias("n")).groupBy(*self.group)
        group, fn, names = self.group, self.fn, self.results.fieldNames()

        def run(frame: pd.DataFrame) -> pd.DataFrame:
            found = fn(frame)
            return found.assign(**{x: frame[x].iloc[0] for x in group})[names]

        frames.applyInPandas(run, self.results).write.mode("overwrite").parquet(f"{self.root}/results/batch={batch_id}")

    def current(self) -> DataFrame:
        """The keys, ``win_start_ms`` and the newest results of every group."""
        touched = self.spark.read.schema(self.groups).parquet(f"{self.root}/touched")
        newest = touched.groupBy(*self.group).agg(F.max("batch").alias("batch"))
        results = self.spark.read.schema(StructType([*self.results.fields, self.groups["batch"]])).parquet(f"{self.root}/results")
        same = [results[x].eqNullSafe(newest[x]) for x in (*self.group, "batch")]
        return results.join(newest, same, "left_semi").drop("batch")


def most_viewed(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The ``k`` pages with most views; of equally viewed ones, the first in code-point order."""

    def rank(frame: pd.DataFrame) -> pd.DataFrame:
        best = frame.sort_values(["n", "page"], ascending=[False, True]).head(k)
        return pd.DataFrame({"rank": range(1, len(best) + 1), "page": best["page"].to_numpy(), "views": best["n"].to_numpy()})

    return rank


def viewed_pages(accesses: DataFrame) -> DataFrame:
    """``region``, ``page`` and ``access_time`` of a stream of accesses, each access once."""
    known = accesses.dropDuplicates(["access_id"]).where("access_time IS NOT NULL AND region IS NOT NULL AND page_url IS NOT NULL")
    return known.select(F.lower(F.trim("region")).alias("region"), F.substring_index("page_url", "?", 1).alias("page"), "access_time")


def hot_pages(
    spark: SparkSession, base: str, k: int = 3, size_ms: int = HOUR, fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Each hour's ``k`` most viewed pages per region, from the access stream.

    Another ``fn`` may rank the pages of a region and hour in its own way, with the same columns.
    """
    root = scratch_dir(spark, "hot-pages")
    views = viewed_pages(table_stream(spark, base, "page_access", files_per_batch))
    job = WindowFunctionStream(
        spark, f"{root}/job", views.schema, ["region"], "access_time", size_ms, ["page"], fn or most_viewed(k),
        "rank int, page string, views long",
    )
    run_available(views.writeStream.foreachBatch(job.process), f"{root}/checkpoint")
    start = F.col(WINDOW)
    return job.current().select(
        "region", F.timestamp_millis(start).alias("win_start"), F.timestamp_millis(start + size_ms).alias("win_end"), "rank", "page", "views"
    )


HOT_PAGES_SQL = """
WITH a AS (SELECT DISTINCT access_id, lower(trim(region, ' ')) AS region, split_part(page_url, '?', 1) AS page,
                  access_time - ((access_time % 3600000) + 3600000) % 3600000 AS s
           FROM page_access WHERE access_time IS NOT NULL AND region IS NOT NULL AND page_url IS NOT NULL),
c AS (SELECT region, s, page, count(*)::BIGINT AS views FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region, s ORDER BY views DESC, page) AS k FROM c)
SELECT region, epoch_ms(s) AS win_start, epoch_ms(s + 3600000) AS win_end, k::INTEGER AS rank, page, views FROM r WHERE k <= 3
"""
