"""Windowed behaviour counts as a resumable stream with exact per-line drops.

Spark's built-in watermark advances once per micro-batch, so which late lines
it drops depends on batch boundaries.  This job keeps the per-line rule of the
batch form (a line is dropped when an earlier line already pushed the
watermark to its window end minus 1 ms) on a stream:

* click lines are read as a stream of files in offset order;
* each micro-batch is classified with the batch operator, seeded with the
  largest valid time of earlier batches;
* kept counts are merged into the counts of still-open windows, and a window is
  written out once the watermark passes its end minus 1 ms, when no later line
  can be kept in it;
* state (largest time, open windows) and output are written per batch id and
  overwritten on a replay of that batch, so a stop anywhere, even inside a
  batch, followed by a restart from the checkpoint writes every result once.

End of input closes every open window (:meth:`BehaviorCountStream.finish`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import format_delimited
from tidemark.functions.time import format_millis
from tidemark.operators.lateness import ON_TIME, classify
from tidemark.operators.scan import number_rows
from tidemark.plans.clicks import parse_lines
from tidemark.session import scratch_dir
from tidemark.sources.tables import load
from tidemark.streaming.runner import SliceFeeder, drain

PENDING_SCHEMA = "_ws bigint, channel string, behavior string, cnt bigint"
RESULT_COLUMNS = ["win_start", "win_end", "channel", "behavior", "cnt", "line"]


class BehaviorCountStream:
    def __init__(self, spark: SparkSession, root: str, size_ms: int = 60_000, delay_ms: int = 5_000):
        self.spark = spark
        self.root = root
        self.size_ms = size_ms
        self.delay_ms = delay_ms

    # -- state kept per batch id ----------------------------------------------------
    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def _previous(self, batch_id: int) -> tuple[int | None, DataFrame]:
        spark = self.spark
        if batch_id == 0:
            return None, spark.createDataFrame([], PENDING_SCHEMA)
        top = spark.read.parquet(self._path("max", batch_id - 1)).first()[0]
        pending = spark.read.schema(PENDING_SCHEMA).parquet(self._path("pending", batch_id - 1))
        return top, pending

    def _result(self, counts: DataFrame) -> DataFrame:
        start = F.timestamp_millis("_ws")
        end = F.timestamp_millis(F.col("_ws") + F.lit(self.size_ms))
        return counts.select(
            start.alias("win_start"), end.alias("win_end"), "channel", "behavior", "cnt",
            format_delimited([format_millis(start), format_millis(end), F.col("channel"), F.col("behavior"),
                              F.col("cnt")]).alias("line"),
        )

    def _emit(self, counts: DataFrame, tag: str) -> None:
        result = self._result(counts)
        result.write.mode("overwrite").parquet(self._path("out", tag))
        result.select("line").write.mode("overwrite").text(self._path("lines", tag))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: classify, merge, close windows, save state.

        The batch is read several times (quarantine, drops, counts), so its
        parsed and labeled forms are persisted for the duration of the call.
        """
        top, pending = self._previous(batch_id)
        parsed = parse_lines(batch, carried=("line",)).persist()
        labeled = None
        try:
            bad = parsed.where(~F.col("valid")).select("offset", "line")
            bad.write.mode("overwrite").parquet(self._path("quarantine", batch_id))
            valid = parsed.where(F.col("valid")).select(
                "offset", "ts", "channel", "behavior", F.lit(False).alias("_seed")
            )
            if top is not None:
                seed = self.spark.createDataFrame(
                    [(-(2**63), top, None, None, True)],
                    "offset bigint, ts bigint, channel string, behavior string, _seed boolean",
                )
                valid = valid.unionByName(seed)
            labeled = classify(valid, "ts", ["offset"], self.size_ms, self.delay_ms).where(~F.col("_seed")).persist()
            labeled.where(F.col("status") != ON_TIME).select("offset", "ts", "channel", "behavior").write.mode(
                "overwrite"
            ).parquet(self._path("dropped", batch_id))
            counts = labeled.where(F.col("status") == ON_TIME).groupBy("_ws", "channel", "behavior").agg(
                F.count(F.lit(1)).alias("cnt")
            )
            merged = pending.unionByName(counts).groupBy("_ws", "channel", "behavior").agg(
                F.sum("cnt").cast("bigint").alias("cnt")
            )
            batch_top = valid.agg(F.max("ts")).first()[0]
        finally:
            parsed.unpersist()
        new_top = batch_top if top is None else (top if batch_top is None else max(top, batch_top))
        closed = F.lit(False) if new_top is None else (
            F.col("_ws") + F.lit(self.size_ms - 1) <= F.lit(new_top - self.delay_ms)
        )
        # The open-window table is small; materialize it once for both writes below.
        merged = merged.withColumn("_closed", closed).checkpoint(eager=True)
        labeled.unpersist()
        self._emit(merged.where(F.col("_closed")).drop("_closed"), str(batch_id))
        merged.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(self._path("pending", batch_id))
        self.spark.createDataFrame([(new_top,)], "top bigint").write.mode("overwrite").parquet(
            self._path("max", batch_id)
        )

    def start(self, stream: DataFrame):
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .start()
        )

    def finish(self) -> DataFrame:
        """End of input: close every open window, then return all written results."""
        tops = self.spark.read.parquet(f"{self.root}/max")
        last = tops.agg(F.max("batch")).first()[0]
        if last is not None:
            pending = self.spark.read.schema(PENDING_SCHEMA).parquet(self._path("pending", last))
            self._emit(pending, "final")
        return self.results()

    def results(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("win_start", T.TimestampType()), T.StructField("win_end", T.TimestampType()),
            T.StructField("channel", T.StringType()), T.StructField("behavior", T.StringType()),
            T.StructField("cnt", T.LongType()), T.StructField("line", T.StringType()),
        ])
        return self.spark.read.schema(schema).parquet(f"{self.root}/out").select(*RESULT_COLUMNS)


def offset_slices(lines: DataFrame, slices: int) -> DataFrame:
    """Cut lines into ``slices`` consecutive runs of about equal size, in offset order."""
    numbered = number_rows(lines, ["offset"], "_n")
    total = numbered.agg(F.max("_n")).first()[0] or 0
    per_slice = max(-(-total // max(slices, 1)), 1)
    return numbered.withColumn(
        "slice_no", (F.floor((F.col("_n") - 1) / F.lit(per_slice)) + 1).cast("bigint")
    ).drop("_n")


def resume_behavior_counts(
    spark: SparkSession, base: str, slices: int = 4, stop_after: int = 1,
    size_ms: int = 60_000, delay_ms: int = 5_000,
) -> DataFrame:
    """Run the count stream, stop it after ``stop_after`` committed batches,
    restart it from the same checkpoint, run to the end and return the union
    of everything written before and after the restart."""
    return run_behavior_counts(spark, base, slices, stop_after, size_ms, delay_ms).results()


def run_behavior_counts(
    spark: SparkSession, base: str, slices: int = 4, stop_after: int | None = None,
    size_ms: int = 60_000, delay_ms: int = 5_000,
) -> BehaviorCountStream:
    """Run the count stream over click_lines to the end of input; with
    ``stop_after`` it is stopped after that many batches and restarted from its
    checkpoint.  Returns the finished job (results, quarantine, drops)."""
    root = scratch_dir(spark, "behavior-counts")
    lines = load(spark, base, "click_lines").select("offset", "ingest_time", "line")
    feeder = SliceFeeder(offset_slices(lines, slices), "slice_no", f"{root}/input")
    job = BehaviorCountStream(spark, f"{root}/job", size_ms, delay_ms)
    if not feeder.slices:
        return job
    slices_left = list(feeder.slices)
    query = None
    try:
        for i, k in enumerate(slices_left, start=1):
            feeder.feed(k)
            if query is None:
                query = job.start(feeder.stream())
            drain(query)
            if stop_after is not None and i == stop_after and i < len(slices_left):
                query.stop()
                # Restart: a new query on the same checkpoint resumes after the last committed batch.
                query = BehaviorCountStream(spark, f"{root}/job", size_ms, delay_ms).start(feeder.stream())
    finally:
        if query is not None:
            query.stop()
    job.finish()
    return job


def channel_behavior_counts_stream(spark: SparkSession, base: str, slices: int = 2) -> DataFrame:
    """Per-minute behaviour counts from the click-line stream, as result rows."""
    return run_behavior_counts(spark, base, slices).results()


def behavior_count_records(
    spark: SparkSession, base: str, topic: str = "behavior-window-counts", folder: str | None = None,
    bootstrap_servers: str | None = None, slices: int = 2,
) -> DataFrame:
    """Count lines from the stream as topic records, published or written to a folder."""
    from tidemark.plans.clicks import topic_records
    from tidemark.streaming.sinks import publish_records

    job = run_behavior_counts(spark, base, slices)
    records = topic_records(job.results(), topic)
    publish_records(records, topic, bootstrap_servers, folder or f"{job.root}/records")
    return records
