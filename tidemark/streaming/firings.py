"""Window firings with allowed lateness as a resumable stream.

The batch model in :mod:`tidemark.operators.lateness` is applied batch by batch
to an arrival-ordered stream.  Between batches the job keeps, per batch id:

* the largest event time seen (the watermark is that minus the delay);
* per (key, window): on-time rows so far, whether the on-time firing has been
  emitted, and refire rows so far — windows are forgotten once the watermark
  passes ``end - 1 + lateness``, when nothing can change them any more;
* per key: the last firing number and the running totals.

Inside a batch, a row is on time unless an earlier batch already closed its
window or an earlier row of this batch did (first arrival above the window's
threshold, as in the batch operator).  Firings are numbered per key after the
carried totals.  State and output are written per batch id and overwritten when
a batch is replayed, so a restart from the checkpoint neither loses nor
repeats a firing.  End of input fires every window still waiting
(:meth:`FiringStream.finish`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.lateness import first_arrival_from
from tidemark.operators.scan import Agg, running
from tidemark.session import scratch_dir
from tidemark.sources.tables import load

WINDOWS = "_key string, _ws bigint, on_count bigint, fired boolean, refires bigint"
TOTALS = "_key string, last_seq bigint, fired_sum bigint, event_sum bigint"
FIRING_COLUMNS = ["key", "fire_seq", "win_start", "win_end", "is_refire", "size", "fired_total", "event_total"]


class FiringStream:
    def __init__(
        self, spark: SparkSession, root: str, key: str, t_col: str, arrival: Sequence[str],
        size_ms: int, delay_ms: int, lateness_ms: int,
    ):
        self.spark, self.root = spark, root
        self.key, self.t_col, self.arrival = key, t_col, list(arrival)
        self.size, self.delay, self.lateness = size_ms, delay_ms, lateness_ms

    def _path(self, kind: str, tag) -> str:
        return f"{self.root}/{kind}/batch={tag}"

    def _previous(self, batch_id: int):
        if batch_id == 0:
            return None, self.spark.createDataFrame([], WINDOWS), self.spark.createDataFrame([], TOTALS)
        read = self.spark.read
        top = read.parquet(self._path("top", batch_id - 1)).first()[0]
        return (
            top,
            read.schema(WINDOWS).parquet(self._path("windows", batch_id - 1)),
            read.schema(TOTALS).parquet(self._path("totals", batch_id - 1)),
        )

    def _number(self, fired: DataFrame, totals: DataFrame) -> DataFrame:
        """Number a batch's firings per key after the carried totals."""
        fired = fired.withColumn("_at_end", F.col("_trig").isNull())
        for i, c in enumerate(self.arrival):
            fired = fired.withColumn(f"_t{i}", F.col("_trig")[c])
        order = ["_at_end", *[f"_t{i}" for i in range(len(self.arrival))], "_we", "size"]
        local = running(
            fired, order,
            {"_n": Agg("count"), "_fs": Agg("sum", "size"), "_es": Agg("sum", "_new")},
            partition_by=["_key"],
        )
        joined = local.join(totals, "_key", "left")

        def base(c: str):
            return F.coalesce(F.col(c), F.lit(0))

        return joined.select(
            F.col("_key").alias("key"),
            (base("last_seq") + F.col("_n")).cast("bigint").alias("fire_seq"),
            F.timestamp_millis("_ws").alias("win_start"),
            F.timestamp_millis("_we").alias("win_end"),
            "is_refire",
            F.col("size").cast("bigint").alias("size"),
            (base("fired_sum") + F.col("_fs")).cast("bigint").alias("fired_total"),
            (base("event_sum") + F.col("_es")).cast("bigint").alias("event_total"),
        )

    @staticmethod
    def _new_totals(firings: DataFrame, totals: DataFrame) -> DataFrame:
        latest = firings.groupBy(F.col("key").alias("_key")).agg(
            F.max_by(F.struct("fire_seq", "fired_total", "event_total"), "fire_seq").alias("_l")
        ).select(
            "_key", F.col("_l.fire_seq").alias("last_seq"), F.col("_l.fired_total").alias("fired_sum"),
            F.col("_l.event_total").alias("event_sum"),
        )
        kept = totals.join(latest.select("_key"), "_key", "left_anti")
        return kept.unionByName(latest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        top, windows, totals = self._previous(batch_id)
        W, D, L = self.size, self.delay, self.lateness
        rows = (
            batch.where(F.col(self.key).isNotNull() & F.col(self.t_col).isNotNull())
            .select(F.col(self.key).alias("_key"), F.col(self.t_col).alias("_t"), *self.arrival)
            .withColumn("_arr", F.struct(*self.arrival))
            .withColumn("_ws", F.col("_t") - F.pmod(F.col("_t"), F.lit(W)))
            .withColumn("_we", F.col("_ws") + F.lit(W))
            .withColumn("idx", (F.col("_we") / F.lit(W)).cast("bigint"))
            .persist()
        )
        try:
            needed = rows.select("idx").unionByName(
                windows.select((F.col("_ws") / F.lit(W) + 1).cast("bigint").alias("idx"))
            )
            close = first_arrival_from(rows, "_t", F.col("_arr"), W, D - 1, needed)
            last_call = first_arrival_from(rows, "_t", F.col("_arr"), W, D - 1 + L, rows.select("idx"))
            closed_before = F.lit(False) if top is None else (F.lit(top) >= F.col("_we") - 1 + D)
            late_before = F.lit(False) if top is None else (F.lit(top) >= F.col("_we") - 1 + D + L)
            labeled = rows.join(close.withColumnRenamed("first", "_close"), "idx", "left").join(
                last_call.withColumnRenamed("first", "_last"), "idx", "left"
            )
            on_time = ~closed_before & (F.col("_close").isNull() | (F.col("_arr") <= F.col("_close")))
            refire = ~late_before & (F.col("_last").isNull() | (F.col("_arr") <= F.col("_last")))
            labeled = labeled.withColumn(
                "status", F.when(on_time, "on_time").when(refire, "refire").otherwise("dropped")
            ).checkpoint(eager=True)

            labeled.where(F.col("status") == "dropped").groupBy(F.col("_key").alias("key")).agg(
                F.count(F.lit(1)).alias("dropped")
            ).write.mode("overwrite").parquet(self._path("drops", batch_id))

            batch_on = labeled.where(F.col("status") == "on_time").groupBy("_key", "_ws").agg(
                F.count(F.lit(1)).alias("_bon")
            )
            batch_re = labeled.where(F.col("status") == "refire").groupBy("_key", "_ws").agg(
                F.count(F.lit(1)).alias("_bre")
            )
            merged = (
                windows.join(batch_on, ["_key", "_ws"], "full").join(batch_re, ["_key", "_ws"], "full")
                .select(
                    "_key", "_ws",
                    (F.coalesce("on_count", F.lit(0)) + F.coalesce("_bon", F.lit(0))).alias("on_count"),
                    F.coalesce("fired", F.lit(False)).alias("fired"),
                    F.coalesce("refires", F.lit(0)).alias("_prev_re"),
                    F.coalesce("_bre", F.lit(0)).alias("_bre"),
                )
                .withColumn("_we", F.col("_ws") + F.lit(W))
                .withColumn("idx", (F.col("_we") / F.lit(W)).cast("bigint"))
                .join(close.withColumnRenamed("first", "_close"), "idx", "left")
                .checkpoint(eager=True)
            )
            first = merged.where(
                (F.col("on_count") > 0) & ~F.col("fired") & F.col("_close").isNotNull()
            ).select(
                "_key", "_ws", "_we", F.col("_close").alias("_trig"), F.lit(False).alias("is_refire"),
                F.col("on_count").alias("size"), F.col("on_count").alias("_new"),
            )
            refires = labeled.where(F.col("status") == "refire").select("_key", "_ws", "_arr")
            for i, c in enumerate(self.arrival):
                refires = refires.withColumn(f"_a{i}", F.col("_arr")[c])
            refires = running(
                refires, [f"_a{i}" for i in range(len(self.arrival))], {"_rank": Agg("count")},
                partition_by=["_key", "_ws"],
            ).join(merged.select("_key", "_ws", "_we", "on_count", "_prev_re"), ["_key", "_ws"]).select(
                "_key", "_ws", "_we", F.col("_arr").alias("_trig"), F.lit(True).alias("is_refire"),
                (F.col("on_count") + F.col("_prev_re") + F.col("_rank")).alias("size"),
                F.lit(1).cast("bigint").alias("_new"),
            )
            fired = self._number(first.unionByName(refires), totals).checkpoint(eager=True)
            fired.write.mode("overwrite").parquet(self._path("firings", batch_id))

            batch_top = rows.agg(F.max("_t")).first()[0]
            new_top = batch_top if top is None else (top if batch_top is None else max(top, batch_top))
            now_fired = F.col("fired") | ((F.col("on_count") > 0) & F.col("_close").isNotNull())
            dead = F.lit(False) if new_top is None else (F.lit(new_top) >= F.col("_we") - 1 + D + L)
            merged.where(~dead).select(
                "_key", "_ws", "on_count", now_fired.alias("fired"),
                (F.col("_prev_re") + F.col("_bre")).alias("refires"),
            ).write.mode("overwrite").parquet(self._path("windows", batch_id))
            self._new_totals(fired, totals).write.mode("overwrite").parquet(self._path("totals", batch_id))
            self.spark.createDataFrame([(new_top,)], "top bigint").write.mode("overwrite").parquet(
                self._path("top", batch_id)
            )
        finally:
            rows.unpersist()

    def start(self, stream: DataFrame):
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .start()
        )

    def finish(self) -> None:
        """End of input: fire every window whose on-time rows never closed."""
        tops = self.spark.read.parquet(f"{self.root}/top")
        last = tops.agg(F.max("batch")).first()[0]
        if last is None:
            return
        windows = self.spark.read.schema(WINDOWS).parquet(self._path("windows", last))
        totals = self.spark.read.schema(TOTALS).parquet(self._path("totals", last))
        waiting = windows.where((F.col("on_count") > 0) & ~F.col("fired")).select(
            "_key", "_ws", (F.col("_ws") + F.lit(self.size)).alias("_we"),
            F.lit(None).cast(T.StructType([T.StructField(c, T.StringType()) for c in self.arrival])).alias("_trig"),
            F.lit(False).alias("is_refire"), F.col("on_count").alias("size"), F.col("on_count").alias("_new"),
        )
        self._number(waiting, totals).write.mode("overwrite").parquet(self._path("firings", "end"))

    def firings(self) -> DataFrame:
        out = self.spark.read.parquet(f"{self.root}/firings")
        return out.select(*FIRING_COLUMNS)

    def drops(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/drops").groupBy("key").agg(
            F.sum("dropped").cast("bigint").alias("dropped")
        )


def run_firings(
    spark: SparkSession, rows: DataFrame, key: str, t_col: str, arrival: Sequence[str],
    size_ms: int, delay_ms: int, lateness_ms: int, slices: int = 3, stop_after: int | None = 1,
) -> FiringStream:
    """Replay ``rows`` in arrival order through a firing stream, stopping and
    restarting it once when ``stop_after`` is set."""
    from tidemark.streaming.jobs import arrival_replay, run_replay

    root = scratch_dir(spark, "firings")
    feeder = arrival_replay(rows, list(arrival), slices, f"{root}/input")
    job = FiringStream(spark, f"{root}/job", key, t_col, arrival, size_ms, delay_ms, lateness_ms)

    def start(stream: DataFrame):
        return FiringStream(spark, f"{root}/job", key, t_col, arrival, size_ms, delay_ms, lateness_ms).start(stream)

    run_replay(feeder, start, stop_after)
    job.finish()
    return job


def late_refire_totals_stream(spark: SparkSession, base: str, slices: int = 2) -> DataFrame:
    """Keyed-event firings (10 s windows, 3 s delay, 5 s lateness) from a stream
    that is stopped and restarted part way; totals carry across the restart."""
    ev = load(spark, base, "keyed_event")
    return run_firings(spark, ev, "key", "rt", ["ingest_time", "ev_id"], 10_000, 3_000, 5_000, slices).firings()


def region_late_refires_stream(spark: SparkSession, base: str, slices: int = 2) -> DataFrame:
    """Region firings (2 min windows, 5 s delay, 1 min lateness) from a restarted stream."""
    pa = load(spark, base, "page_access").where(F.col("region").isNotNull())
    return run_firings(
        spark, pa, "region", "access_time", ["ingest_time", "access_id"], 120_000, 5_000, 60_000, slices
    ).firings()
