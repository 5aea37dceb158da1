"""The rolling maximum price kept current on the item-sale stream.

Sales arrive in ``seq`` order but their sale times may be out of order, and a
late sale changes the frames of the (at most two) sales after it in its item
type.  Sales are stored by time, with a small table that counts them per item
type and span of time.  Each micro-batch:

1. stores its sales and adds them to the counts;
2. finds by the counts which spans hold the neighbours of its sales: usually the
   same day, and earlier or later ones where an item type is rarely sold;
3. recomputes the rolling maximum over these spans only;
4. upserts, keyed by ``seq``, the new rows and the rows whose frame now holds a
   new row.

The current table keeps the latest upsert per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.plans.items import rolling_max
from tidemark.session import scratch_dir
from tidemark.sources.tables import load
from tidemark.streaming.time_store import DAY, TimeStore, spans_of

SALE_SCHEMA = "seq bigint, item_id string, item_type string, on_sell_time bigint, price int"
RESULT_COLUMNS = ["seq", "item_id", "item_type", "on_sell_time", "price", "max_price"]
COUNT_SCHEMA = "item_type string, span bigint, n bigint, is_new boolean"


def neighbour_spans(counts: DataFrame, rows: int) -> DataFrame:
    """``item_type`` and ``span`` of all spans within ``rows`` sales of a span that has new ones.

    ``counts`` has a row for each item type and span, so its windows are as long as the calendar,
    however many sales there are.
    """
    by_time = Window.partitionBy("item_type").orderBy("span")
    upto = F.sum("n").over(by_time)
    placed = counts.select("item_type", "span", "is_new", upto.alias("_to"), (upto - F.col("n")).alias("_from"))
    last_before = F.max(F.when(F.col("is_new"), F.col("_to"))).over(by_time)
    first_after = F.min(F.when(F.col("is_new"), F.col("_from"))).over(by_time.rowsBetween(0, Window.unboundedFollowing))
    marked = placed.withColumn("_before", last_before).withColumn("_after", first_after)
    near = (F.col("_from") < F.col("_before") + F.lit(rows)) | (F.col("_to") > F.col("_after") - F.lit(rows))
    return marked.where(near).select("item_type", "span")


class RollingMaxStream:
    def __init__(self, spark: SparkSession, root: str, preceding: int = 2, span_ms: int = DAY):
        self.spark, self.root, self.preceding = spark, root, preceding
        self.history = TimeStore(spark, f"{root}/history", StructType.fromDDL(SALE_SCHEMA), span_ms)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sales = self.history.add(batch.where("watermark IS NULL"), F.col("on_sell_time"), batch_id)
        near = neighbour_spans(self._count(sales, batch_id), self.preceding)
        stored = self.history.read(spans_of(near), batch_id)
        same = stored["item_type"].eqNullSafe(near["item_type"]) & (stored["span"] == near["span"])
        scope = stored.join(near, same, "left_semi")
        framed = rolling_max(scope, "item_type", ["on_sell_time", "seq"], "price", self.preceding)
        new_at = framed.where(F.col("batch") == batch_id).select(
            F.col("item_type").alias("_k"),
            F.explode(F.sequence(F.col("_pos"), F.col("_pos") + F.lit(self.preceding))).alias("_at"),
        ).distinct()
        changed = framed.join(
            new_at, framed["item_type"].eqNullSafe(new_at["_k"]) & (framed["_pos"] == new_at["_at"]), "left_semi"
        )
        changed.select(
            "seq", "item_id", "item_type", "on_sell_time", "price", F.col("_frame_max").alias("max_price")
        ).write.mode("overwrite").parquet(f"{self.root}/updates/batch={batch_id}")

    def _count(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Sales per item type and span, up to and with this batch's."""
        counts = sales.groupBy("item_type", "span").agg(F.count(F.lit(1)).alias("n"), F.lit(True).alias("is_new"))
        read = self.spark.read.schema(COUNT_SCHEMA)
        if batch_id:
            earlier = read.parquet(f"{self.root}/counts/batch={batch_id - 1}").withColumn("is_new", F.lit(False))
            counts = counts.unionByName(earlier).groupBy("item_type", "span").agg(F.sum("n").alias("n"), F.max("is_new").alias("is_new"))
        path = f"{self.root}/counts/batch={batch_id}"
        counts.write.mode("overwrite").parquet(path)
        return read.parquet(path)

    def start(self, stream: DataFrame):
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .start()
        )

    def current(self) -> DataFrame:
        updates = self.spark.read.parquet(f"{self.root}/updates")
        latest = updates.groupBy("seq").agg(
            F.max_by(F.struct(*RESULT_COLUMNS[1:]), "batch").alias("_row")
        )
        return latest.select("seq", *[F.col(f"_row.{c}").alias(c) for c in RESULT_COLUMNS[1:]])


def item_rolling_max_price_stream(
    spark: SparkSession, base: str, slices: int = 2, stop_after: int | None = 1
) -> DataFrame:
    """Replay item_sale in seq order through the rolling-max stream (stopped and
    restarted once) and return the current table."""
    from tidemark.streaming.jobs import arrival_replay, run_replay

    root = scratch_dir(spark, "rolling-max")
    feeder = arrival_replay(load(spark, base, "item_sale"), ["seq"], slices, f"{root}/input")
    run_replay(feeder, lambda stream: RollingMaxStream(spark, f"{root}/job").start(stream), stop_after)
    if not feeder.slices:
        return spark.createDataFrame([], SALE_SCHEMA + ", max_price int")
    return RollingMaxStream(spark, f"{root}/job").current()
