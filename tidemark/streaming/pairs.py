"""Joins of streams within a bound of event time, for rows that arrive however late.

Both jobs store their rows by time (:class:`~tidemark.streaming.time_store.TimeStore`).  A batch
joins its new rows to each other and to stored rows of the times that can match, so each pair
is found once: in the batch that brings its later half.  Pairs are written per batch, and a
batch that runs again after a failure replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.joins import busy_join
from tidemark.plans.clicks import PAIR_COLUMNS, parse_lines
from tidemark.plans.trade import PAIR_COLUMNS as ORDER_PAIR_COLUMNS
from tidemark.plans.trade import paid_within
from tidemark.session import scratch_dir
from tidemark.sources.tables import TABLE_SCHEMAS
from tidemark.streaming.jobs import run_available, table_stream
from tidemark.streaming.time_store import DAY, TimeStore, spans_of

HOUR = 3_600_000


def orders_with_payments(orders: DataFrame, payments: DataFrame, max_delay: str = "10 minutes") -> DataFrame:
    """Two streams as one for :class:`PaidOrderStream`, each with a watermark on its event time.

    The watermark drops nothing here: it shows in the query's progress how far event time has come.
    """
    o = orders.withColumn("event_time", F.col("order_time")).withWatermark("event_time", max_delay)
    p = payments.withColumn("event_time", F.col("pay_time")).withWatermark("event_time", max_delay)
    none = lambda *names: [F.lit(None).cast(TABLE_SCHEMAS["payment" if x.startswith("pay") else "trade_order"][x].dataType).alias(x) for x in names]
    return o.select("event_time", F.lit(True).alias("is_order"), "order_id", "product_name", "order_time", *none("pay_type", "pay_time")).unionByName(
        p.select("event_time", F.lit(False).alias("is_order"), "order_id", *none("product_name", "order_time"), "pay_type", "pay_time")
    )


class PaidOrderStream:
    """Each order with each payment up to ``bound_ms`` after it, both ends included."""

    def __init__(self, spark: SparkSession, root: str, bound_ms: int = HOUR, span_ms: int = DAY):
        self.spark, self.root, self.bound_ms, self.span_ms = spark, root, bound_ms, span_ms
        order, payment = TABLE_SCHEMAS["trade_order"], TABLE_SCHEMAS["payment"]
        self.pair_schema = StructType([*(order[x] for x in ORDER_PAIR_COLUMNS[:3]), *(payment[x] for x in ORDER_PAIR_COLUMNS[3:])])
        self.orders = TimeStore(spark, f"{root}/orders", StructType(self.pair_schema.fields[:3]), span_ms)
        self.payments = TimeStore(spark, f"{root}/payments", StructType([order["order_id"], *self.pair_schema.fields[3:]]), span_ms)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        known = batch.where("order_id IS NOT NULL")
        orders = self.orders.add(known.where("is_order"), F.unix_millis("order_time"), batch_id)
        payments = self.payments.add(known.where("NOT is_order"), F.unix_millis("pay_time"), batch_id)
        reach = range(0, self.bound_ms + self.span_ms, self.span_ms)
        after = {span + x for span in spans_of(orders) for x in reach}
        before = {span - x for span in spans_of(payments) for x in reach}
        new = paid_within(orders, self.payments.read(after, batch_id), self.bound_ms)
        late = paid_within(self.orders.read(before, batch_id - 1), payments, self.bound_ms)
        new.unionByName(late).write.mode("overwrite").parquet(f"{self.root}/pairs/batch={batch_id}")

    def pairs(self) -> DataFrame:
        return self.spark.read.schema(self.pair_schema).parquet(f"{self.root}/pairs").select(*ORDER_PAIR_COLUMNS)


def paid_orders(spark: SparkSession, base: str, bound_ms: int = HOUR, view: str = "paid_orders") -> DataFrame:
    """Payments within an hour of their order, from both tables as streams.

    The pairs are registered as ``view`` for later SQL.
    """
    root = scratch_dir(spark, "interval-join")
    job = PaidOrderStream(spark, f"{root}/job", bound_ms)
    both = orders_with_payments(table_stream(spark, base, "trade_order"), table_stream(spark, base, "payment"))
    run_available(both.writeStream.foreachBatch(job.process), f"{root}/checkpoint")
    found = job.pairs()
    found.createOrReplaceTempView(view)
    return found


class ClickPairStream:
    """Pairs of click lines with one behaviour in one window of ``size_ms``, each line with itself too.

    A group of n lines has n * n pairs.  Groups with over ``most`` lines are found by counting and
    paired by several tasks.  Invalid lines are set aside.
    """

    def __init__(self, spark: SparkSession, root: str, size_ms: int = 5_000, most: int = 10_000):
        self.spark, self.root, self.size_ms, self.most = spark, root, size_ms, most
        lines = TABLE_SCHEMAS["click_lines"]
        fields = StructType.fromDDL("ts long, channel string, event_uuid string, behavior string").fields
        span_ms = max(HOUR // size_ms, 1) * size_ms  # a window never reaches into the next span
        self.lines = TimeStore(spark, f"{root}/lines", StructType([lines["offset"], *fields]), span_ms)
        self.pair_schema = StructType()
        for side in "lr":
            for x in PAIR_COLUMNS:
                self.pair_schema.add(f"{side}_{x}", self.lines.schema[x].dataType)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, carried=("line",))
        parsed.where("NOT valid").select("offset", "line").write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        new = self.lines.add(parsed.where("valid"), F.col("ts"), batch_id)
        spans = spans_of(new)
        pairs = self._pairs(new, self.lines.read(spans, batch_id))
        if batch_id:
            pairs = pairs.unionByName(self._pairs(self.lines.read(spans, batch_id - 1), new))
        pairs.write.mode("overwrite").parquet(f"{self.root}/pairs/batch={batch_id}")

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        window = (F.col("ts") - F.pmod("ts", F.lit(self.size_ms))).alias("_window")
        side = lambda rows, name: rows.select(F.col("behavior").alias("_group"), window, *[F.col(x).alias(f"{name}_{x}") for x in PAIR_COLUMNS])
        return busy_join(side(left, "l"), side(right, "r"), ["_group", "_window"], "l_offset", self.most).drop("_group", "_window")

    def start(self, lines: DataFrame, every: str = "5 seconds") -> StreamingQuery:
        """Pair a stream of lines as they come, with a checkpoint ``every`` so often."""
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(processingTime=every).start()

    def pairs(self) -> DataFrame:
        return self.spark.read.schema(self.pair_schema).parquet(f"{self.root}/pairs").select(*self.pair_schema.fieldNames())

    def quarantined(self) -> DataFrame:
        """``offset`` and ``line`` of every invalid line."""
        return self.spark.read.schema("offset long, line string").parquet(f"{self.root}/quarantine").drop("batch")


def click_pairs(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """All pairs of stored click lines with one behaviour in one five-second window, from a stream of them."""
    job = ClickPairStream(spark, scratch_dir(spark, "click-pairs"), size_ms)
    run_available(table_stream(spark, base, "click_lines").writeStream.foreachBatch(job.process), f"{job.root}/checkpoint")
    return job.pairs()
