"""Stream forms of the table jobs, each runnable to the end of a finite input.

Inputs are either the stored table read as a file stream (order does not
matter) or a slice-by-slice replay in arrival order (order matters).  Outputs
go to exactly-once file sinks or to per-batch folders overwritten on replay, so
stopping a job and starting it again on the same checkpoint neither loses nor
repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.changelog import OuterJoin
from tidemark.operators.joins import interval
from tidemark.operators.scan import number_rows
from tidemark.operators.windows import event_window
from tidemark.plans import twin as twin_plan
from tidemark.plans.shop import join_customers_orders
from tidemark.plans.trade import LEFT_JOIN, orders_and_payments
from tidemark.plans.trade import PAIR_COLUMNS as ORDER_PAIR_COLUMNS
from tidemark.session import configure, scratch_dir
from tidemark.sources.tables import TABLE_SCHEMAS, load
from tidemark.streaming.changelog import OuterJoinStream
from tidemark.streaming.runner import SliceFeeder, drain


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """A stored table, a file or a folder of files, read as a file stream with its explicit schema."""
    configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only by a pattern.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream until it has read all there is, going on from ``checkpoint``."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def arrival_replay(df: DataFrame, order: list[str], slices: int, root: str) -> SliceFeeder:
    """Stage ``df`` in ``slices`` arrival-ordered slices for a replay."""
    numbered = number_rows(df, order, "_arrival_no")
    per_slice = max(-(-df.count() // max(slices, 1)), 1)
    staged = numbered.withColumn(
        "_slice", (F.floor((F.col("_arrival_no") - 1) / F.lit(per_slice)) + 1).cast("bigint")
    ).drop("_arrival_no")
    return SliceFeeder(staged, "_slice", root)


def run_replay(feeder: SliceFeeder, start_query, stop_after: int | None = None, end: DataFrame | None = None) -> None:
    """Feed every slice through the query built by ``start_query(stream)``, and then the rows of ``end``.

    With ``stop_after`` the query is stopped after that many slices and a new
    one is started on the same checkpoint for the rest.
    """
    if not feeder.slices:
        return
    feeder.feed(feeder.slices[0])
    query = start_query(feeder.stream().drop("_slice"))
    try:
        drain(query)
        for i, k in enumerate(feeder.slices[1:], start=2):
            if stop_after is not None and i == stop_after + 1:
                query.stop()
                query = start_query(feeder.stream().drop("_slice"))
            feeder.feed(k)
            drain(query)
        if end is not None:
            feeder.append(end)
            drain(query)
    finally:
        query.stop()


# -- page views upserted per region and window ----------------------------------------

def region_page_views_stream(
    spark: SparkSession, base: str, max_lateness: str | None = None, files_per_batch: int = 1_000
) -> DataFrame:
    """Windowed page views kept current as rows arrive, however late.

    The stored files are read as they are, as the result doesn't depend on their order.
    The stream aggregates in update mode and writes each batch's changed rows
    to a per-batch folder; the current table keeps, per region and window, the
    row of the latest batch.  Without ``max_lateness`` every window stays open
    in the state store (rows hours late still merge); with it, state is bounded
    and rows later than that are dropped.
    """
    root = scratch_dir(spark, "region-page-views")
    rows = table_stream(spark, base, "page_access", files_per_batch).where(
        F.col("region").isNotNull() & F.col("access_time").isNotNull()
    ).withColumn("event_time", F.timestamp_millis("access_time"))
    if max_lateness:
        rows = rows.withWatermark("event_time", max_lateness)
    counts = rows.groupBy("region", event_window("event_time", 120_000).alias("w")).agg(F.count(F.lit(1)).alias("pv"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select("region", F.col("w.start").alias("win_start"), F.col("w.end").alias("win_end"), "pv").write.mode(
            "overwrite"
        ).parquet(f"{root}/updates/batch={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/checkpoint")
    updates = spark.read.schema("region string, win_start timestamp, win_end timestamp, pv bigint, batch int")
    return current_upserts(updates.parquet(f"{root}/updates"), ["region", "win_start"])


def current_upserts(updates: DataFrame, key: list[str]) -> DataFrame:
    """The current table behind per-batch upserts: the row of the latest ``batch`` per key."""
    values = [c for c in updates.columns if c not in (*key, "batch")]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    flat = latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
    return flat.select(*[c for c in updates.columns if c != "batch"])


# -- customers and orders joined with no time bound ------------------------------------

def customer_order_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Both tables as streams, inner-joined with both inputs kept in state.

    Inputs only insert, so the changelog holds only additions (``is_add``)."""
    root = scratch_dir(spark, "customer-orders")
    joined = join_customers_orders(table_stream(spark, base, "shop_customer"), table_stream(spark, base, "shop_order"))
    query = (
        joined.withColumn("is_add", F.lit(True))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/changes")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/changes")


# -- right and left joins as changelogs -------------------------------------------------

def replay_outer_join(rows: DataFrame, join: OuterJoin, slices: int = 2, stop_after: int | None = 1) -> DataFrame:
    """The changelog of ``join`` from a stream of ``rows`` in its order, stopped and restarted on the way."""
    spark = rows.sparkSession
    root = scratch_dir(spark, "outer-join")
    feeder = arrival_replay(rows, list(join.order), slices, f"{root}/input")
    run_replay(feeder, lambda stream: OuterJoinStream(spark, f"{root}/job", join).start(stream), stop_after)
    return OuterJoinStream(spark, f"{root}/job", join).changes()


def twin_order_changelog_stream(spark: SparkSession, base: str, slices: int = 2, stop_after: int | None = 1) -> DataFrame:
    """The two order streams' right join as a changelog."""
    return replay_outer_join(load(spark, base, "twin_order"), twin_plan.OUTER_JOIN, slices, stop_after)


def order_payment_changelog_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    """Orders left-joined to payments as a changelog: an unpaid order is padded
    at once and the padding is retracted when its first payment arrives."""
    rows = orders_and_payments(load(spark, base, "trade_order"), load(spark, base, "payment"))
    return replay_outer_join(rows, LEFT_JOIN, slices)


# -- band-join pair counts upserted per key and window ---------------------------------

def band_join_window_counts_stream(
    spark: SparkSession, base: str, band_ms: int = 3_000, size_ms: int = 4_000
) -> DataFrame:
    """Left and right keyed events read as streams (event time ``rt``), joined
    within the band, with pair counts per key and right-time window upserted.

    The stored files are read as they are.  Each batch adds the counts of its new pairs to the
    stored counts: the batch deltas are written per batch id (overwritten on replay) and the
    current table sums them per key and window.  Join state keeps every row, since every
    row counts however late it arrives.
    """
    from tidemark.plans.keyed import band_pairs

    root = scratch_dir(spark, "band-counts")
    pairs = band_pairs(table_stream(spark, base, "keyed_event"), band_ms)
    win = F.col("r_rt") - F.pmod(F.col("r_rt"), F.lit(size_ms))

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("key", win.alias("_ws")).agg(F.count(F.lit(1)).alias("cnt")).write.mode("overwrite").parquet(
            f"{root}/deltas/batch={batch_id}"
        )

    run_available(pairs.writeStream.foreachBatch(add_counts), f"{root}/checkpoint")
    deltas = spark.read.schema("key string, _ws bigint, cnt bigint, batch int").parquet(f"{root}/deltas")
    current = deltas.groupBy("key", "_ws").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return current.select(
        "key",
        F.timestamp_millis("_ws").alias("win_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("win_end"),
        "cnt",
    )


# -- net results of the join changelogs ------------------------------------------------

def customer_order_join_net(spark: SparkSession, base: str) -> DataFrame:
    """The net table of the customer-order join changelog."""
    from tidemark.operators.changelog import fold_changelog

    changes = customer_order_join_stream(spark, base)
    payload = [c for c in changes.columns if c != "is_add"]
    return fold_changelog(changes, payload)


def order_payment_left_join_net(spark: SparkSession, base: str) -> DataFrame:
    """The net table of the order-payment left-join changelog."""
    from tidemark.operators.changelog import fold_changelog

    return fold_changelog(order_payment_changelog_stream(spark, base), ORDER_PAIR_COLUMNS)


# -- alerts from time-bounded outer joins ----------------------------------------------

def long_ride_alerts_stream(
    events: DataFrame, limit_ms: int = 7_200_000, max_delay: str = "60 seconds", earlier_ms: int = 86_400_000
) -> DataFrame:
    """START events whose END did not come within ``limit_ms``, emitted once the
    watermark passes the start plus the limit (a left outer join with a time
    bound; unmatched, null-padded START rows are the alerts).

    ``events`` is a stream of ride events; an END up to ``earlier_ms`` before
    its START also counts as within the limit.
    """
    timed = events.withWatermark("event_time", max_delay)
    starts = timed.where(F.col("kind") == "START").alias("s")
    ends = timed.where(F.col("kind") == "END").select(
        F.col("ride_id").alias("end_ride_id"), F.col("event_time").alias("end_time")
    ).alias("e")
    cond = (
        (F.col("s.ride_id") == F.col("e.end_ride_id"))
        & (F.col("e.end_time") <= F.col("s.event_time") + interval(limit_ms))
        & (F.col("e.end_time") >= F.col("s.event_time") - interval(earlier_ms))
    )
    joined = starts.join(ends, cond, "left_outer")
    return joined.where(F.col("end_ride_id").isNull()).select(
        "ride_id", "taxi_id", "driver_id", F.col("event_time").alias("start_time")
    )


def unpaid_order_alerts_stream(
    orders: DataFrame, payments: DataFrame, bound_ms: int = 3_600_000, max_delay: str = "10 minutes"
) -> DataFrame:
    """Orders with no payment within ``bound_ms``, emitted once the watermark
    passes the order time plus the bound (left outer join with a time bound)."""
    o = orders.withWatermark("order_time", max_delay).alias("o")
    p = payments.where(F.col("order_id").isNotNull()).withWatermark("pay_time", max_delay).select(
        F.col("order_id").alias("p_order_id"), "pay_time"
    ).alias("p")
    cond = (
        (F.col("o.order_id") == F.col("p.p_order_id"))
        & (F.col("p.pay_time") >= F.col("o.order_time"))
        & (F.col("p.pay_time") <= F.col("o.order_time") + interval(bound_ms))
    )
    joined = o.join(p, cond, "left_outer")
    return joined.where(F.col("p_order_id").isNull()).select("order_id", "product_name", "order_time")
