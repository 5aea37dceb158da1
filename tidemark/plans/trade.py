"""Order and payment jobs over the trade order and payment streams.

Both streams deliver at least once, so exact copies occur; copies pair again
in joins, as they would in the stream.  Keys are order ids compared exactly;
a payment's order may never arrive, and an order may be paid several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changelog import OuterJoin, outer_join_changelog
from tidemark.operators.joins import interval
from tidemark.operators.scan import number_rows
from tidemark.operators.windows import windowed_agg
from tidemark.functions.time import format_millis
from tidemark.session import scratch_dir
from tidemark.sources.tables import load

HOUR = 3_600_000
PAIR_COLUMNS = ["order_id", "product_name", "order_time", "pay_type", "pay_time"]


def paid_within(
    orders: DataFrame, payments: DataFrame, bound_ms: int = HOUR, upper_inclusive: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Orders joined to payments made within ``bound_ms`` after them.

    The condition is an equi-join on order id plus a time range, which Spark
    splits into join keys and a post-join filter (and, on streams, into
    state-eviction bounds).  Order ids are near-unique, so no bucketing is needed.
    """
    o = orders.alias("o")
    p = payments.alias("p")
    upper = F.col("o.order_time") + interval(bound_ms)
    in_time = (F.col("p.pay_time") >= F.col("o.order_time")) & (
        F.col("p.pay_time") <= upper if upper_inclusive else F.col("p.pay_time") < upper
    )
    joined = o.join(p, (F.col("o.order_id") == F.col("p.order_id")) & in_time, how)
    return joined.select(
        F.col("o.order_id").alias("order_id"), "o.product_name", "o.order_time", "p.pay_type", "p.pay_time"
    )


def order_payment_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments within one hour after the order, both ends inclusive."""
    return paid_within(load(spark, base, "trade_order"), load(spark, base, "payment"))


ORDER_PAYMENT_INTERVAL_JOIN_SQL = """
SELECT t.order_id, t.product_name, t.order_time, p.pay_type, p.pay_time
FROM trade_order t JOIN payment p
  ON t.order_id = p.order_id AND p.pay_time BETWEEN t.order_time AND t.order_time + INTERVAL 1 HOUR
"""


def order_payment_half_open_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments in the hour after the order, upper end exclusive."""
    return paid_within(
        load(spark, base, "trade_order"), load(spark, base, "payment"), upper_inclusive=False
    )


ORDER_PAYMENT_HALF_OPEN_JOIN_SQL = """
SELECT t.order_id, t.product_name, t.order_time, p.pay_type, p.pay_time
FROM trade_order t JOIN payment p
  ON t.order_id = p.order_id AND p.pay_time >= t.order_time AND p.pay_time < t.order_time + INTERVAL 1 HOUR
"""


def order_payment_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its payments at any time distance, padded when unpaid."""
    o = load(spark, base, "trade_order").alias("o")
    p = load(spark, base, "payment").alias("p")
    joined = o.join(p, F.col("o.order_id") == F.col("p.order_id"), "left")
    return joined.select(
        F.col("o.order_id").alias("order_id"), "o.product_name", "o.order_time", "p.pay_type", "p.pay_time"
    )


#: The left join as a changelog in arrival order (ingest time; an order before a payment
#: ingested at the same instant): an order is padded until its first payment arrives, and
#: that payment retracts the padding.
LEFT_JOIN = OuterJoin(
    "order_id", "side", "order", "payment",
    preserved_cols=[("order_id", "order_id"), ("product_name", "product_name"), ("order_time", "order_time")],
    other_cols=[("pay_type", "pay_type"), ("pay_time", "pay_time")],
    order=["ingest_time", "_side_rank", "_tie"], other_first=False,
)


def orders_and_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Both tables in one, as :data:`LEFT_JOIN` takes them."""
    o = orders.select(
        F.lit("order").alias("side"), "order_id", "product_name", "order_time",
        F.lit(None).cast("string").alias("pay_type"), F.lit(None).cast("timestamp").alias("pay_time"),
        "ingest_time", F.lit(0).alias("_side_rank"), F.col("order_id").alias("_tie"),
    )
    p = payments.where(F.col("order_id").isNotNull()).select(
        F.lit("payment").alias("side"), "order_id", F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("timestamp").alias("order_time"), "pay_type", "pay_time", "ingest_time",
        F.lit(1).alias("_side_rank"), F.lpad(F.col("pay_id").cast("string"), 20, "0").alias("_tie"),
    )
    return o.unionByName(p)


def left_join_changelog(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """All changes of :data:`LEFT_JOIN`."""
    return outer_join_changelog(orders_and_payments(orders, payments), LEFT_JOIN)


def order_payment_left_join_job(
    spark: SparkSession, base: str, changelog_path: str | None = None
) -> DataFrame:
    """Write the left join's changelog to ``changelog_path`` (if given) and
    return its net result, computed directly as a left join."""
    orders, payments = load(spark, base, "trade_order"), load(spark, base, "payment")
    if changelog_path:
        left_join_changelog(orders, payments).write.parquet(changelog_path)
    return order_payment_left_join(spark, base)


def order_payment_left_join_with_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The left join, after emitting its changelog to a fresh scratch folder."""
    return order_payment_left_join_job(spark, base, scratch_dir(spark, "left-join-changelog"))


ORDER_PAYMENT_LEFT_JOIN_SQL = """
SELECT t.order_id, t.product_name, t.order_time, p.pay_type, p.pay_time
FROM trade_order t LEFT JOIN payment p ON t.order_id = p.order_id
"""


def order_payment_window_counts(spark: SparkSession, base: str, size_ms: int = HOUR) -> DataFrame:
    """Interval-join pairs per product and hour of payment time."""
    pairs = paid_within(load(spark, base, "trade_order"), load(spark, base, "payment"))
    return windowed_agg(
        pairs, "pay_time", size_ms, ["product_name"],
        [F.count(F.lit(1)).alias("pairs"), F.count_distinct("order_id").alias("distinct_orders")],
    )


ORDER_PAYMENT_WINDOW_COUNTS_SQL = f"""
WITH j AS ({ORDER_PAYMENT_INTERVAL_JOIN_SQL}),
m AS (SELECT *, epoch_us(pay_time) // 1000 AS ms FROM j)
SELECT product_name, epoch_ms(ms - ms % 3600000) AS win_start, epoch_ms(ms - ms % 3600000 + 3600000) AS win_end,
       count(*)::BIGINT AS pairs, count(DISTINCT order_id)::BIGINT AS distinct_orders
FROM m GROUP BY ALL
"""


def unpaid_orders(orders: DataFrame, payments: DataFrame, bound_ms: int = HOUR) -> DataFrame:
    """Distinct orders with no payment within ``bound_ms`` (inclusive), and the
    number of their payment rows after that bound.

    Payments are matched by order id and aggregated per order before the
    result is filtered, so each order is one group however often it was paid.
    """
    o = orders.dropDuplicates(["order_id"]).select("order_id", "product_name", "order_time").alias("o")
    p = payments.where(F.col("pay_time").isNotNull()).select("order_id", "pay_time").alias("p")
    upper = F.col("o.order_time") + interval(bound_ms)
    joined = o.join(p, F.col("o.order_id") == F.col("p.order_id"), "left")
    agg = joined.groupBy(F.col("o.order_id").alias("order_id")).agg(
        F.first("o.product_name").alias("product_name"),
        F.first("o.order_time").alias("order_time"),
        F.count_if(F.col("p.pay_time").between(F.col("o.order_time"), upper)).alias("_within"),
        F.count_if(F.col("p.pay_time") > upper).alias("later_payments"),
    )
    return agg.where(F.col("_within") == 0).select(
        "order_id", "product_name", "order_time", F.col("later_payments").cast("bigint")
    )


def unpaid_orders_within_hour(spark: SparkSession, base: str) -> DataFrame:
    return unpaid_orders(load(spark, base, "trade_order"), load(spark, base, "payment"))


UNPAID_ORDERS_WITHIN_HOUR_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_name, order_time FROM trade_order)
SELECT o.order_id, o.product_name, o.order_time,
       (SELECT count(*) FROM payment p WHERE p.order_id = o.order_id
          AND p.pay_time > o.order_time + INTERVAL 1 HOUR)::BIGINT AS later_payments
FROM o
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.order_id = o.order_id
                  AND p.pay_time BETWEEN o.order_time AND o.order_time + INTERVAL 1 HOUR)
"""


def settle(orders: DataFrame, payments: DataFrame, bound_ms: int = HOUR) -> DataFrame:
    """One row per order id of either table: its order, its payments and how they settle it.

    ``status`` is ``no_order``, ``unpaid``, ``in_time`` (a payment up to ``bound_ms`` after the
    order, both ends included) or ``out_of_time``.  Copies of a row count once, and payments
    without an order id not at all.  Payments look up their order, and one aggregation then
    takes them together with the orders themselves, so unpaid orders need no join of their own.
    """
    own = orders.where("order_id IS NOT NULL").dropDuplicates(["order_id"]).select("order_id", "product_name", "order_time", F.lit(True).alias("_known"))
    paid = payments.where("order_id IS NOT NULL").dropDuplicates(["pay_id"]).select("order_id", "pay_id", "pay_time")
    rows = paid.join(own, "order_id", "left").unionByName(own, allowMissingColumns=True)
    in_time = F.col("pay_time").between(F.col("order_time"), F.col("order_time") + interval(bound_ms))
    settled = rows.groupBy("order_id").agg(
        F.max("product_name").alias("product_name"), F.max("order_time").alias("order_time"),
        F.count("pay_id").alias("payments"), F.min("pay_time").alias("first_pay_time"),
        F.max("_known").alias("_known"), F.max(in_time).alias("_in_time"),
    )
    status = F.when(F.col("_known").isNull(), "no_order").when(F.col("payments") == 0, "unpaid").when(F.col("_in_time"), "in_time")
    return settled.select("order_id", "product_name", "order_time", "payments", "first_pay_time", status.otherwise("out_of_time").alias("status"))


def order_payment_reconciliation(spark: SparkSession, base: str, stray_path: str | None = None) -> DataFrame:
    """Orders and payments settled both ways; payments without an order id are written to ``stray_path``.

    Without a path they go to a fresh scratch folder.
    """
    payments = load(spark, base, "payment")
    payments.where("order_id IS NULL").write.parquet(stray_path or scratch_dir(spark, "stray-payments"))
    return settle(load(spark, base, "trade_order"), payments)


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_name, order_time FROM trade_order),
p AS (SELECT DISTINCT pay_id, order_id, pay_time FROM payment WHERE order_id IS NOT NULL),
g AS (SELECT order_id, count(*)::BIGINT AS payments, min(pay_time) AS first_pay_time FROM p GROUP BY order_id),
i AS (SELECT DISTINCT order_id FROM o JOIN p USING (order_id) WHERE pay_time BETWEEN order_time AND order_time + INTERVAL 1 HOUR)
SELECT order_id, product_name, order_time, coalesce(payments, 0) AS payments, first_pay_time,
       CASE WHEN order_time IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid'
            WHEN order_id IN (SELECT order_id FROM i) THEN 'in_time' ELSE 'out_of_time' END AS status
FROM o FULL JOIN g USING (order_id)
"""


def time_conversions(orders: DataFrame, window_ms: int = 60_000) -> DataFrame:
    numbered = number_rows(orders, ["ingest_time", "order_id"], "row_no")
    ms = F.unix_millis("order_time")
    start = ms - F.pmod(ms, F.lit(window_ms))
    return numbered.select(
        F.col("row_no").cast("bigint"),
        "order_id",
        ms.alias("order_ms"),
        (F.col("order_time") + interval(HOUR)).alias("plus_hour"),
        format_millis("order_time").alias("text"),
        F.timestamp_millis(start).alias("win_start"),
        F.timestamp_millis(start + F.lit(window_ms)).alias("win_end"),
        F.timestamp_millis(ms).alias("back"),
    )


def event_time_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Order times as epoch ms, shifted by an hour, formatted, windowed and back."""
    return time_conversions(load(spark, base, "trade_order"))


EVENT_TIME_CONVERSIONS_SQL = """
WITH n AS (SELECT row_number() OVER (ORDER BY ingest_time, order_id) AS row_no, order_id, order_time,
                  epoch_ms(order_time) AS ms FROM trade_order)
SELECT row_no, order_id, ms AS order_ms, order_time + INTERVAL 1 HOUR AS plus_hour,
       strftime(order_time, '%Y-%m-%d %H:%M:%S.%g') AS text,
       epoch_ms(ms - ms % 60000) AS win_start, epoch_ms(ms - ms % 60000 + 60000) AS win_end,
       epoch_ms(ms) AS back
FROM n
"""

SNAPSHOT_CUTOFF = dt.datetime(2024, 3, 7, 12, 0, 0)


def snapshot_changes(orders: DataFrame, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Retractions and additions turning the counts before ``cutoff`` into the
    counts over all rows, per product name (null is its own product).

    Both snapshots come from one aggregation: a product's old count is the
    number of its rows ingested before the cutoff.
    """
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    counts = orders.groupBy("product_name").agg(
        F.count_if(F.col("ingest_time") < cut).alias("_old"), F.count(F.lit(1)).alias("_new")
    )
    changed = counts.where(F.col("_old") != F.col("_new"))
    retract = changed.where(F.col("_old") > 0).select(
        F.lit(False).alias("is_add"), "product_name", F.col("_old").cast("bigint").alias("cnt")
    )
    add = changed.select(F.lit(True).alias("is_add"), "product_name", F.col("_new").cast("bigint").alias("cnt"))
    return retract.unionByName(add)


def changelog_between_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_changes(load(spark, base, "trade_order"))


CHANGELOG_BETWEEN_SNAPSHOTS_SQL = """
WITH old AS (SELECT product_name, count(*) AS cnt FROM trade_order
             WHERE ingest_time < TIMESTAMPTZ '2024-03-07 12:00:00+00' GROUP BY product_name),
new AS (SELECT product_name, count(*) AS cnt FROM trade_order GROUP BY product_name),
d AS (SELECT o.product_name AS op, o.cnt AS oc, n.product_name AS np, n.cnt AS nc
      FROM old o FULL JOIN new n ON o.product_name IS NOT DISTINCT FROM n.product_name
      WHERE o.cnt IS DISTINCT FROM n.cnt)
SELECT false AS is_add, op AS product_name, oc::BIGINT AS cnt FROM d WHERE oc IS NOT NULL
UNION ALL
SELECT true AS is_add, np AS product_name, nc::BIGINT AS cnt FROM d WHERE nc IS NOT NULL
"""
