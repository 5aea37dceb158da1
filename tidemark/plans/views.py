"""SQL over the event tables registered as named views.

``page_access`` is registered with an event-time column ``rowtime`` (the access
time as a timestamp) and, when requested, a watermark on it; the other tables
are registered as stored.  Callers then submit any Spark SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import parse_datetime_strict
from tidemark.plans import trade
from tidemark.plans.shop import PARSE_ORDER_TIMES_SQL
from tidemark.sources.tables import load, register_views

VIEW_TABLES = ("page_access", "shop_customer", "shop_order", "trade_order", "payment")

# The default statement: each day's page views beside its orders and payments. Shop orders
# have text times and count on the date that these begin with, if their customer is known.
DEFAULT_SQL = """
WITH visits AS (
  SELECT CAST(rowtime AS DATE) AS day, count(DISTINCT access_id) AS views
  FROM page_access WHERE access_time IS NOT NULL GROUP BY 1
), shop AS (
  SELECT substr(o_time, 1, 10) AS day, count(*) AS shop_orders
  FROM shop_order JOIN shop_customer ON shop_order.c_id = shop_customer.c_id GROUP BY 1
), trade AS (
  SELECT CAST(order_time AS DATE) AS day, count(DISTINCT order_id) AS trade_orders FROM trade_order GROUP BY 1
), paid AS (
  SELECT CAST(pay_time AS DATE) AS day, count(DISTINCT pay_id) AS payments FROM payment GROUP BY 1
)
SELECT visits.day, views, coalesce(shop_orders, 0) AS shop_orders,
  coalesce(trade_orders, 0) AS trade_orders, coalesce(payments, 0) AS payments
FROM visits
LEFT JOIN shop ON CAST(visits.day AS STRING) = shop.day
LEFT JOIN trade ON visits.day = trade.day
LEFT JOIN paid ON visits.day = paid.day
"""


def register_event_views(spark: SparkSession, base: str, event_time: bool = True) -> None:
    frames = {name: load(spark, base, name) for name in VIEW_TABLES}
    if event_time:
        frames["page_access"] = frames["page_access"].withColumn(
            "rowtime", F.timestamp_millis("access_time")
        )
    register_views(spark, frames)


def register_stream_views(
    spark: SparkSession, base: str, event_time: bool = True, max_delay: str = "5 seconds"
) -> None:
    """Register the tables as streaming views (file streams with explicit
    schemas); with ``event_time`` page_access gets ``rowtime`` and a watermark
    ``max_delay`` behind it, so windowed SQL over it can run in append mode."""
    from tidemark.streaming.jobs import table_stream

    frames = {name: table_stream(spark, base, name) for name in VIEW_TABLES}
    if event_time:
        frames["page_access"] = (
            frames["page_access"]
            .withColumn("rowtime", F.timestamp_millis("access_time"))
            .withWatermark("rowtime", max_delay)
        )
    register_views(spark, frames)


def sql_over_views(spark: SparkSession, base: str, sql: str = DEFAULT_SQL, event_time: bool = True) -> DataFrame:
    """Register the tables as views and answer ``sql`` over them."""
    register_event_views(spark, base, event_time)
    return spark.sql(sql)


# Each day's figures from visits to payments. Every event table gives its own daily counts, in
# long form, so a day on which only one of them has rows is kept without joining days.
DAILY_OVERVIEW = """
WITH figures AS (
  SELECT CAST(rowtime AS DATE) AS day, 'page_views' AS what, count(DISTINCT access_id) AS n FROM page_access GROUP BY 1
  UNION ALL SELECT CAST(rowtime AS DATE), 'visitors', count(DISTINCT user_id) FROM page_access GROUP BY 1
  UNION ALL SELECT CAST(order_ts AS DATE), 'shop_orders', count(*) FROM shop_order GROUP BY 1
  UNION ALL SELECT CAST(order_ts AS DATE), 'buyers', count(DISTINCT c_id) FROM shop_order LEFT SEMI JOIN shop_customer USING (c_id) GROUP BY 1
  UNION ALL SELECT CAST(order_time AS DATE), 'trade_orders', count(DISTINCT order_id) FROM trade_order GROUP BY 1
  UNION ALL SELECT CAST(order_time AS DATE), 'paid_orders', count(DISTINCT order_id) FROM paid_orders GROUP BY 1
  UNION ALL SELECT CAST(pay_time AS DATE), 'payments', count(DISTINCT pay_id) FROM payment GROUP BY 1
)
SELECT * FROM figures
PIVOT (sum(n) FOR what IN ('page_views', 'visitors', 'shop_orders', 'buyers', 'trade_orders', 'paid_orders', 'payments'))
WHERE day IS NOT NULL
"""
FIGURES = ["page_views", "visitors", "shop_orders", "buyers", "trade_orders", "paid_orders", "payments"]


def register_shop_views(spark: SparkSession, base: str) -> None:
    """The event tables as views, shop orders with their time as ``order_ts``, and ``paid_orders``.

    ``paid_orders`` has each order with its payments within the hour.
    """
    register_event_views(spark, base)
    timed = load(spark, base, "shop_order").withColumn("order_ts", parse_datetime_strict("o_time"))
    register_views(spark, {"shop_order": timed, "paid_orders": trade.order_payment_interval_join(spark, base)})


def shop_daily_overview(spark: SparkSession, base: str, sql: str | None = None) -> DataFrame:
    """Daily figures of the shop, or the answer to other ``sql`` over the views of :func:`register_shop_views`."""
    register_shop_views(spark, base)
    return spark.sql(sql) if sql else spark.sql(DAILY_OVERVIEW).fillna(0, FIGURES)


SHOP_DAILY_OVERVIEW_SQL = f"""
WITH a AS (SELECT DISTINCT access_id, user_id, CAST(epoch_ms(access_time) AS DATE) AS day FROM page_access WHERE access_time IS NOT NULL),
s AS (SELECT c_id, CAST(order_ts AS DATE) AS day FROM shop_order JOIN ({PARSE_ORDER_TIMES_SQL}) USING (o_id) WHERE order_ts IS NOT NULL),
b AS (SELECT * FROM s WHERE c_id IN (SELECT c_id FROM shop_customer)),
t AS (SELECT DISTINCT order_id, CAST(order_time AS DATE) AS day FROM trade_order),
i AS (SELECT DISTINCT order_id, CAST(order_time AS DATE) AS day FROM ({trade.ORDER_PAYMENT_INTERVAL_JOIN_SQL})),
p AS (SELECT DISTINCT pay_id, CAST(pay_time AS DATE) AS day FROM payment WHERE pay_time IS NOT NULL),
d AS (SELECT day FROM a UNION SELECT day FROM s UNION SELECT day FROM t UNION SELECT day FROM p)
SELECT day, (SELECT count(*) FROM a WHERE a.day = d.day)::BIGINT AS page_views,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day = d.day)::BIGINT AS visitors,
       (SELECT count(*) FROM s WHERE s.day = d.day)::BIGINT AS shop_orders,
       (SELECT count(DISTINCT c_id) FROM b WHERE b.day = d.day)::BIGINT AS buyers,
       (SELECT count(*) FROM t WHERE t.day = d.day)::BIGINT AS trade_orders,
       (SELECT count(*) FROM i WHERE i.day = d.day)::BIGINT AS paid_orders,
       (SELECT count(*) FROM p WHERE p.day = d.day)::BIGINT AS payments
FROM d
"""
