"""Customer and order jobs over the shop tables.

shop_customer has one row per ``c_id``; shop_order rows carry the customer id
(which may be null or name no customer) and the order time as text.  Ids are
compared exactly, including case and blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import json_envelope
from tidemark.functions.text import concat_around
from tidemark.functions.time import parse_datetime_strict
from tidemark.operators.scan import Agg, running
from tidemark.session import scratch_dir
from tidemark.sources.tables import load, named_table


def join_customers_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join; the order's ``c_id`` is kept as ``o_c_id``."""
    o = orders.withColumnRenamed("c_id", "o_c_id")
    joined = customers.join(o, customers["c_id"] == o["o_c_id"], "inner")
    return joined.select("c_id", "c_name", "c_desc", "o_id", "o_c_id", "o_time", "o_desc")


def customer_order_join(spark: SparkSession, base: str) -> DataFrame:
    """Every matching customer and order pair (the net result of the join changelog)."""
    return join_customers_orders(load(spark, base, "shop_customer"), load(spark, base, "shop_order"))


CUSTOMER_ORDER_JOIN_SQL = """
SELECT c.c_id, c.c_name, c.c_desc, o.o_id, o.c_id AS o_c_id, o.o_time, o.o_desc
FROM shop_customer c JOIN shop_order o ON o.c_id = c.c_id
"""


def order_counts(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("c_id").isNotNull())
        .groupBy("c_id")
        .agg(F.count("o_id").alias("o_count"))
    )


def customer_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders per customer id (ids without a customer row still count)."""
    return order_counts(load(spark, base, "shop_order"))


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c_id, count(o_id)::BIGINT AS o_count FROM shop_order WHERE c_id IS NOT NULL GROUP BY c_id
"""


def count_changelog(orders: DataFrame, key: str = "c_id", order_col: str = "o_id") -> DataFrame:
    """Running count per key as a changelog in arrival (``order_col``) order.

    The k-th order of a key emits a retraction of count k - 1 (when k > 1) and
    then an addition of count k.  ``seq`` numbers emitted rows globally: it is
    the running total of rows emitted by earlier orders, found with two
    distributed scans (per-key rank, then a global prefix sum).
    """
    kept = orders.where(F.col(key).isNotNull()).select(key, order_col)
    ranked = running(kept, [order_col], {"_k": Agg("count")}, partition_by=[key])
    ranked = ranked.withColumn("_emit", F.when(F.col("_k") > 1, 2).otherwise(1))
    based = running(ranked, [order_col], {"_base": Agg("sum", "_emit", inclusive=False)})
    retract = F.struct(
        (F.col("_base") + 1).alias("seq"), F.lit(False).alias("is_add"), (F.col("_k") - 1).alias("o_count")
    )
    add = F.struct(
        (F.col("_base") + F.col("_emit")).alias("seq"), F.lit(True).alias("is_add"), F.col("_k").alias("o_count")
    )
    # One pass: each order emits its retraction (if any) and its addition.
    changes = F.when(F.col("_k") > 1, F.array(retract, add)).otherwise(F.array(add))
    out = based.select(key, F.explode(changes).alias("_c"))
    return out.select(
        F.col("_c.seq").cast("bigint").alias("seq"), F.col("_c.is_add").alias("is_add"), key,
        F.col("_c.o_count").cast("bigint").alias("o_count"),
    )


def customer_order_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    return count_changelog(load(spark, base, "shop_order"))


CUSTOMER_ORDER_COUNT_CHANGELOG_SQL = """
WITH o AS (SELECT o_id, c_id, row_number() OVER (PARTITION BY c_id ORDER BY o_id) AS k
           FROM shop_order WHERE c_id IS NOT NULL),
e AS (SELECT *, CASE WHEN k > 1 THEN 2 ELSE 1 END AS n FROM o),
b AS (SELECT *, coalesce(sum(n) OVER (ORDER BY o_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS base FROM e)
SELECT (base + 1)::BIGINT AS seq, false AS is_add, c_id, (k - 1)::BIGINT AS o_count FROM b WHERE k > 1
UNION ALL
SELECT (base + n)::BIGINT AS seq, true AS is_add, c_id, k::BIGINT AS o_count FROM b
"""


def customer_greeting_concat(spark: SparkSession, base: str) -> DataFrame:
    """``c_name || ' come ' || c_desc`` per customer, null when the description is."""
    c = load(spark, base, "shop_customer")
    return c.select("c_id", "c_name", concat_around("c_name", " come ", "c_desc").alias("greeting"))


CUSTOMER_GREETING_CONCAT_SQL = """
SELECT c_id, c_name, c_name || ' come ' || c_desc AS greeting FROM shop_customer
"""


def parse_times(orders: DataFrame) -> DataFrame:
    ts = parse_datetime_strict("o_time")
    return orders.select(
        "o_id",
        "o_time",
        ts.alias("order_ts"),
        F.unix_millis(ts).alias("order_ms"),
        F.when(F.col("o_time").isNull(), "null").when(ts.isNotNull(), "ok").otherwise("bad").alias("status"),
    )


def parse_order_times(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Order times as timestamps; unparsable values are flagged, not fatal.

    With ``quarantine_path`` the bad rows are also written there.
    """
    out = parse_times(load(spark, base, "shop_order"))
    if quarantine_path:
        out.where(F.col("status") == "bad").write.parquet(quarantine_path)
    return out


def parse_order_times_job(spark: SparkSession, base: str) -> DataFrame:
    """parse_order_times with bad rows written to a fresh scratch folder."""
    return parse_order_times(spark, base, quarantine_path=scratch_dir(spark, "order-time-quarantine"))


PARSE_ORDER_TIMES_SQL = """
SELECT o_id, o_time, ts AS order_ts, epoch_ms(ts)::BIGINT AS order_ms,
       CASE WHEN o_time IS NULL THEN 'null' WHEN ts IS NOT NULL THEN 'ok' ELSE 'bad' END AS status
FROM (SELECT *, CASE WHEN regexp_full_match(o_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(o_time, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM shop_order)
"""


def customer_messages(customers: DataFrame, keep_nulls: bool) -> DataFrame:
    header = F.struct(F.col("c_id").alias("id"))
    body = F.struct(F.col("c_name").alias("name"), F.col("c_desc").alias("desc"))
    return customers.select("c_id", json_envelope(header, body, keep_nulls).alias("json"))


def json_envelope_keep_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Each customer as ``{"header": {"id"}, "body": {"name", "desc"}}`` with nulls written."""
    return customer_messages(load(spark, base, "shop_customer"), keep_nulls=True)


def json_envelope_drop_nulls(spark: SparkSession, base: str) -> DataFrame:
    """The same message with null members left out."""
    return customer_messages(load(spark, base, "shop_customer"), keep_nulls=False)


JSON_ENVELOPE_KEEP_NULLS_SQL = """
SELECT c_id, json_object('header', json_object('id', c_id),
                         'body', json_object('name', c_name, 'desc', c_desc))::VARCHAR AS json
FROM shop_customer
"""

JSON_ENVELOPE_DROP_NULLS_SQL = """
SELECT c_id, CASE WHEN c_desc IS NULL
                  THEN json_object('header', json_object('id', c_id), 'body', json_object('name', c_name))
                  ELSE json_object('header', json_object('id', c_id),
                                   'body', json_object('name', c_name, 'desc', c_desc)) END::VARCHAR AS json
FROM shop_customer
"""


def named_table_scan(
    spark: SparkSession,
    base: str,
    name: str = "customer_tab",
    columns: tuple[str, ...] = ("id", "name", "description"),
) -> DataFrame:
    """shop_customer under a table name with its columns renamed by position."""
    return named_table(spark, load(spark, base, "shop_customer"), name, list(columns))


NAMED_TABLE_SCAN_SQL = """
SELECT c_id AS id, c_name AS name, c_desc AS description FROM shop_customer
"""
