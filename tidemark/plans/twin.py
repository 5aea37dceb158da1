"""Jobs over two order streams, A and B, stored in one table.

Order numbers repeat within and across streams, so joins multiply repeated
keys; a null order number never matches.  Arrival order is ``ingest_time`` then
``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changelog import OuterJoin, fold_changelog, outer_join_changelog
from tidemark.sources.tables import load

A_COLS = ["a_row_id", "a_id", "product1", "amount1"]
B_COLS = ["b_row_id", "b_id", "product2", "amount2"]
PAYLOAD = A_COLS + B_COLS
ARRIVAL = ["ingest_time", "row_id"]


def streams(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    a = orders.where(F.col("stream") == "A").select(
        F.col("row_id").alias("a_row_id"), F.col("order_no").alias("a_id"),
        F.col("product").alias("product1"), F.col("amount").alias("amount1"),
    )
    b = orders.where(F.col("stream") == "B").select(
        F.col("row_id").alias("b_row_id"), F.col("order_no").alias("b_id"),
        F.col("product").alias("product2"), F.col("amount").alias("amount2"),
    )
    return a, b


def right_join(orders: DataFrame) -> DataFrame:
    a, b = streams(orders)
    return a.join(b, a["a_id"] == b["b_id"], "right").select(*PAYLOAD)


def twin_order_right_join(spark: SparkSession, base: str) -> DataFrame:
    """Every B row with each A row of its order number, or padded with nulls."""
    return right_join(load(spark, base, "twin_order"))


TWIN_ORDER_RIGHT_JOIN_SQL = """
SELECT a.row_id AS a_row_id, a.order_no AS a_id, a.product AS product1, a.amount AS amount1,
       b.row_id AS b_row_id, b.order_no AS b_id, b.product AS product2, b.amount AS amount2
FROM (SELECT * FROM twin_order WHERE stream = 'A') a
RIGHT JOIN (SELECT * FROM twin_order WHERE stream = 'B') b ON a.order_no = b.order_no
"""


def twin_order_where_join(spark: SparkSession, base: str, min_amount: int = 2) -> DataFrame:
    """Fluent join whose condition arrives as a later filter, then a projection.

    Catalyst moves the equality into the join and pushes the amount test below it.
    """
    a, b = streams(load(spark, base, "twin_order"))
    return (
        a.join(b)
        .where((F.col("a_id") == F.col("b_id")) & (F.col("amount1") > min_amount))
        .select("a_row_id", "a_id", "b_row_id", "b_id", "product1", "amount1")
    )


TWIN_ORDER_WHERE_JOIN_SQL = """
SELECT a.row_id AS a_row_id, a.order_no AS a_id, b.row_id AS b_row_id, b.order_no AS b_id,
       a.product AS product1, a.amount AS amount1
FROM twin_order a, twin_order b
WHERE a.stream = 'A' AND b.stream = 'B' AND a.order_no = b.order_no AND a.amount > 2
"""


def twin_order_filter(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Right-join rows whose A amount exceeds ``threshold``; padded rows fail."""
    return right_join(load(spark, base, "twin_order")).where(F.col("amount1") > threshold)


TWIN_ORDER_FILTER_SQL = f"SELECT * FROM ({TWIN_ORDER_RIGHT_JOIN_SQL}) WHERE amount1 > 3"


#: The right join as a changelog: B rows are preserved, and padded until an A row of their order number arrives.
OUTER_JOIN = OuterJoin(
    "order_no", "stream", "B", "A",
    preserved_cols=[("b_row_id", "row_id"), ("b_id", "order_no"), ("product2", "product"), ("amount2", "amount")],
    other_cols=[("a_row_id", "row_id"), ("a_id", "order_no"), ("product1", "product"), ("amount1", "amount")],
    order=ARRIVAL,
)


def twin_order_outer_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The right join of the two order streams, emitted as changes in arrival order."""
    return outer_join_changelog(load(spark, base, "twin_order"), OUTER_JOIN)


TWIN_ORDER_OUTER_CHANGELOG_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY ingest_time, row_id) AS arr FROM twin_order),
k AS (SELECT *,
        coalesce(sum(CASE WHEN stream = 'A' THEN 1 ELSE 0 END) OVER (PARTITION BY order_no ORDER BY arr
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ca,
        coalesce(sum(CASE WHEN stream = 'B' THEN 1 ELSE 0 END) OVER (PARTITION BY order_no ORDER BY arr
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cb
      FROM r),
e AS (SELECT *, CASE WHEN order_no IS NULL THEN (CASE WHEN stream = 'B' THEN 1 ELSE 0 END)
                     WHEN stream = 'B' THEN greatest(ca, 1)
                     WHEN ca = 0 THEN 2 * cb ELSE cb END AS n FROM k),
b AS (SELECT *, coalesce(sum(n) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
      FROM e),
xa AS (SELECT * FROM b WHERE stream = 'A' AND order_no IS NOT NULL),
xb AS (SELECT * FROM b WHERE stream = 'B')
SELECT (base + 1)::BIGINT AS seq, true AS is_add, NULL::BIGINT AS a_row_id, NULL::BIGINT AS a_id,
       NULL::VARCHAR AS product1, NULL::INTEGER AS amount1,
       row_id AS b_row_id, order_no AS b_id, product AS product2, amount AS amount2
FROM xb WHERE order_no IS NULL OR ca = 0
UNION ALL
SELECT (xb.base + xa.ca + 1)::BIGINT, true, xa.row_id, xa.order_no, xa.product, xa.amount,
       xb.row_id, xb.order_no, xb.product, xb.amount
FROM xa JOIN xb ON xa.order_no = xb.order_no WHERE xa.arr < xb.arr
UNION ALL
SELECT (xa.base + CASE WHEN xa.ca = 0 THEN xa.cb ELSE 0 END + xb.cb + 1)::BIGINT, true,
       xa.row_id, xa.order_no, xa.product, xa.amount, xb.row_id, xb.order_no, xb.product, xb.amount
FROM xa JOIN xb ON xa.order_no = xb.order_no WHERE xa.arr > xb.arr
UNION ALL
SELECT (xa.base + xb.cb + 1)::BIGINT, false, NULL, NULL, NULL, NULL,
       xb.row_id, xb.order_no, xb.product, xb.amount
FROM xa JOIN xb ON xa.order_no = xb.order_no WHERE xa.arr > xb.arr AND xa.ca = 0
"""


def materialize_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Fold the twin-order changelog back into the current right-join table."""
    return fold_changelog(twin_order_outer_changelog(spark, base), PAYLOAD)


MATERIALIZE_CHANGELOG_SQL = TWIN_ORDER_RIGHT_JOIN_SQL
