"""Item-sale jobs: a sale stream with watermark marker rows mixed in.

Sale rows have a null ``watermark``; marker rows carry only ``watermark``, the
highest sale time so far (a few markers are mistyped and point far back).
Rows are in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running
from tidemark.operators.watermarks import marker_trace
from tidemark.sources.tables import load


def rolling_max(sales: DataFrame, key: str, order: list[str], value: str, preceding: int = 2) -> DataFrame:
    """Max of ``value`` over each row and the ``preceding`` rows before it per key.

    Rows are numbered per key with a distributed scan; each row then sends its
    value to itself and the next ``preceding`` positions, and a grouped max per
    (key, position) gives the frame result.  A busy key is spread over tasks by
    position instead of being sorted in one window partition.
    """
    numbered = running(sales, order, {"_pos": Agg("count")}, partition_by=[key])
    sends = numbered.select(
        F.col(key).alias("_k"),
        F.explode(F.sequence(F.col("_pos"), F.col("_pos") + F.lit(preceding))).alias("_at"),
        F.col(value).alias("_v"),
    )
    frames = sends.groupBy("_k", "_at").agg(F.max("_v").alias("_frame_max"))
    cond = numbered[key].eqNullSafe(frames["_k"]) & (numbered["_pos"] == frames["_at"])
    return numbered.join(frames, cond, "left").drop("_k", "_at")


def item_rolling_max_price(spark: SparkSession, base: str) -> DataFrame:
    """Highest price among each sale and the two before it of the same item type."""
    sales = load(spark, base, "item_sale").where(
        F.col("watermark").isNull() & F.col("on_sell_time").isNotNull()
    ).select("seq", "item_id", "item_type", "on_sell_time", "price")
    out = rolling_max(sales, "item_type", ["on_sell_time", "seq"], "price")
    return out.select("seq", "item_id", "item_type", "on_sell_time", "price", F.col("_frame_max").alias("max_price"))


ITEM_ROLLING_MAX_PRICE_SQL = """
SELECT seq, item_id, item_type, on_sell_time, price,
       max(price) OVER (PARTITION BY item_type ORDER BY on_sell_time, seq
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_price
FROM item_sale WHERE watermark IS NULL AND on_sell_time IS NOT NULL
"""


def marker_watermark_trace(spark: SparkSession, base: str) -> DataFrame:
    """Watermarks taken from marker rows, with sales behind them flagged late."""
    rows = load(spark, base, "item_sale").select("seq", "on_sell_time", "watermark")
    traced = marker_trace(rows, ["seq"], "watermark")
    is_marker = F.col("watermark").isNotNull()
    late = F.when(~is_marker, F.coalesce(F.col("on_sell_time") <= F.col("wm_in_force"), F.lit(False)))
    return traced.select("seq", is_marker.alias("is_marker"), "on_sell_time", "wm", late.alias("late"))


MARKER_WATERMARK_TRACE_SQL = """
SELECT seq, watermark IS NOT NULL AS is_marker, on_sell_time,
       max(watermark) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS wm,
       CASE WHEN watermark IS NULL
            THEN coalesce(on_sell_time <= max(watermark) OVER (ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) END AS late
FROM item_sale
"""
