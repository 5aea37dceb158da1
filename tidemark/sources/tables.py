"""Stored event tables, with the explicit schemas streams need.

Tables are Parquet folders or files named ``<name>.parquet`` under a base
folder.  Batch reads take the schema from Parquet; streaming reads pass the
schema below, because a file stream may not infer one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import configure

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "page_access": T.StructType([
        T.StructField("access_id", T.LongType()),
        T.StructField("access_time", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "access_count": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("access_time", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("access_count", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "click_lines": T.StructType([
        T.StructField("offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "item_sale": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("on_sell_time", T.LongType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("watermark", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "shop_customer": T.StructType([
        T.StructField("c_id", T.StringType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_desc", T.StringType()),
    ]),
    "shop_order": T.StructType([
        T.StructField("o_id", T.StringType()),
        T.StructField("c_id", T.StringType()),
        T.StructField("o_time", T.StringType()),
        T.StructField("o_desc", T.StringType()),
    ]),
    "trade_order": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "payment": T.StructType([
        T.StructField("pay_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("pay_type", T.StringType()),
        T.StructField("pay_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "keyed_event": T.StructType([
        T.StructField("ev_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("rt", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "twin_order": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "ride_csv": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "fare_csv": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ride_event": T.StructType([
        T.StructField("ride_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` (batch)."""
    configure(spark)
    return spark.read.parquet(table_path(base, name))


def named_table(
    spark: SparkSession, df: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    """Rename columns by position and register the rows as view ``name``.

    A list whose length differs from the column count is an error.
    """
    if len(columns) != len(df.columns):
        raise ValueError(
            f"{name}: {len(columns)} names given for {len(df.columns)} columns {df.columns}"
        )
    renamed = df.toDF(*columns)
    renamed.createOrReplaceTempView(name)
    return spark.table(name)


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temp view under its key."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
