"""Small hand-built tables written as Parquet, in the stored table schemas."""

import datetime as dt
import tempfile

from tidemark.sources.tables import TABLE_SCHEMAS

UTC = dt.timezone.utc


def ts_ms(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def ingest(i):
    """A distinct, increasing ingest time for arrival ``i``."""
    return dt.datetime(2024, 3, 4, tzinfo=UTC) + dt.timedelta(seconds=i)


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="tidemark-fixture-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
