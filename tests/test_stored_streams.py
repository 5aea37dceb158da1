"""Stream jobs on tables of every form: folders, single files and tables without rows."""

import glob
import os

import pytest

from tests.tables import ingest, ts_ms, write_tables
from tidemark.plans import trade
from tidemark.streaming import jobs, pairs

T0 = 1_900_000_000_000
DAY = 86_400_000

# Made-up orders and payments; the second pair arrives five days after all others.
ORDERS = [("T1", "kite", ts_ms(T0 + 9 * DAY), ingest(1)), ("T2", "drum", ts_ms(T0), ingest(500_000))]
PAYS = [(1, "T1", "card", ts_ms(T0 + 9 * DAY + 5), ingest(2)), (2, "T2", "cash", ts_ms(T0 + 5), ingest(500_001))]


@pytest.mark.parametrize("single_files", [False, True])
def test_order_payment_pairs_however_late_and_as_a_view(spark, tmp_path, single_files):
    base = write_tables(spark, {"trade_order": ORDERS, "payment": PAYS})
    if single_files:
        for name in ("trade_order", "payment"):
            os.link(glob.glob(f"{base}/{name}.parquet/part-*")[0], tmp_path / f"{name}.parquet")
        base = str(tmp_path)
    found = sorted(r.order_id for r in pairs.paid_orders(spark, base).collect())
    assert found == ["T1", "T2"] == sorted(r.order_id for r in trade.order_payment_interval_join(spark, base).collect())
    assert spark.sql("SELECT count(*) FROM paid_orders").first()[0] == 2


def test_late_pairs_match_across_batches(spark, tmp_path):
    from tidemark.sources.tables import TABLE_SCHEMAS

    job = pairs.PaidOrderStream(spark, f"{tmp_path}/job")

    def run():
        stream = lambda name: spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
        both = pairs.orders_with_payments(stream("trade_order"), stream("payment"))
        jobs.run_available(both.writeStream.foreachBatch(job.process), f"{tmp_path}/checkpoint")

    for order, pay in zip(ORDERS, PAYS):  # each pair arrives in a run of its own, from the same checkpoint
        spark.createDataFrame([order], TABLE_SCHEMAS["trade_order"]).write.mode("append").parquet(f"{tmp_path}/trade_order")
        spark.createDataFrame([pay], TABLE_SCHEMAS["payment"]).write.mode("append").parquet(f"{tmp_path}/payment")
        run()
    assert sorted(r.order_id for r in job.pairs().collect()) == ["T1", "T2"]


def test_tables_without_rows(spark):
    base = write_tables(spark, {name: [] for name in ("page_access", "trade_order", "payment", "keyed_event")})
    assert jobs.region_page_views_stream(spark, base).count() == 0
    assert jobs.band_join_window_counts_stream(spark, base).count() == 0
    assert pairs.paid_orders(spark, base).count() == 0
