"""Stream forms give the batch results, including across a stop and restart."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tests.tables import ingest
from tidemark.operators.changelog import OuterJoin, fold_changelog
from tidemark.plans import access, clicks, shop, trade, twin
from tidemark.sources.tables import TABLE_SCHEMAS
from tidemark.streaming import behavior, changelog, firings, jobs, pairs, replay


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


def test_replay_delivers_every_row_in_slices(spark, small, con):
    out = replay.replay_in_arrival_order(spark, small, slice_rows=7_000)
    sql = access.REPLAY_IN_ARRIVAL_ORDER_SQL.replace("// 10000", "// 7000")
    assert_same(out, con, sql)


def test_a_long_replay_takes_a_bounded_number_of_batches(spark, tmp_path):
    rows = [(i, i, "r", "u", "p", ingest(i)) for i in range(200)]
    out = replay.replay(spark, spark.createDataFrame(rows, TABLE_SCHEMAS["page_access"]), 1, f"{tmp_path}/replay")
    assert sorted((r["arrival_no"], r["slice_no"], r["access_id"]) for r in out.collect()) == [(i + 1, i + 1, i) for i in range(200)]
    assert len([x for x in os.listdir(f"{tmp_path}/replay/checkpoint/commits") if x.isdigit()]) == 12


def test_resumed_behavior_counts_equal_batch_counts(spark, small, con):
    out = behavior.resume_behavior_counts(spark, small, slices=3, stop_after=1)
    assert_same(out, con, clicks.CHANNEL_BEHAVIOR_COUNTS_SQL)


def test_region_refires_across_a_restart(spark, small, con):
    assert_same(firings.region_late_refires_stream(spark, small), con, access.REGION_LATE_REFIRES_SQL)


def test_upserted_page_views(spark, small, con):
    assert_same(jobs.region_page_views_stream(spark, small), con, access.REGION_PAGE_VIEWS_SQL)


def test_stream_joins(spark, small, con):
    assert_same(pairs.paid_orders(spark, small), con, trade.ORDER_PAYMENT_INTERVAL_JOIN_SQL)
    changes = jobs.customer_order_join_stream(spark, small)
    assert changes.where("NOT is_add").count() == 0
    assert_same(changes.drop("is_add"), con, shop.CUSTOMER_ORDER_JOIN_SQL)
    assert_same(pairs.click_pairs(spark, small), con, clicks.BEHAVIOR_WINDOW_SELF_JOIN_SQL)


def test_keyed_state_changelogs(spark, small, con):
    restarted = jobs.twin_order_changelog_stream(spark, small, slices=3, stop_after=1)
    assert_same(restarted, con, twin.TWIN_ORDER_OUTER_CHANGELOG_SQL)
    left = jobs.order_payment_changelog_stream(spark, small, slices=2)
    assert left.where("NOT is_add").count() > 0
    folded = Counter(map(tuple, fold_changelog(left, trade.PAIR_COLUMNS).collect()))
    assert folded == Counter(map(tuple, trade.order_payment_left_join(spark, small).collect()))


def test_firing_stream_carries_totals_across_restart(spark, small, con):
    from tidemark.plans import keyed
    from tidemark.streaming.firings import run_firings
    from tidemark.sources.tables import load

    job = run_firings(spark, load(spark, small, "keyed_event"), "key", "rt", ["ingest_time", "ev_id"],
                      10_000, 3_000, 5_000, slices=3, stop_after=2)
    assert_same(job.firings(), con, keyed.LATE_REFIRE_TOTALS_SQL)
    _, batch_drops = keyed.late_refire_totals_with_drops(spark, small)
    assert Counter(map(tuple, job.drops().collect())) == Counter(map(tuple, batch_drops.collect()))


def _run_to_end(stream_df, folder):
    query = (
        stream_df.writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{folder}/out")
    )
    query.awaitTermination()
    return query


def test_unpaid_order_alerts_once_the_hour_passes(spark, tmp_path):
    import datetime as dt

    from tidemark.sources.tables import TABLE_SCHEMAS

    t0 = dt.datetime(2024, 3, 4, 8, 0, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    # Made-up orders: 1 paid in time, 2 paid two hours later, 3 never paid, 9 moves the watermarks.
    orders = [("O1", "pen", t0, t0), ("O2", "cup", t0, t0), ("O3", "mug", t0, t0), ("O9", "hat", t0 + 600 * m, t0 + 600 * m)]
    pays = [(1, "O1", "card", t0 + 30 * m, t0 + 30 * m), (2, "O2", "cash", t0 + 120 * m, t0 + 120 * m),
            (9, "O9", "card", t0 + 601 * m, t0 + 601 * m)]
    spark.createDataFrame(orders, TABLE_SCHEMAS["trade_order"]).write.parquet(str(tmp_path / "orders"))
    spark.createDataFrame(pays, TABLE_SCHEMAS["payment"]).write.parquet(str(tmp_path / "pays"))
    o = spark.readStream.schema(TABLE_SCHEMAS["trade_order"]).parquet(str(tmp_path / "orders"))
    p = spark.readStream.schema(TABLE_SCHEMAS["payment"]).parquet(str(tmp_path / "pays"))
    _run_to_end(jobs.unpaid_order_alerts_stream(o, p), str(tmp_path / "run"))
    alerts = sorted(r.order_id for r in spark.read.parquet(str(tmp_path / "run/out")).collect())
    assert alerts == ["O2", "O3"]


def test_rolling_max_stream_upserts_late_sales(spark, small, con):
    from tidemark.plans import items
    from tidemark.streaming.rolling import item_rolling_max_price_stream

    assert_same(item_rolling_max_price_stream(spark, small, slices=3, stop_after=1), con,
                items.ITEM_ROLLING_MAX_PRICE_SQL)


def test_sql_over_stream_views(spark, small, tmp_path):
    from tidemark.plans import views

    views.register_stream_views(spark, small)
    windowed = spark.sql(
        "SELECT region, window(rowtime, '2 minutes') AS w, count(*) AS pv FROM page_access "
        "WHERE region IS NOT NULL GROUP BY region, window(rowtime, '2 minutes')"
    )
    assert windowed.isStreaming
    _run_to_end(windowed.select("region", "w.start", "pv"), str(tmp_path / "run"))
    assert spark.read.parquet(str(tmp_path / "run/out")).count() > 0


def test_replayed_batches_do_not_duplicate_output(spark, small, tmp_path):

    from tidemark.sources.tables import load
    from tidemark.streaming.behavior import BehaviorCountStream
    from tidemark.streaming.firings import FiringStream

    lines = load(spark, small, "click_lines").select("offset", "ingest_time", "line")
    first, second = lines.where(F.col("offset") < 4000), lines.where(F.col("offset") >= 4000)
    counts = BehaviorCountStream(spark, str(tmp_path / "counts"))
    counts.process(first, 0)
    counts.process(second, 1)
    once = Counter(map(tuple, counts.results().collect()))
    counts.process(second, 1)  # Spark replays a batch that did not commit
    assert Counter(map(tuple, counts.results().collect())) == once

    events = load(spark, small, "keyed_event")
    early, late = events.where(F.col("ev_id") % 2 == 0), events.where(F.col("ev_id") % 2 == 1)
    fire = FiringStream(spark, str(tmp_path / "fire"), "key", "rt", ["ingest_time", "ev_id"], 10_000, 3_000, 5_000)
    fire.process(early, 0)
    fire.process(late, 1)
    before = Counter(map(tuple, fire.firings().collect()))
    fire.process(late, 1)
    assert Counter(map(tuple, fire.firings().collect())) == before


def outer_join_batches(spark, tmp_path, rows, parts):
    """Changes of b rows OUTER JOIN a rows, given in ``parts`` batches, each run twice as after a failure."""
    join = OuterJoin("k", "side", "b", "a", [("b_at", "at"), ("b_amount", "amount")], [("a_amount", "amount")], ["at"])
    job = changelog.OuterJoinStream(spark, str(tmp_path / f"job-{parts}"), join)
    size = -(-len(rows) // parts)
    for number in range(parts):
        batch = spark.createDataFrame(rows[number * size : (number + 1) * size], "at long, side string, k long, amount long")
        job.process(batch, number)
        job.process(batch, number)
    return job.changes()


def test_outer_join_changelog_over_batches(spark, tmp_path):
    large = 2**53 + 1  # as a double, it would lose its last digit
    rows = [(1, "b", 7, large), (2, "b", 7, None), (3, "a", 7, large + 2), (4, "b", None, large), (5, "a", 7, 5), (6, "b", 7, 6), (7, "a", None, 1)]
    want = [
        (1, True, None, 1, large), (2, True, None, 2, None), (3, False, None, 1, large), (4, False, None, 2, None),
        (5, True, large + 2, 1, large), (6, True, large + 2, 2, None), (7, True, None, 4, large),
        (8, True, 5, 1, large), (9, True, 5, 2, None), (10, True, large + 2, 6, 6), (11, True, 5, 6, 6),
    ]
    for parts in (1, 3, 7):
        found = outer_join_batches(spark, tmp_path, rows, parts)
        assert sorted(map(tuple, found.collect())) == want


def test_outer_join_changelog_with_a_very_busy_key(spark, tmp_path):
    rows = [(i, "b", 1, i) for i in range(60_000)] + [(60_000, "a", 1, -1)] + [(60_001 + i, "b", 1, i) for i in range(9)]
    changes = outer_join_batches(spark, tmp_path, rows, 3)
    counts = {(r["is_add"], r["pairs"]): r["count"] for r in changes.groupBy("is_add", F.col("a_amount").isNotNull().alias("pairs")).count().collect()}
    assert counts == {(True, False): 60_000, (False, False): 60_000, (True, True): 60_009}
    assert changes.agg(F.count_distinct("seq"), F.max("seq")).first() == (180_009, 180_009)
