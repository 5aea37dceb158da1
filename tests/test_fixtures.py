"""Small inputs with results worked out by hand: boundaries, ties, nulls and late rows.

All names, texts and numbers are made up for these tests.
"""

import datetime as dt
import json

import pytest

from tests.tables import UTC, ingest, ts_ms, write_tables
from tidemark.operators.lateness import classify
from tidemark.plans import access, clicks, items, keyed, shop, trade, twin

MORNING = dt.datetime(2031, 7, 14, 6, tzinfo=UTC)
T0 = 1_900_000_000_000  # a multiple of four and of ten seconds


def at(seconds):
    """Epoch milliseconds so many seconds after six in the morning."""
    return int(MORNING.timestamp() * 1000) + round(seconds * 1000)


def clock(time):
    return time.strftime("%H:%M")


@pytest.fixture(scope="module")
def harbour(spark):
    return write_tables(spark, {
        "shop_customer": [("K1", "Ida", "of Northquay"), ("K2", "Bram", None), ("K3", "Oona", "of Saltfen")],
        "shop_order": [
            ("P1", "K3", "2031-07-14 06:00:00", "rope"),
            ("P2", "K3", "2031-07-14 06:00:00", "lamp"),
            ("P3", "K1", "2031-02-29 12:00:00", "tar"),  # no leap year
            ("P4", "K7", "at noon", "net"),
            ("P5", None, "2031-07-15 23:59:59", "oar"),
            ("P6", "K2", "2031-7-16 01:02:03", "cork"),
        ],
    })


def test_customers_with_their_orders(spark, harbour):
    pairs = {(r.c_id, r.o_id) for r in shop.customer_order_join(spark, harbour).collect()}
    assert pairs == {("K3", "P1"), ("K3", "P2"), ("K1", "P3"), ("K2", "P6")}
    counts = {r.c_id: r.o_count for r in shop.customer_order_counts(spark, harbour).collect()}
    assert counts == {"K1": 1, "K2": 1, "K3": 2, "K7": 1}
    log = sorted((r.seq, r.is_add, r.c_id, r.o_count) for r in shop.customer_order_count_changelog(spark, harbour).collect())
    assert log == [(1, True, "K3", 1), (2, False, "K3", 1), (3, True, "K3", 2), (4, True, "K1", 1), (5, True, "K7", 1), (6, True, "K2", 1)]


def test_customer_texts_and_order_times(spark, harbour):
    greetings = {r.c_id: r.greeting for r in shop.customer_greeting_concat(spark, harbour).collect()}
    assert greetings == {"K1": "Ida come of Northquay", "K2": None, "K3": "Oona come of Saltfen"}
    status = {r.o_id: r.status for r in shop.parse_order_times(spark, harbour).collect()}
    assert status == {"P1": "ok", "P2": "ok", "P3": "bad", "P4": "bad", "P5": "ok", "P6": "bad"}
    keep = {r.c_id: json.loads(r.json) for r in shop.json_envelope_keep_nulls(spark, harbour).collect()}
    drop = {r.c_id: json.loads(r.json) for r in shop.json_envelope_drop_nulls(spark, harbour).collect()}
    assert keep["K2"] == {"header": {"id": "K2"}, "body": {"name": "Bram", "desc": None}}
    assert drop["K2"] == {"header": {"id": "K2"}, "body": {"name": "Bram"}}


def test_named_table_needs_a_name_for_each_column(spark, harbour):
    with pytest.raises(ValueError):
        shop.named_table_scan(spark, harbour, "bad_tab", ("id", "name"))
    rows = {r["id"]: r.asDict() for r in shop.named_table_scan(spark, harbour).collect()}
    assert rows["K1"] == {"id": "K1", "name": "Ida", "description": "of Northquay"}
    assert spark.table("customer_tab").count() == 3


def test_page_views_at_window_edges(spark):
    seen = [("reef", 0), ("reef", 119.999), ("reef", 120), ("cove", 240), ("cove", 241), (None, 0), ("cove", None)]
    base = write_tables(spark, {
        "page_access": [(i, None if s is None else at(s), r, "V1", "/tide", ingest(i)) for i, (r, s) in enumerate(seen)]
    })
    got = sorted((r.region, clock(r.win_start), clock(r.win_end), r.pv) for r in access.region_page_views(spark, base).collect())
    assert got == [("cove", "06:04", "06:06", 2), ("reef", "06:00", "06:02", 2), ("reef", "06:02", "06:04", 1)]


def test_payments_at_the_edges_of_the_hour(spark):
    hour = 3_600_000
    orders = [("T1", "kite", 0), ("T2", "drum", 10_000), ("T3", "vase", 20_000), ("T4", "sled", 30_000), ("T5", "bell", 40_000)]
    pays = [("T1", 0), ("T1", hour), ("T2", 10_000 + hour - 1), ("T3", 20_000 + hour + 1), ("T4", None), (None, 5_000)]
    base = write_tables(spark, {
        "trade_order": [(o, name, ts_ms(T0 + t), ingest(i)) for i, (o, name, t) in enumerate(orders)],
        "payment": [(i, o, "card", None if t is None else ts_ms(T0 + t), ingest(9 + i)) for i, (o, t) in enumerate(pays)],
    })
    ids = lambda df: sorted(r.order_id for r in df.collect())
    assert ids(trade.order_payment_interval_join(spark, base)) == ["T1", "T1", "T2"]
    assert ids(trade.order_payment_half_open_join(spark, base)) == ["T1", "T2"]
    left = trade.order_payment_left_join(spark, base)
    assert ids(left) == ["T1", "T1", "T2", "T3", "T4", "T5"] and ids(left.where("pay_type IS NULL")) == ["T5"]
    unpaid = {r.order_id: r.later_payments for r in trade.unpaid_orders_within_hour(spark, base).collect()}
    assert unpaid == {"T3": 1, "T4": 0, "T5": 0}


def test_twin_order_joins_and_changelog(spark):
    rows = [("B", 7, "fig", 5), ("B", 8, "plum", 1), ("A", 7, "fig", 1), ("A", 9, "pear", 6), ("A", 7, "date", 9), ("B", 9, "quince", 2)]
    base = write_tables(spark, {"twin_order": [(i, *r, ingest(i)) for i, r in enumerate(rows, 1)]})
    right = {(r.a_id, r.b_id, r.product1, r.amount1) for r in twin.twin_order_right_join(spark, base).collect()}
    assert right == {(7, 7, "fig", 1), (7, 7, "date", 9), (9, 9, "pear", 6), (None, 8, None, None)}
    where = sorted((r.a_id, r.b_id, r.product1) for r in twin.twin_order_where_join(spark, base).collect())
    assert where == [(7, 7, "date"), (9, 9, "pear")]
    assert sorted(r.product1 for r in twin.twin_order_filter(spark, base).collect()) == ["date", "pear"]
    log = sorted((r.seq, r.is_add, r.a_row_id, r.b_row_id) for r in twin.twin_order_outer_changelog(spark, base).collect())
    # The first partner of row 1 takes its padding back; row 4 waits for row 6, which then needs none.
    assert log == [(1, True, None, 1), (2, True, None, 2), (3, False, None, 1), (4, True, 3, 1), (5, True, 5, 1), (6, True, 4, 6)]


def test_keyed_events_within_three_seconds(spark):
    events = [("L", "gull", 1000), ("R", "gull", 4000), ("R", "gull", 4001), ("R", "gull", -2000), ("R", "gull", 1000),
              ("L", "tern", 9000), ("R", "tern", 12_000), ("R", "tern", 5999), ("L", None, 0), ("R", None, 0)]
    base = write_tables(spark, {"keyed_event": [(i, s, k, f"{s}-1", T0 + t, ingest(i)) for i, (s, k, t) in enumerate(events)]})
    assert keyed.band_join_pairs(spark, base).count() == 4
    counts = sorted((r.key, int(r.win_start.timestamp() * 1000) - T0, r.cnt) for r in keyed.band_join_window_counts(spark, base).collect())
    assert counts == [("gull", -4000, 1), ("gull", 0, 1), ("gull", 4000, 1), ("tern", 12_000, 1)]


def late_table(spark, seconds):
    return write_tables(spark, {"keyed_event": [(i, "L", "gull", "L-1", T0 + s * 1000, ingest(i)) for i, s in enumerate(seconds)]})


def test_late_rows_fire_again(spark):
    found = keyed.late_refire_totals(spark, late_table(spark, [2, 7, 11, 13, 4, 25])).collect()
    got = sorted((r.fire_seq, r.is_refire, r.size, r.fired_total, r.event_total) for r in found)
    assert got == [(1, False, 2, 2, 2), (2, True, 3, 5, 3), (3, False, 2, 7, 5), (4, False, 1, 8, 6)]


def test_rows_later_than_allowed_are_dropped(spark):
    fired, drops = keyed.late_refire_totals_with_drops(spark, late_table(spark, [2, 13, 18, 9, 6]))
    last = max(fired.collect(), key=lambda r: r.fire_seq)
    assert (last.size, last.fired_total) == (2, 3)
    assert [(r.key, r.dropped) for r in drops.collect()] == [("gull", 2)]


def test_rolling_maximum_and_markers(spark):
    sales = [(0, 9, "lamp"), (1, 4, "lamp"), (2, 4, "lamp"), (3, 2, "lamp"), (3, 7, "lamp"), (1, 5, "rope")]
    rows, highest = [], 0
    for i, (minute, price, kind) in enumerate(sales):
        highest = max(highest, minute)
        rows.append((2 * i + 1, T0 + minute * 60_000, price, f"I{i}", kind, None, ingest(2 * i + 1)))
        rows.append((2 * i + 2, None, None, None, None, T0 + highest * 60_000, ingest(2 * i + 2)))
    rows.append((13, None, None, None, None, T0 // 10, ingest(13)))  # a marker that lost a digit
    base = write_tables(spark, {"item_sale": rows})
    assert [r.max_price for r in items.item_rolling_max_price(spark, base).orderBy("seq").collect()] == [9, 9, 9, 4, 7, 5]
    trace = items.marker_watermark_trace(spark, base).orderBy("seq").collect()
    assert trace[-1].wm == T0 + 3 * 60_000


def test_sliding_sums_and_sessions(spark):
    counts = [("reef", 3, 40), ("cove", 5, 2), ("reef", 14, 7)]
    views = [("reef", 0), ("reef", 3), ("reef", 7), ("cove", 1)]
    base = write_tables(spark, {
        "access_count": [(i, at(60 * m), r, n, ingest(i)) for i, (r, m, n) in enumerate(counts)],
        "page_access": [(i, at(60 * m), r, "V1", "/tide", ingest(i)) for i, (r, m) in enumerate(views)],
    })
    sums = sorted((clock(r.win_start), r.total) for r in access.sliding_access_sums(spark, base).collect())
    assert sums == [("05:55", 40), ("06:00", 42), ("06:05", 9), ("06:10", 7)]
    sessions = sorted((r.region, clock(r.session_start), clock(r.session_end), r.views) for r in access.region_sessions(spark, base).collect())
    assert sessions == [("cove", "06:01", "06:04", 1), ("reef", "06:00", "06:06", 2), ("reef", "06:07", "06:10", 1)]


def test_click_lines_with_any_time_and_either_separator(spark):
    lines = ["1900000000000\ta\tu1\tOPEN\r", "1900000000000000000\ta\tu2\tOPEN", "12\n\ta\tu3\tOPEN", "5|b|u4|CLICK", "", "-7\tc\tu5\t"]
    base = write_tables(spark, {"click_lines": [(i, ingest(i), line) for i, line in enumerate(lines)]})
    good = lambda **how: {r.offset: (r.ts, r.channel, r.behavior) for r in clicks.parse_click_lines(spark, base, **how).where("valid").collect()}
    assert good() == {0: (T0, "a", "OPEN"), 5: (-7, "c", "")}
    assert good(delimiter="|") == {3: (5, "b", "CLICK")}


def test_zero_delay_keeps_the_row_that_closes_its_own_window(spark):
    rows = spark.createDataFrame([(1, 9999), (2, 5), (3, 10005)], "arr long, t long")
    got = {r.arr: r.status for r in classify(rows, "t", ["arr"], 10_000, 0).collect()}
    assert got == {1: "on_time", 2: "dropped", 3: "on_time"}
