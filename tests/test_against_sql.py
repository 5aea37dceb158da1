"""Every job against its DuckDB statement, on the regular and the odd tables."""

import os

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import access, clicks, delays, items, keyed, shop, taxi, taxi_days, trade, twin, views, visitors
from tidemark.streaming import alerts, click_store, windows

CASES = [
    (taxi_days.taxi_waits_by_cell, taxi_days.TAXI_WAITS_BY_CELL_SQL),
    (visitors.visitor_paths, visitors.VISITOR_PATHS_SQL),
    (visitors.peak_visitors_online, visitors.PEAK_VISITORS_ONLINE_SQL),
    (delays.stream_delay_report, delays.STREAM_DELAY_REPORT_SQL),
    (views.shop_daily_overview, views.SHOP_DAILY_OVERVIEW_SQL),
    (trade.order_payment_reconciliation, trade.ORDER_PAYMENT_RECONCILIATION_SQL),
    (taxi.fare_tip_ratio_per_cell, taxi.FARE_TIP_RATIO_PER_CELL_SQL),
    (alerts.long_rides_stream, taxi.LONG_RIDES_SQL),
    (click_store.click_event_store, click_store.CLICK_EVENT_STORE_SQL),
    (windows.hot_pages, windows.HOT_PAGES_SQL),
    (taxi_days.taxi_day_sheet, taxi_days.TAXI_DAY_SHEET_SQL),
    (alerts.long_ride_alerts, alerts.LONG_RIDE_ALERTS_SQL),
    (visitors.checkout_funnel, visitors.CHECKOUT_FUNNEL_SQL),
    (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
    (views.sql_over_views, views.DEFAULT_SQL.replace("rowtime", "epoch_ms(access_time)")),
    (shop.customer_order_join, shop.CUSTOMER_ORDER_JOIN_SQL),
    (shop.customer_order_counts, shop.CUSTOMER_ORDER_COUNTS_SQL),
    (shop.customer_order_count_changelog, shop.CUSTOMER_ORDER_COUNT_CHANGELOG_SQL),
    (shop.customer_greeting_concat, shop.CUSTOMER_GREETING_CONCAT_SQL),
    (shop.parse_order_times, shop.PARSE_ORDER_TIMES_SQL),
    (shop.json_envelope_keep_nulls, shop.JSON_ENVELOPE_KEEP_NULLS_SQL),
    (shop.json_envelope_drop_nulls, shop.JSON_ENVELOPE_DROP_NULLS_SQL),
    (shop.named_table_scan, shop.NAMED_TABLE_SCAN_SQL),
    (trade.order_payment_interval_join, trade.ORDER_PAYMENT_INTERVAL_JOIN_SQL),
    (trade.order_payment_half_open_join, trade.ORDER_PAYMENT_HALF_OPEN_JOIN_SQL),
    (trade.order_payment_left_join, trade.ORDER_PAYMENT_LEFT_JOIN_SQL),
    (trade.order_payment_window_counts, trade.ORDER_PAYMENT_WINDOW_COUNTS_SQL),
    (trade.unpaid_orders_within_hour, trade.UNPAID_ORDERS_WITHIN_HOUR_SQL),
    (trade.event_time_conversions, trade.EVENT_TIME_CONVERSIONS_SQL),
    (trade.changelog_between_snapshots, trade.CHANGELOG_BETWEEN_SNAPSHOTS_SQL),
    (access.bounded_watermark_trace, access.BOUNDED_WATERMARK_TRACE_SQL),
    (access.late_access_drops, access.LATE_ACCESS_DROPS_SQL),
    (access.region_late_refires, access.REGION_LATE_REFIRES_SQL),
    (access.unique_visitors_per_region, access.UNIQUE_VISITORS_PER_REGION_SQL),
    (access.sliding_access_sums, access.SLIDING_ACCESS_SUMS_SQL),
    (access.region_page_views_sliding, access.REGION_PAGE_VIEWS_SLIDING_SQL),
    (access.region_sessions, access.REGION_SESSIONS_SQL),
    (access.user_sessions, access.USER_SESSIONS_SQL),
    (access.region_page_views, access.REGION_PAGE_VIEWS_SQL),
    (access.chained_view_totals, access.CHAINED_VIEW_TOTALS_SQL),
    (keyed.punctuated_watermark_trace, keyed.PUNCTUATED_WATERMARK_TRACE_SQL),
    (keyed.band_join_pairs, keyed.BAND_JOIN_PAIRS_SQL),
    (keyed.band_join_window_counts, keyed.BAND_JOIN_WINDOW_COUNTS_SQL),
    (keyed.late_refire_totals, keyed.LATE_REFIRE_TOTALS_SQL),
    (keyed.parse_token_lines, keyed.PARSE_TOKEN_LINES_SQL),
    (items.marker_watermark_trace, items.MARKER_WATERMARK_TRACE_SQL),
    (items.item_rolling_max_price, items.ITEM_ROLLING_MAX_PRICE_SQL),
    (twin.twin_order_right_join, twin.TWIN_ORDER_RIGHT_JOIN_SQL),
    (twin.twin_order_where_join, twin.TWIN_ORDER_WHERE_JOIN_SQL),
    (twin.twin_order_filter, twin.TWIN_ORDER_FILTER_SQL),
    (twin.twin_order_outer_changelog, twin.TWIN_ORDER_OUTER_CHANGELOG_SQL),
    (twin.materialize_changelog, twin.MATERIALIZE_CHANGELOG_SQL),
    (clicks.parse_click_lines, clicks.PARSE_CLICK_LINES_SQL),
    (clicks.channel_behavior_counts, clicks.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (clicks.kafka_window_records, clicks.KAFKA_WINDOW_RECORDS_SQL),
    (clicks.behavior_window_self_join, clicks.BEHAVIOR_WINDOW_SELF_JOIN_SQL),
    (clicks.behavior_window_pair_counts, clicks.BEHAVIOR_WINDOW_PAIR_COUNTS_SQL),
    (taxi.number_raw_lines, taxi.NUMBER_RAW_LINES_SQL),
    (taxi.trips_to_ride_events, taxi.TRIPS_TO_RIDE_EVENTS_SQL),
    (taxi.fares_to_records, taxi.FARES_TO_RECORDS_SQL),
    (taxi.rides_in_city_box, taxi.RIDES_IN_CITY_BOX_SQL),
    (taxi.ride_start_cells, taxi.RIDE_START_CELLS_SQL),
    (taxi.cell_centers, taxi.CELL_CENTERS_SQL),
    (taxi.cell_hourly_counts, taxi.CELL_HOURLY_COUNTS_SQL),
    (taxi.cell_ride_durations, taxi.CELL_RIDE_DURATIONS_SQL),
    (taxi.ride_durations, taxi.RIDE_DURATIONS_SQL),
    (taxi.ride_fare_join, taxi.RIDE_FARE_JOIN_SQL),
    (taxi.long_rides, taxi.LONG_RIDES_SQL),
    (taxi.driver_hourly_tips, taxi.DRIVER_HOURLY_TIPS_SQL),
    (access.region_late_drops, access.REGION_LATE_DROPS_SQL),
    (keyed.keyed_late_drops, keyed.KEYED_LATE_DROPS_SQL),
    (taxi.cell_pair_flows, taxi.CELL_PAIR_FLOWS_SQL),
    (taxi.driver_shifts, taxi.DRIVER_SHIFTS_SQL),
]

_DUCKS = {}


def _con(path):
    if path not in _DUCKS:
        _DUCKS[path] = duck(path)
    return _DUCKS[path]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    rows = assert_same(job(spark, folder), _con(folder), sql)
    if tables == "sf0.01" and job not in (taxi.long_rides, alerts.long_rides_stream):
        assert rows > 0
