"""Plan checks: no cartesian products or row-wise Python, pruned and filtered scans."""

import pytest

from tidemark.plans import access, clicks, items, keyed, shop, taxi, trade, twin

BATCH_JOBS = [
    access.region_page_views, access.unique_visitors_per_region, access.region_sessions, access.user_sessions,
    access.bounded_watermark_trace, access.late_access_drops, access.sliding_access_sums,
    shop.customer_order_join, shop.customer_order_count_changelog, trade.order_payment_interval_join,
    trade.order_payment_window_counts, trade.unpaid_orders_within_hour, trade.changelog_between_snapshots,
    keyed.band_join_pairs, keyed.band_join_window_counts, keyed.punctuated_watermark_trace,
    twin.twin_order_right_join, twin.twin_order_where_join, twin.twin_order_outer_changelog,
    clicks.behavior_window_self_join, clicks.behavior_window_pair_counts, items.item_rolling_max_price,
    items.marker_watermark_trace, taxi.ride_fare_join, taxi.cell_hourly_counts, taxi.driver_hourly_tips,
    taxi.long_rides,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cartesian_or_row_wise_python(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_scans_read_only_needed_columns_and_push_filters(spark, sf_small):
    plan = plan_text(access.region_page_views(spark, sf_small))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(access_time)]" in plan
    assert "ReadSchema: struct<access_time:bigint,region:string>" in plan
    trace = plan_text(access.bounded_watermark_trace(spark, sf_small))
    assert "user_id" not in trace and "page_url" not in trace


def test_where_join_filters_before_joining(spark, sf_small):
    plan = plan_text(twin.twin_order_where_join(spark, sf_small))
    assert "GreaterThan(amount,2)" in plan.replace(" ", "")
