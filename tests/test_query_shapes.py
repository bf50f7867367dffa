"""Test the scans and shuffles in each report's physical plan, which determine performance at scale."""

import re

import pytest

from staylake.plans import audits, guests, reading, revenue, snapshots, times
from staylake.scratch import materialize
from staylake.sources.scans import has_rows
from tests.helpers import get_physical_plan

# Plan -> (columns it may read from its large table, expected shuffle count).
EXPECTED_QUERY_SHAPES = {
    revenue.csv_revenue_four_places: ("hotel_name place total booking_date", 1),
    revenue.daily_revenue: ("hotel_name total booking_date day_key", 1),
    revenue.revenue_restatements: ("hotel_name total booking_date load_no", 1),
    revenue.rolling_hotel_revenue: ("hotel_name total booking_date", 2),
    revenue.revenue_anomalies: ("hotel_name total booking_date", 2),
    revenue.nightly_occupancy: ("hotel_name staying_days total booking_date", 2),
    revenue.approx_price_quantiles: ("place price", 1),
    guests.guest_trips: ("user_code place staying_days total booking_date", 2),
    audits.missing_day_ranges: ("place booking_date", 2),
    times.local_day_bounds: ("place received_at", 1),
    times.format_epoch_iso: ("change_id sent_epoch place", 0),
    snapshots.snapshot_validity_intervals: (
        "update_ms hotel_name booking_date total",
        2,
    ),
}


@pytest.mark.parametrize("plan", EXPECTED_QUERY_SHAPES, ids=lambda plan: plan.__name__)
def test_reports_prune_columns_and_aggregate_before_shuffle(spark, small_extract, plan):
    columns, num_shuffles = EXPECTED_QUERY_SHAPES[plan]
    stages = get_physical_plan(plan(spark, small_extract)).split("- Exchange ")
    assert len(stages) == num_shuffles + 1
    assert re.search(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", stages[-1]))[
        1
    ] == (columns.replace(" ", ","))
    assert not num_shuffles or "HashAggregate" in stages[-1]


def test_place_filter_is_pushed_down_to_scan(spark, small_extract):
    assert "PushedFilters: [In(place" in get_physical_plan(
        revenue.csv_revenue_four_places(spark, small_extract)
    )


def test_preview_uses_top_k_instead_of_global_sort(spark, small_extract):
    plan = get_physical_plan(reading.preview_bookings(spark, small_extract))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_hotels_scans_once_and_applies_partial_window_group_limit(
    spark, small_extract
):
    result_df = revenue.top_hotels_per_place(spark, small_extract)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 1 and "row_number(), 3, Partial" in final_plan
    )


def test_has_rows_runs_a_single_task(spark):
    df = materialize(spark.range(0, 1000, 1, 20))
    sc = spark.sparkContext
    sc.setJobGroup("any row", "looking for any row")
    try:
        assert has_rows(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    [job_id] = tracker.getJobIdsForGroup("any row")
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ] == [1]
