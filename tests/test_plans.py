"""Physical plan properties that matter at scale."""

from __future__ import annotations

import pytest

from spokes import jobs

# Jobs whose result is a lazy plan over the landed tables.
LAZY = [
    "stg_trips",
    "distinct_staged_trips",
    "date_bounds",
    "report_station_demand",
    "report_usage_patterns",
    "report_bike_mix",
    "segment_totals",
    "station_demand_ranking",
    "peak_usage_cells",
    "station_observations",
    "latest_station_names",
    "station_aliases",
    "match_candidates",
    "ambiguous_match_pairs",
    "station_rename_history",
    "shared_station_names",
    "unmatched_station_demand",
    "feed_only_stations",
    "monthly_volume",
    "late_trips",
    "conflicting_ride_ids",
    "daily_trip_counts",
    "station_hourly_demand",
    "station_flows",
    "station_net_flow",
    "bike_mix_by_month",
    "trip_distance_profile",
    "staged_null_profile",
    "staged_ride_id_repeats",
    "duration_quantiles",
    "approx_distinct_rides",
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_grain",
    "check_duration",
    "check_reconciliation",
    "reconciliation_counts",
    "feed_check",
    "feed_explode",
    "load_counts",
    "delivery_check",
    "archive_trip_rows",
    "header_layouts",
    "delivery_checksums",
    "feed_snapshot_diff",
    "demand_forecast",
    "station_capacity_pressure",
    "trip_duration_histogram",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_or_nested_loop_join(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_fact_needs_one_shuffle(spark, sf0001):
    from spokes.plans.models import Models

    text = plan(Models.read(spark, sf0001).fct_trips)
    assert text.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(jobs.station_observations(spark, sf0001))
    assert "start_lat" not in text and "member_casual" not in text
    text = plan(jobs.approx_distinct_rides(spark, sf0001))
    assert "start_station_name" not in text
