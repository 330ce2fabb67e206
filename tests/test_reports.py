"""Every report equals its reference SQL on the small table set and on the odd one."""

import os

import pytest

from tripmart.plans import hvfhv, layout, quality, revenue, ridership, runlog, travel, unified, zones
from tripmart.streaming import run_status
from tests.support import check_against_sql

# (report runner, reference SQL, whether row order is part of the result)
CASES = {
    "conform_yellow": (unified.conform_yellow_job, unified.CONFORM_YELLOW_SQL, False),
    "conform_green": (unified.conform_green_job, unified.CONFORM_GREEN_SQL, False),
    "conform_hvfhv": (unified.conform_hvfhv_job, unified.CONFORM_HVFHV_SQL, False),
    "unified_trips": (unified.unified_trips_job, unified.UNIFIED_TRIPS_SQL, False),
    "distinct_trips": (unified.distinct_trips_job, unified.DISTINCT_TRIPS_SQL, False),
    "monthly_total": (revenue.monthly_total_job, revenue.MONTHLY_TOTAL_SQL, False),
    "avg_monthly_total": (revenue.avg_monthly_total_job, revenue.AVG_MONTHLY_TOTAL_SQL, False),
    "avg_monthly_total_by_category": (
        revenue.avg_monthly_total_by_category_job,
        revenue.AVG_MONTHLY_TOTAL_BY_CATEGORY_SQL,
        False,
    ),
    "month_over_month_revenue": (revenue.month_over_month_revenue_job, revenue.MONTH_OVER_MONTH_REVENUE_SQL, False),
    "amount_stats_by_category_month": (
        revenue.amount_stats_by_category_month_job,
        revenue.AMOUNT_STATS_BY_CATEGORY_MONTH_SQL,
        False,
    ),
    "amount_stats_by_vendor": (revenue.amount_stats_by_vendor_job, revenue.AMOUNT_STATS_BY_VENDOR_SQL, False),
    "avg_passengers_by_hour": (ridership.avg_passengers_by_hour_job, ridership.AVG_PASSENGERS_BY_HOUR_SQL, True),
    "avg_passengers_by_hour_by_month": (
        ridership.avg_passengers_by_hour_by_month_job,
        ridership.AVG_PASSENGERS_BY_HOUR_BY_MONTH_SQL,
        True,
    ),
    "busiest_hour_by_month": (ridership.busiest_hour_by_month_job, ridership.BUSIEST_HOUR_BY_MONTH_SQL, False),
    "trips_by_pickup_date": (ridership.trips_by_pickup_date_job, ridership.TRIPS_BY_PICKUP_DATE_SQL, False),
    "trips_by_weekday_hour": (ridership.trips_by_weekday_hour_job, ridership.TRIPS_BY_WEEKDAY_HOUR_SQL, False),
    "trip_duration_stats": (ridership.trip_duration_stats_job, ridership.TRIP_DURATION_STATS_SQL, False),
    "quality_profile": (quality.quality_profile_job, quality.QUALITY_PROFILE_SQL, False),
    "out_of_month_pickups": (quality.out_of_month_pickups_job, quality.OUT_OF_MONTH_PICKUPS_SQL, False),
    "count_by_month_category": (quality.count_by_month_category_job, quality.COUNT_BY_MONTH_CATEGORY_SQL, True),
    "duplicate_rows_report": (quality.duplicate_rows_report_job, quality.DUPLICATE_ROWS_REPORT_SQL, False),
    "count_bronze_rows": (quality.count_bronze_rows_job, quality.COUNT_BRONZE_ROWS_SQL, False),
    "amount_component_mismatch": (quality.amount_component_mismatch_job, quality.AMOUNT_COMPONENT_MISMATCH_SQL, False),
    "amount_stats_by_pickup_borough": (
        zones.amount_stats_by_pickup_borough_job,
        zones.AMOUNT_STATS_BY_PICKUP_BOROUGH_SQL,
        False,
    ),
    "amount_stats_by_pickup_zone": (zones.amount_stats_by_pickup_zone_job, zones.AMOUNT_STATS_BY_PICKUP_ZONE_SQL, False),
    "top_pickup_zones": (zones.top_pickup_zones_job, zones.TOP_PICKUP_ZONES_SQL, False),
    "borough_flow_matrix": (zones.borough_flow_matrix_job, zones.BOROUGH_FLOW_MATRIX_SQL, False),
    "unknown_zone_trips": (zones.unknown_zone_trips_job, zones.UNKNOWN_ZONE_TRIPS_SQL, False),
    "hvfhv_pay_by_licensee": (hvfhv.hvfhv_pay_by_licensee_job, hvfhv.HVFHV_PAY_BY_LICENSEE_SQL, False),
    "top_dispatch_bases": (hvfhv.top_dispatch_bases_job, hvfhv.TOP_DISPATCH_BASES_SQL, False),
    "run_status_lookup": (runlog.run_status_lookup_job, runlog.RUN_STATUS_LOOKUP_SQL, False),
    "latest_run": (runlog.latest_run_job, runlog.LATEST_RUN_SQL, True),
    "run_durations": (runlog.run_durations_job, runlog.RUN_DURATIONS_SQL, False),
    "event_log_dedup": (runlog.event_log_dedup_job, runlog.EVENT_LOG_DEDUP_SQL, False),
    "failed_run_errors": (runlog.failed_run_errors_job, runlog.FAILED_RUN_ERRORS_SQL, False),
    "table_refresh_history": (runlog.table_refresh_history_job, runlog.TABLE_REFRESH_HISTORY_SQL, False),
    "open_runs": (runlog.open_runs_job, runlog.OPEN_RUNS_SQL, False),
    "retry_after_failure": (runlog.retry_after_failure_job, runlog.RETRY_AFTER_FAILURE_SQL, False),
    "error_rate_by_table": (runlog.error_rate_by_table_job, runlog.ERROR_RATE_BY_TABLE_SQL, False),
    "hvfhv_wait_times": (hvfhv.hvfhv_wait_times_job, hvfhv.HVFHV_WAIT_TIMES_SQL, False),
    "revenue_by_dropoff_borough": (zones.revenue_by_dropoff_borough_job, zones.REVENUE_BY_DROPOFF_BOROUGH_SQL, False),
    "tip_share_by_payment_type": (revenue.tip_share_by_payment_type_job, revenue.TIP_SHARE_BY_PAYMENT_TYPE_SQL, False),
    "trip_distance_stats": (ridership.trip_distance_stats_job, ridership.TRIP_DISTANCE_STATS_SQL, False),
    "load_events_by_table": (runlog.load_events_by_table_job, runlog.LOAD_EVENTS_BY_TABLE_SQL, False),
    "top_zone_pairs": (zones.top_zone_pairs_job, zones.TOP_ZONE_PAIRS_SQL, False),
    "fare_per_mile_by_borough": (zones.fare_per_mile_by_borough_job, zones.FARE_PER_MILE_BY_BOROUGH_SQL, False),
    "shared_ride_match_rates": (hvfhv.shared_ride_match_rates_job, hvfhv.SHARED_RIDE_MATCH_RATES_SQL, False),
    "airport_fee_trips": (zones.airport_fee_trips_job, zones.AIRPORT_FEE_TRIPS_SQL, False),
    "zone_travel_times": (travel.zone_travel_times_job, travel.ZONE_TRAVEL_TIMES_SQL, False),
    "trips_under_way": (travel.trips_under_way_job, travel.TRIPS_UNDER_WAY_SQL, False),
    "cluster_layout": (layout.cluster_layout_job, unified.UNIFIED_TRIPS_SQL, False),
    "read_category_month": (layout.read_category_month_job, layout.READ_CATEGORY_MONTH_SQL, False),
    "export_by_year_month": (layout.export_by_year_month_job, unified.UNIFIED_TRIPS_SQL, False),
    "run_status_stream": (run_status.run_status_stream_job, run_status.RUN_STATUS_SQL, False),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, tables, name):
    job, sql, ordered = CASES[name]
    root = os.path.join(data_dir, tables)
    check_against_sql(job(spark, root), sql, root, ordered)
