"""Command line for loads and reports; works under ``spark-submit`` or plain ``python -m tripmart``.

    python -m tripmart refresh   --landing ROOT --database DB [--feeds yellow,green] [--months 2023-01,2023-02]
    python -m tripmart add-month --landing ROOT --database DB --month 2023-06
    python -m tripmart update    --landing ROOT --database DB
    python -m tripmart reload    --landing ROOT --database DB
    python -m tripmart check     --landing ROOT --database DB --month-range 2023-01,2023-05
    python -m tripmart validate  --landing ROOT --month-range 2023-01,2023-05 [--database DB]
    python -m tripmart reconcile --database DB [--contents]
    python -m tripmart runs      --database DB
    python -m tripmart report NAME --tables ROOT [--out PATH]

Without ``--feeds``, commands cover the built-in feeds and those added to the
database. ``reload`` loads files again that were revised since; ``check`` loads
the expected files after checking them. ``reconcile`` compares the row counts of
every raw table with the unified table, or the rows themselves; ``runs`` lists
the loads so far. ``report`` prints the result, or writes it as Parquet under ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripmart.feeds import months_between
from tripmart.plans import contents, demand, hvfhv, loads, quality, revenue, ridership, runlog, travel, zones
from tripmart.sources import files
from tripmart.sources.known_feeds import chosen_feeds
from tripmart.sources.run_record import read_load_runs

REPORTS = {
    "monthly_total": revenue.monthly_total_job,
    "avg_monthly_total": revenue.avg_monthly_total_job,
    "avg_monthly_total_by_category": revenue.avg_monthly_total_by_category_job,
    "month_over_month_revenue": revenue.month_over_month_revenue_job,
    "amount_stats_by_category_month": revenue.amount_stats_by_category_month_job,
    "amount_stats_by_vendor": revenue.amount_stats_by_vendor_job,
    "tip_share_by_payment_type": revenue.tip_share_by_payment_type_job,
    "avg_passengers_by_hour": ridership.avg_passengers_by_hour_job,
    "avg_passengers_by_hour_by_month": ridership.avg_passengers_by_hour_by_month_job,
    "busiest_hour_by_month": ridership.busiest_hour_by_month_job,
    "trips_by_pickup_date": ridership.trips_by_pickup_date_job,
    "trips_by_weekday_hour": ridership.trips_by_weekday_hour_job,
    "trip_duration_stats": ridership.trip_duration_stats_job,
    "trip_distance_stats": ridership.trip_distance_stats_job,
    "quality_profile": quality.quality_profile_job,
    "out_of_month_pickups": quality.out_of_month_pickups_job,
    "count_by_month_category": quality.count_by_month_category_job,
    "duplicate_rows_report": quality.duplicate_rows_report_job,
    "count_bronze_rows": quality.count_bronze_rows_job,
    "amount_component_mismatch": quality.amount_component_mismatch_job,
    "approx_amount_quantiles": quality.approx_amount_quantiles_job,
    "approx_distinct_zone_pairs": quality.approx_distinct_zone_pairs_job,
    "amount_stats_by_pickup_borough": zones.amount_stats_by_pickup_borough_job,
    "revenue_by_dropoff_borough": zones.revenue_by_dropoff_borough_job,
    "amount_stats_by_pickup_zone": zones.amount_stats_by_pickup_zone_job,
    "top_pickup_zones": zones.top_pickup_zones_job,
    "borough_flow_matrix": zones.borough_flow_matrix_job,
    "top_zone_pairs": zones.top_zone_pairs_job,
    "fare_per_mile_by_borough": zones.fare_per_mile_by_borough_job,
    "unknown_zone_trips": zones.unknown_zone_trips_job,
    "hvfhv_pay_by_licensee": hvfhv.hvfhv_pay_by_licensee_job,
    "hvfhv_wait_times": hvfhv.hvfhv_wait_times_job,
    "top_dispatch_bases": hvfhv.top_dispatch_bases_job,
    "airport_fee_trips": zones.airport_fee_trips_job,
    "shared_ride_match_rates": hvfhv.shared_ride_match_rates_job,
    "zone_travel_times": travel.zone_travel_times_job,
    "trips_under_way": travel.trips_under_way_job,
    "forecast_zone_demand": demand.forecast_zone_demand_job,
    "run_status_lookup": runlog.run_status_lookup_job,
    "latest_run": runlog.latest_run_job,
    "run_durations": runlog.run_durations_job,
    "event_log_dedup": runlog.event_log_dedup_job,
    "load_events_by_table": runlog.load_events_by_table_job,
    "failed_run_errors": runlog.failed_run_errors_job,
    "table_refresh_history": runlog.table_refresh_history_job,
    "open_runs": runlog.open_runs_job,
    "retry_after_failure": runlog.retry_after_failure_job,
    "error_rate_by_table": runlog.error_rate_by_table_job,
}


def _list(text: str | None) -> list[str] | None:
    return [x.strip() for x in text.split(",") if x.strip()] if text else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart", description="Trip-records loads and reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "add-month", "update", "reload", "check", "validate"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="root of the per-feed landing folders")
        p.add_argument("--feeds", help="comma-separated feed names (default: all)")
        p.add_argument("--months", help="comma-separated yyyy-MM months")
        p.add_argument("--month-range", help="first,last yyyy-MM: every month between, both included")
        p.add_argument("--database", required=name != "validate", help="catalog database for raw and unified tables")
        if name == "add-month":
            p.add_argument("--month", required=True)
    for name in ("reconcile", "runs"):
        c = sub.add_parser(name)
        c.add_argument("--database", required=True, help="catalog database of the raw and unified tables")
        if name == "reconcile":
            c.add_argument("--contents", action="store_true", help="compare the rows themselves, not only their number")
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder of landed tables")
    r.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripmart {args.command}").getOrCreate()
    if args.command == "report":
        df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(200, truncate=False)
        return
    if args.command == "reconcile":
        compare = contents.reconcile_contents if args.contents else loads.reconcile_counts
        compare(spark, args.database).orderBy("source_month", "trip_category").show(10_000, truncate=False)
        return
    if args.command == "runs":
        read_load_runs(spark, args.database).orderBy("started_at").show(10_000, truncate=False)
        return
    feeds = chosen_feeds(spark, args.database, _list(args.feeds))
    months = _list(args.months)
    if args.month_range:
        first, last = _list(args.month_range)
        months = months_between(first, last)
    if args.command == "refresh":
        loads.full_refresh(spark, args.landing, args.database, _list(args.feeds) and feeds, months).groupBy(
            "trip_category", "source_month"
        ).count().orderBy("source_month", "trip_category").show(200)
    elif args.command == "add-month":
        loads.add_month(spark, args.landing, args.database, args.month, feeds)
    elif args.command == "update":
        loads.incremental_update(spark, args.landing, args.database, feeds)
    elif args.command == "reload":
        loads.reload_revised_files(spark, args.landing, args.database, feeds)
    elif args.command == "check":
        if not months:
            parser.error("check needs --months or --month-range")
        loads.checked_load(spark, args.landing, args.database, months, feeds).show(10_000, truncate=False)
    elif args.command == "validate":
        if not months:
            parser.error("validate needs --months or --month-range")
        files.validate_sources(spark, args.landing, feeds, months).orderBy(
            "trip_category", "source_month"
        ).show(200, truncate=False)


if __name__ == "__main__":
    main()
