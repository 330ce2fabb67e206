"""Plan shapes that row comparisons cannot see: pruning, pushdown, join strategy, pre-shuffle limits."""

import contextlib
import io
import re

from tripmart.plans import hvfhv, revenue, ridership, zones


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_one_category_scans_one_feed_and_two_columns(spark, data_dir):
    plan = plan_of(revenue.avg_monthly_total_job(spark, f"{data_dir}/sf0.001"))
    scans = re.findall(r"Location: InMemoryFileIndex \[([^\]]+)\]", plan)
    assert len(scans) == 1 and scans[0].endswith("yellow_trips.parquet")
    assert "ReadSchema: struct<total_amount:double,source_file:string>" in plan


def test_month_filter_reaches_the_parquet_reader(spark, data_dir):
    plan = plan_of(ridership.avg_passengers_by_hour_job(spark, f"{data_dir}/sf0.001", "2023-05"))
    assert plan.count("StringContains(source_file,2023-05)") == 3


def test_zone_reports_aggregate_before_a_broadcast_join(spark, data_dir):
    plan = plan_of(zones.amount_stats_by_pickup_borough_job(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin" in tree
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "BroadcastHashJoin" in line)
    below = "\n".join(tree.splitlines()[join_line:])
    assert "HashAggregate" in below and "Exchange" in below


def test_top_n_limits_groups_before_the_shuffle(spark, data_dir):
    plan = plan_of(hvfhv.top_dispatch_bases_job(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_a_file_is_written_into_its_partition_without_a_shuffle(spark, tmp_path):
    from tests.builders import write_ten_rows
    from tripmart.feeds import YELLOW
    from tripmart.plans import loads
    from tripmart.sources.files import FeedFile
    from tripmart.sources.workspace import scratch_database

    root = str(tmp_path / "landing")
    write_ten_rows(spark, root)
    db = scratch_database(spark, "t_plan_write")
    ff = FeedFile(YELLOW, "2023-04", YELLOW.file_path(root, "2023-04"))
    loads.land_raw(spark, ff, db)
    plan = loads.conformed_raw(spark, db, ff)._jdf.queryExecution().toString()
    assert "FileScan parquet" in plan
    assert "Exchange" not in plan and "Sort" not in plan
