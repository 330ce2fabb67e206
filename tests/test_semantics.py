"""The ten-row case: file month not pickup month, duplicates kept, NULL handling, wall-clock hours."""

import pytest

from tests.builders import write_ten_rows
from tripmart.plans import loads, revenue, ridership, quality
from tripmart.sources.workspace import scratch_database


@pytest.fixture(scope="module")
def ten_row_table(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("ten-rows"))
    write_ten_rows(spark, root)
    db = scratch_database(spark, "tenrows")
    return loads.build_unified_trips(spark, root, db)


def test_rows_are_conserved(ten_row_table):
    assert ten_row_table.count() == 10


def test_mean_of_monthly_sums(ten_row_table):
    (row,) = revenue.avg_monthly_total(ten_row_table).collect()
    assert row.avg_monthly_total == pytest.approx(23.0)


def test_monthly_totals_use_file_month(ten_row_table):
    got = {r.source_month: r.monthly_total for r in revenue.monthly_total(ten_row_table).collect()}
    assert got == {"2023-04": pytest.approx(16.0), "2023-05": pytest.approx(30.0)}


def test_passengers_by_hour_in_order(ten_row_table):
    got = [tuple(r) for r in ridership.avg_passengers_by_hour(ten_row_table, "2023-05").collect()]
    assert got == [(None, 4.0), (3, None), (8, 1.5), (23, 2.0)]


def test_counts_by_month_and_category_in_order(ten_row_table):
    got = [tuple(r) for r in quality.count_by_month_category(ten_row_table).collect()]
    assert got == [
        ("2023-03", "green", 1),
        ("2023-04", "yellow", 3),
        ("2023-05", "green", 3),
        ("2023-05", "hvfhv", 1),
        ("2023-05", "yellow", 2),
    ]


def test_session_time_zone_changes_nothing(spark, ten_row_table):
    before = [tuple(r) for r in ridership.avg_passengers_by_hour_by_month(ten_row_table).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in ridership.avg_passengers_by_hour_by_month(ten_row_table).collect()]
        march = [r for r in after if r[0] == "2023-03"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert march == [("2023-03", 2, 1, 1.0)]
