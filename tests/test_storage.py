"""Trips stored in blocks, folders that no table reads, and suggested mappings."""

import datetime as dt
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import write_ten_rows
from tripmart.feeds import FEEDS_BY_NAME, GREEN, HVFHV, MAPPED_COLUMNS, SOURCE_FILE, YELLOW
from tripmart.operators.bags import compare_bags
from tripmart.operators.conform import conform_landed
from tripmart.plans import clustering, loads, mapping_hints
from tripmart.plans.unified import unified_trips
from tripmart.sources import catalog
from tripmart.sources.landed import read_feed
from tripmart.sources.storage import superseded_folders
from tripmart.sources.workspace import scratch_database

ZONED = "trip_category string, source_month string, PULocationID long, tpep_pickup_datetime timestamp_ntz"


@pytest.mark.parametrize("blocks", [16, 6])
def test_blocks_hold_all_trips_and_narrow_ranges(spark, data_dir, blocks):
    zoned = unified_trips(spark, f"{data_dir}/sf0.01", keep=["PULocationID"])
    stored = clustering.cluster_by_zone_and_time(zoned, scratch_database(spark, "t_blocks"), blocks)
    assert compare_bags(zoned, stored.drop("block").select(*zoned.columns)).first()["equal"]
    per_file = stored.groupBy(F.input_file_name()).agg(F.count_distinct("trip_category", "source_month", "block").alias("n"))
    assert per_file.count() == 15 * blocks and per_file.where("n > 1").count() == 0
    for row in clustering.reading_shares(stored).where("trips >= 500").collect():
        assert row.blocks == blocks and row.zone_share <= 0.6 and row.day_share <= 0.6
        if blocks == 16:
            assert row.zone_share <= 0.5 and row.day_share <= 0.5
    sizes = stored.where("trip_category = 'hvfhv'").groupBy("source_month", "block").count()
    low, high = sizes.agg(F.min("count"), F.max("count")).first()
    assert high < 1.5 * low


def test_shares_read_equal_a_count_by_hand(spark):
    day = lambda d: dt.datetime(2023, 1, d, 23, 30)
    rows = [(0, 1, day(1)), (0, 3, day(1)), (0, None, None), (1, 3, day(2)), (1, 5, day(4)), (2, None, day(3))]
    stored = spark.createDataFrame([("yellow", "2023-01", *r) for r in rows], "trip_category string, source_month string, block int, PULocationID long, tpep_pickup_datetime timestamp_ntz")
    (row,) = clustering.reading_shares(stored).collect()
    assert (row.trips, row.blocks) == (6, 3)
    assert row.zone_share == pytest.approx((3 + 5 + 2) / 3 / 6)  # zone 3 lies in two blocks
    assert row.day_share == pytest.approx((3 + 2 + 3 + 2) / 4 / 6)  # day 3 lies within the range of day 2 to day 4


def test_blocks_of_odd_trips(spark):
    copies = [("green", "2023-01", 7, dt.datetime(2023, 1, 5))] * 400
    odd = [("green", "2023-01", None, None), ("green", "2023-02", None, None), ("green", "2023-03", 1, None)]
    zoned = spark.createDataFrame(copies + odd, ZONED)
    database = scratch_database(spark, "t_odd_blocks")
    stored = clustering.cluster_by_zone_and_time(zoned, database, 4)
    assert compare_bags(zoned, stored.select(*zoned.columns)).first()["equal"]
    assert stored.where("source_month = '2023-01'").groupBy("block").count().agg(F.max("count")).first()[0] < 200  # copies are split
    shares = {r.source_month: r for r in clustering.reading_shares(stored).collect()}
    assert shares["2023-02"].zone_share is None and shares["2023-03"].day_share is None
    assert clustering.cluster_by_zone_and_time(zoned.limit(0), database, 4).count() == 0
    with pytest.raises(ValueError):
        clustering.cluster_by_zone_and_time(zoned, database, 0)


def test_every_stored_file_is_read_or_in_one_listed_folder(spark, tmp_path):
    root, database = str(tmp_path / "landing"), scratch_database(spark, "t_superseded")
    write_ten_rows(spark, root)
    loads.full_refresh(spark, root, database)
    assert superseded_folders(spark, database).count() == 0
    loads.add_month(spark, root, database, "2023-05")
    loads.full_refresh(spark, root, database, months=["2023-05"], feeds=["yellow", "green"])
    home = spark.catalog.getDatabase(database).locationUri
    # Made up for the test: what a write that was stopped leaves behind.
    spark.range(3).write.parquet(f"{home}/bronze_green_2023_05-{'0' * 32}/_temporary/0/task_1")
    folders = superseded_folders(spark, database).collect()
    names = [r.folder for r in folders]
    assert not any(a != b and a.startswith(f"{b}/") for a in names for b in names)
    stopped = [r for r in folders if r.folder.endswith("0" * 32)]
    assert [r.table_name for r in stopped] == ["bronze_green_2023_05"] and stopped[0].data_files > 0
    assert {r.table_name for r in folders} >= {"silver_unified_trips", "bronze_hvfhv_2023_05", "bronze_yellow_2023_04"}
    tables = [t.name for t in spark.catalog.listTables(database) if t.tableType != "VIEW"]
    read = {urlparse(file).path for t in tables for file in spark.table(catalog.qualified(database, t)).inputFiles()}
    stored = {str(file) for file in Path(urlparse(home).path).rglob("*.parquet")}
    within = {file: sum(file.startswith(f"{urlparse(name).path}/") for name in names) for file in map(unquote, stored)}
    assert all(count == (file not in set(map(unquote, read))) for file, count in within.items())
    assert sum(r.data_files for r in folders) == len(stored) - len(read)


@pytest.mark.parametrize("feed", [GREEN, HVFHV])
def test_mappings_are_found_without_names(spark, data_dir, feed):
    tables = f"{data_dir}/sf0.1"
    known = conform_landed(read_feed(spark, tables, YELLOW), YELLOW)
    trips = read_feed(spark, tables, feed).drop(SOURCE_FILE)
    names = {f"a.{i}": c for i, c in enumerate(reversed(trips.columns))}
    hidden = trips.select(*reversed(trips.columns)).toDF(*names).orderBy(F.rand(3))
    found = {column: names.get(hint) for column, hint in mapping_hints.suggest_mapping(known, hidden).items()}
    assert found == dict(FEEDS_BY_NAME[feed.name].mapping)


def test_nothing_is_suggested_from_columns_without_values(spark, data_dir):
    known = conform_landed(read_feed(spark, f"{data_dir}/sf0.001", YELLOW), YELLOW)
    nothing = dict.fromkeys(MAPPED_COLUMNS)
    assert mapping_hints.suggest_mapping(known, known.limit(0)) == nothing
    assert mapping_hints.suggest_mapping(known, known.select(F.lit(None).cast("double").alias("x"), "trip_category")) == nothing
    assert mapping_hints.suggest_mapping(known, known.select("trip_category")) == nothing
