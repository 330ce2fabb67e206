"""Revised files, checked loads, the run log, content checks and the summary kept from change sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import LAYOUTS, feed_row, write_file
from tripmart.feeds import FEEDS, GREEN, HVFHV, UNIFIED_SCHEMA, YELLOW, Feed
from tripmart.plans import changes, contents, gold, loads, runlog, travel
from tripmart.sources import catalog, files
from tripmart.sources.run_record import read_load_events, read_load_runs
from tripmart.sources.workspace import scratch_database

MONTHS = ["2023-01", "2023-02"]


def _land(spark, root, feed, month, rows, vendor=1, schema=None):
    made = [feed_row(feed.name if feed.name in LAYOUTS else "yellow", vendor, 1.0, 2.5 * i, f"{month}-03 10:00:00", i) for i in range(rows)]
    write_file(spark, root, feed, month, made, schema or LAYOUTS.get(feed.name, LAYOUTS["yellow"]))


@pytest.fixture()
def landing(spark, tmp_path):
    root = str(tmp_path / "landing")
    for f in FEEDS:
        for m in MONTHS:
            _land(spark, root, f, m, 3)
    return root


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _equals_files(spark, root, table, feeds=FEEDS):
    return _bag(table) == _bag(loads.union_widen_types(spark, files.discover(spark, root, feeds)))


def test_only_revised_files_are_loaded_again(spark, landing, monkeypatch):
    db = scratch_database(spark, "t_revised")
    loads.full_refresh(spark, landing, db)
    table = f"`{db}`.`silver_unified_trips`"
    before = catalog.partition_folders(spark, table)
    _land(spark, landing, YELLOW, "2023-02", 3, vendor=7)  # as many rows as before
    _land(spark, landing, GREEN, "2023-01", 2)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(catalog, "note_version", stop)
    with pytest.raises(RuntimeError):
        loads.reload_revised_files(spark, landing, db)
    monkeypatch.undo()
    assert _equals_files(spark, landing, loads.reload_revised_files(spark, landing, db))
    after = catalog.partition_folders(spark, table)
    assert {k for k in before if before[k] != after[k]} == {("yellow", "2023-02"), ("green", "2023-01")}
    assert spark.table(f"{db}.bronze_green_2023_01").count() == 2
    loads.reload_revised_files(spark, landing, db)
    assert catalog.partition_folders(spark, table) == after


def test_loads_are_recorded_and_reported(spark, landing):
    db = scratch_database(spark, "t_runs")
    loads.full_refresh(spark, landing, db)
    with pytest.raises(FileNotFoundError):
        loads.add_month(spark, landing, db, "2023-06")
    runs, events = read_load_runs(spark, db), read_load_events(spark, db)
    (last,) = runlog.latest_run(runs).collect()
    assert (last.state, last.full_refresh, last.refresh_tables[-1]) == ("FAILED", False, "silver_unified_trips")
    written = {r.table_name: r.last_rows_written for r in runlog.table_refresh_history(events).collect()}
    assert written == {f.table_name(m): 3 for f in FEEDS for m in MONTHS} | {"silver_unified_trips": 18}
    assert runlog.open_runs(runs, events).count() == 0
    assert {r.failure_rate for r in runlog.error_rate_by_table(events).collect()} == {0.0}


def test_a_killed_load_leaves_an_open_run(spark, landing, monkeypatch):
    from tripmart.sources import run_record

    db = scratch_database(spark, "t_killed")
    append = run_record._append
    monkeypatch.setattr(run_record, "_append", lambda *args: append(*args) if args[-1][0][3] is None and len(args[-1][0]) == 8 else None)
    loads.incremental_update(spark, landing, db)  # only the entry that opens the run is written
    monkeypatch.undo()
    ((state, ended),) = read_load_runs(spark, db).select("state", "ended_at").collect()
    assert (state, ended) == ("RUNNING", None)


def test_checked_load_holds_back_bad_files(spark, landing):
    db = scratch_database(spark, "t_checked")
    loads.full_refresh(spark, landing, db)
    no_amount = T.StructType([f for f in LAYOUTS["green"] if f.name != "total_amount"])
    write_file(spark, landing, GREEN, "2023-02", [feed_row("green", 1, 1.0, 2.0, "2023-02-01 10:00:00", 1)[:4] + (1,)], no_amount)
    expected = sorted((f.name, m, *(("held back", 1, 0) if (f, m) == (GREEN, "2023-02") else ("loaded", 3, 3))) for f in FEEDS for m in MONTHS)
    for _ in range(2):
        assert _bag(loads.checked_load(spark, landing, db, MONTHS)) == expected
    warnings = read_load_events(spark, db).where("level = 'WARN'").select("table_name", "message").distinct().collect()
    assert [(w.table_name, "total_amount" in w.message) for w in warnings] == [("bronze_green_2023_02", True)]


def test_checked_load_changes_nothing_when_a_file_is_missing(spark, landing):
    db = scratch_database(spark, "t_missing")
    loads.full_refresh(spark, landing, db)
    before = catalog.partition_folders(spark, f"`{db}`.`silver_unified_trips`")
    _land(spark, landing, YELLOW, "2023-01", 1)
    with pytest.raises(FileNotFoundError, match="hvfhv 2023-03 is missing"):
        loads.checked_load(spark, landing, db, ["2023-01", "2023-03"])
    assert catalog.partition_folders(spark, f"`{db}`.`silver_unified_trips`") == before
    assert spark.table(f"{db}.bronze_yellow_2023_01").count() == 3
    assert [r.state for r in read_load_runs(spark, db).orderBy("started_at").collect()] == ["COMPLETED", "FAILED"]


def test_feed_names_keep_their_capitals(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_capitals")
    for_hire = Feed("ForHire", "ForHire", "ForHire", YELLOW.mapping)
    _land(spark, root, for_hire, "2023-01", 3)
    loads.add_feed(spark, root, db, for_hire)
    for load in (loads.full_refresh, loads.reload_revised_files):
        assert load(spark, root, db).count() == 3
        assert _bag(loads.reconcile_counts(spark, db)) == [("ForHire", "2023-01", 3, 3, True)]
        assert _bag(contents.reconcile_contents(spark, db)) == [("ForHire", "2023-01", 3, 3, True)]


def test_contents_differ_where_values_moved_between_rows_or_columns(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_contents")
    nan, zero = float("nan"), -0.0
    rows = [feed_row("yellow", None, 1.0, nan, "2023-01-03 10:00:00", 0), feed_row("yellow", 1, None, zero, None, 1)] * 2
    write_file(spark, root, YELLOW, "2023-01", rows)
    loads.full_refresh(spark, root, db)
    table = catalog.qualified(db, "silver_unified_trips")
    stored = spark.createDataFrame(spark.table(table).collect(), UNIFIED_SCHEMA)
    same = lambda: contents.reconcile_contents(spark, db).first().same_rows
    catalog.overwrite_partition(stored.withColumn("total_amount", F.col("total_amount") + 0.0), table, "yellow", "2023-01")
    assert same()
    swapped = stored.select(F.col("passenger_count").alias("VendorID"), F.col("VendorID").alias("passenger_count"), *stored.columns[2:])
    for other in (swapped, stored.withColumn("total_amount", F.lit(0.0)), stored.distinct().union(stored.distinct().limit(1)).union(stored.limit(1))):
        catalog.overwrite_partition(other, table, "yellow", "2023-01")
        assert same() == (_bag(spark.table(table)) == _bag(stored))
    catalog.drop_partition(spark, table, "yellow", "2023-01")
    assert _bag(contents.reconcile_contents(spark, db)) == [("yellow", "2023-01", 4, 0, False)]


def _trips(spark, rows):
    at = dt.datetime(2023, 1, 3, 10)
    return spark.createDataFrame([(vendor, 1.0, amount, at, at, "yellow", month) for vendor, month, amount in rows], UNIFIED_SCHEMA)


def test_summary_follows_change_sets(spark, monkeypatch):
    before = [(1, "2023-01", 5.0), (1, "2023-01", 5.0), (1, "2023-01", 7.1), (None, "2023-01", None), (2, "2023-02", 0.1), (3, "2023-02", -4.0), (3, "2023-02", 9.9)]
    # One copy of the least amount goes, a greatest amount goes, a group empties, and one appears.
    after = [(1, "2023-01", 5.0), (1, "2023-01", 7.1), (None, "2023-01", None), (None, "2023-01", 3.3), (3, "2023-02", -4.0), (3, "2023-02", 8.0), (4, "2023-03", None)]
    db = scratch_database(spark, "t_gold")
    old, new = _trips(spark, before), _trips(spark, after)
    changed = changes.write_change_feed(spark, db, old, new, "feed")
    gold.store_summary(old, db)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(gold, "log_change_set", stop)
    with pytest.raises(RuntimeError):
        gold.take_in_changes(spark, db, changed, new, "s1")
    monkeypatch.undo()
    gold.store_summary(new, db, "afresh")
    for _ in range(2):
        assert _bag(gold.take_in_changes(spark, db, changed, new, "s1")) == _bag(gold.read_summary(spark, db, "afresh"))


def test_trips_under_way_on_quiet_days_and_at_midnight(spark):
    def trip(pickup, dropoff):
        return (1, 1.0, 1.0, dt.datetime.fromisoformat(pickup), dropoff and dt.datetime.fromisoformat(dropoff), "yellow", "2023-01")

    rows = [
        trip("2023-01-01 23:00", "2023-01-05 01:00"),  # nobody else on the 3rd and 4th
        trip("2023-01-01 23:30", "2023-01-02 00:00"),  # does not touch the 2nd
        trip("2023-01-02 08:00", "2023-01-02 09:00"),
        trip("2023-01-02 09:00", "2023-01-02 10:00"),  # begins as the one before ends
        trip("2023-01-02 11:00", "2023-01-02 11:00"), trip("2023-01-02 11:00", None),
    ]
    found = travel.trips_under_way(spark.createDataFrame(rows, UNIFIED_SCHEMA)).orderBy("day").collect()
    assert [(r.day.day, r.peak_trips, str(r.peak_at)) for r in found] == [
        (1, 2, "2023-01-01 23:30:00"), (2, 2, "2023-01-02 08:00:00"), (3, 1, "2023-01-03 00:00:00"),
        (4, 1, "2023-01-04 00:00:00"), (5, 1, "2023-01-05 00:00:00"),
    ]


def test_forecast_rests_on_the_history_alone(spark, data_dir):
    from tripmart.plans.demand import forecast_zone_demand
    from tripmart.plans.unified import unified_trips
    from tripmart.sources.landed import read_zones

    root = f"{data_dir}/sf0.01"
    history, begin, end = dt.datetime(2023, 1, 1), dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 8)
    trips = unified_trips(spark, root, keep=["PULocationID"])
    found = forecast_zone_demand(trips, read_zones(spark, root), history, begin, end).toPandas()
    assert len(found) == 265 * 7 * 24 and (found.forecast >= 0).all()
    fewer = trips.where(F.col("tpep_pickup_datetime") < F.lit(begin))
    again = forecast_zone_demand(fewer, read_zones(spark, root), history, begin, end).toPandas()
    keys = ["LocationID", "pickup_hour"]
    both = found.merge(again, on=keys)
    assert (abs(both.forecast_x - both.forecast_y) < 1e-12).all() and both.trips_x.sum() > 0 == both.trips_y.sum()
    past = trips.where((F.col("tpep_pickup_datetime") >= F.lit(history)) & (F.col("tpep_pickup_datetime") < F.lit(begin)))
    plain = past.groupBy(F.col("PULocationID").alias("LocationID"), F.hour("tpep_pickup_datetime").alias("hour")).count().toPandas()
    found["hour"] = found.pickup_hour.dt.hour
    compared = found.merge(plain, on=["LocationID", "hour"], how="left").fillna({"count": 0})
    error = lambda guess: ((compared.trips - guess) ** 2).sum()
    assert error(compared.forecast) <= 1.02 * error(compared["count"] / 120)
