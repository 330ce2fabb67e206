"""Loads from monthly files: raw tables, the partitioned unified table, and their maintenance."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import LAYOUTS, feed_row, write_file
from tripmart.feeds import GREEN, HVFHV, YELLOW, Feed, months_between
from tripmart.plans import loads
from tripmart.sources import catalog, files
from tripmart.sources.workspace import scratch_database

MONTHS = months_between("2023-01", "2023-03")


def _rows(feed_name, month, n, base=0):
    out = []
    for i in range(n):
        amount = None if i == 2 else float(i) - 1.5
        riders = None if i == 3 else float(i % 4)
        out.append(feed_row(feed_name, i % 2 + 1, riders, amount, f"{month}-0{i % 9 + 1} 0{i % 10}:15:00", base + i))
    out.append(out[0])  # an exact repeat
    return out


@pytest.fixture()
def landing(spark, tmp_path):
    root = str(tmp_path / "landing")
    for f in (YELLOW, GREEN, HVFHV):
        for k, m in enumerate(MONTHS):
            write_file(spark, root, f, m, _rows(f.name, m, 5 + k))
    return root


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected(spark, root, months=MONTHS, feeds=(YELLOW, GREEN, HVFHV)):
    return loads.union_widen_types(spark, files.expected(root, feeds, months))


def test_bronze_keeps_each_file_unchanged(spark, landing):
    db = scratch_database(spark, "t_bronze")
    report = {r.table_name: r for r in loads.bronze_ingest(spark, landing, db).collect()}
    assert set(report) == {f.table_name(m) for f in (YELLOW, GREEN, HVFHV) for m in MONTHS}
    raw = spark.table(f"{db}.bronze_green_2023_02")
    assert raw.schema == LAYOUTS["green"]
    assert report["bronze_green_2023_02"].row_count == raw.count() == 7
    assert report["bronze_green_2023_02"].column_count == 6
    props = dict(spark.sql(f"SHOW TBLPROPERTIES {db}.bronze_green_2023_02").collect())
    assert props.get("change_feed") == "enabled"


def test_missing_or_non_parquet_file_fails(spark, landing, tmp_path):
    db = scratch_database(spark, "t_fail")
    with pytest.raises(Exception):
        loads.bronze_ingest(spark, landing, db, [YELLOW], ["2023-04"])
    spark.createDataFrame([("made-up text, not Parquet",)], "value string").write.mode("overwrite").text(
        YELLOW.file_path(landing, "2023-02")
    )
    with pytest.raises(Exception):
        loads.bronze_ingest(spark, landing, db, [YELLOW], ["2023-02"])


def test_unified_table_equals_conformed_files(spark, landing):
    db = scratch_database(spark, "t_build")
    table = loads.build_unified_trips(spark, landing, db)
    assert _bag(table) == _bag(_expected(spark, landing))
    assert [f.dataType for f in table.schema.fields] == [
        T.LongType(), T.DoubleType(), T.DoubleType(), T.TimestampNTZType(), T.TimestampNTZType(),
        T.StringType(), T.StringType(),
    ]
    detail = dict((r[0], r[1]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.silver_unified_trips").collect())
    assert "change_feed=enabled" in detail["Table Properties"]
    assert detail["Comment"]


def test_file_lacking_a_mapped_column_fails_the_load(spark, landing):
    db = scratch_database(spark, "t_lack")
    before = _bag(loads.build_unified_trips(spark, landing, db))
    bad = [r[:4] + r[5:] for r in _rows("green", "2023-02", 3)]
    schema = T.StructType([f for f in LAYOUTS["green"].fields if f.name != "total_amount"])
    write_file(spark, landing, GREEN, "2023-02", bad, schema)
    with pytest.raises(Exception):
        loads.build_unified_trips(spark, landing, db)
    assert _bag(spark.table(f"{db}.silver_unified_trips")) == before


def test_full_refresh_keeps_exactly_the_selection(spark, landing):
    db = scratch_database(spark, "t_refresh")
    loads.full_refresh(spark, landing, db)
    table = loads.full_refresh(spark, landing, db, [YELLOW, HVFHV], MONTHS[:2])
    assert _bag(table) == _bag(_expected(spark, landing, MONTHS[:2], (YELLOW, HVFHV)))
    names = {t[0] for t in catalog.raw_tables(spark, db)}
    assert names == {f.table_name(m) for f in (YELLOW, HVFHV) for m in MONTHS[:2]}
    detail = dict((r[0], r[1]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.silver_unified_trips").collect())
    assert "change_feed=enabled" in detail["Table Properties"]


def _files_by_partition(spark, db):
    df = spark.table(f"{db}.silver_unified_trips").select(
        "trip_category", "source_month", F.input_file_name().alias("f")
    )
    return {(r[0], r[1], r[2]) for r in df.distinct().collect()}


def test_add_month_replaces_only_its_partitions_and_is_repeatable(spark, landing):
    db = scratch_database(spark, "t_addmonth")
    loads.full_refresh(spark, landing, db, months=MONTHS[:2])
    untouched = {x for x in _files_by_partition(spark, db)}
    loads.add_month(spark, landing, db, MONTHS[2])
    table = loads.add_month(spark, landing, db, MONTHS[2])
    assert _bag(table) == _bag(_expected(spark, landing))
    after = _files_by_partition(spark, db)
    assert untouched <= after


def test_empty_replacement_empties_only_its_partition(spark, landing):
    db = scratch_database(spark, "t_empty")
    loads.full_refresh(spark, landing, db)
    write_file(spark, landing, GREEN, "2023-02", [])
    table = loads.add_month(spark, landing, db, "2023-02", [GREEN])
    counts = {(r[0], r[1]): r[2] for r in table.groupBy("trip_category", "source_month").count().collect()}
    assert ("green", "2023-02") not in counts
    assert counts[("green", "2023-01")] == 6 and counts[("yellow", "2023-02")] == 7


def test_add_feed_leaves_other_feeds_alone(spark, landing):
    db = scratch_database(spark, "t_addfeed")
    loads.full_refresh(spark, landing, db, [YELLOW, GREEN])
    before = _files_by_partition(spark, db)
    loads.add_feed(spark, landing, db, HVFHV)
    table = loads.add_feed(spark, landing, db, HVFHV)
    assert _bag(table) == _bag(_expected(spark, landing))
    assert before <= _files_by_partition(spark, db)


def test_incremental_update_loads_only_new_files(spark, landing, tmp_path):
    db = scratch_database(spark, "t_incr")
    root2 = str(tmp_path / "arrivals")
    for f in (YELLOW, GREEN, HVFHV):
        write_file(spark, root2, f, MONTHS[0], _rows(f.name, MONTHS[0], 5))
    loads.incremental_update(spark, root2, db)
    first = _files_by_partition(spark, db)
    for f in (YELLOW, GREEN, HVFHV):
        for k, m in enumerate(MONTHS[1:], start=1):
            write_file(spark, root2, f, m, _rows(f.name, m, 5 + k))
    loads.incremental_update(spark, root2, db)
    table = loads.incremental_update(spark, root2, db)
    assert _bag(table) == _bag(_expected(spark, root2))
    assert first <= _files_by_partition(spark, db)
    runs = [r.run_id for r in spark.table(f"{db}.load_runs").orderBy("started_at").collect()]
    written = spark.table(f"{db}.load_events").where("level = 'METRICS' AND table_name LIKE 'bronze%'").collect()
    assert [sum(e.run_id == run for e in written) for run in runs] == [3, 6, 0]


def test_partition_filters_skip_other_slices(spark, landing):
    db = scratch_database(spark, "t_prune")
    loads.build_unified_trips(spark, landing, db)
    df = loads.read_category_month(spark, db, "green", "2023-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionfilters" in plan.lower()
    assert df.count() == 7
    assert {r.f.split("/")[-2] for r in df.select(F.input_file_name().alias("f")).collect()} == {
        "source_month=2023-02"
    }


def test_isolate_bad_layout_reports_and_holds_back(spark, landing):
    # made-up defects: a missing column, text that is not a number, and a fractional vendor id
    no_amount = T.StructType([f for f in LAYOUTS["green"].fields if f.name != "total_amount"])
    write_file(spark, landing, GREEN, "2023-03", [r[:4] + r[5:] for r in _rows("green", "2023-03", 3)], no_amount)
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name == "passenger_count" else f for f in LAYOUTS["yellow"].fields]
    )
    rows = [tuple("x" if (j == 3 and i == 0) else (None if v is None else (str(v) if j == 3 else v))
                  for j, v in enumerate(r)) for i, r in enumerate(_rows("yellow", "2023-02", 4))]
    write_file(spark, landing, YELLOW, "2023-02", rows, text_schema)
    frac_schema = T.StructType(
        [T.StructField("VendorID", T.DoubleType()) if f.name == "VendorID" else f for f in LAYOUTS["yellow"].fields]
    )
    frac_rows = [(1.5,) + r[1:] for r in _rows("yellow", "2023-03", 2)]
    write_file(spark, landing, YELLOW, "2023-03", frac_rows, frac_schema)

    db = scratch_database(spark, "t_isolate")
    report, table = loads.isolate_bad_layout(spark, landing, db)
    got = {(r.table_name, r.column_name, r.problem, r.bad_values) for r in report.collect()}
    assert got == {
        ("bronze_green_2023_03", "total_amount", "missing column", 0),
        ("bronze_yellow_2023_02", "passenger_count", "unconvertible values", 1),
        ("bronze_yellow_2023_03", "VendorID", "lossy values", 3),
    }
    held = {("green", "2023-03"), ("yellow", "2023-02"), ("yellow", "2023-03")}
    present = {(r[0], r[1]) for r in table.select("trip_category", "source_month").distinct().collect()}
    assert not (present & held)
    assert spark.table(f"{db}.bronze_green_2023_03").count() == 4


def test_validate_sources_statuses(spark, landing):
    no_amount = T.StructType([f for f in LAYOUTS["green"].fields if f.name != "total_amount"])
    write_file(spark, landing, GREEN, "2023-03", [r[:4] + r[5:] for r in _rows("green", "2023-03", 3)], no_amount)
    spark.createDataFrame([("made-up text, not Parquet",)], "value string").write.mode("overwrite").text(
        YELLOW.file_path(landing, "2023-02")
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in files.validate_sources(spark, landing, [YELLOW, GREEN, HVFHV],
                                                                       months_between("2023-01", "2023-04")).collect()}
    assert got[("yellow", "2023-02")] == ("unreadable", [])
    assert got[("green", "2023-03")] == ("incomplete", ["total_amount"])
    assert got[("hvfhv", "2023-04")] == ("missing", [])
    assert got[("hvfhv", "2023-01")] == ("ok", [])
    assert len(got) == 12


def test_drifting_types_are_reported_and_widened(spark, landing):
    drift = T.StructType(
        [T.StructField("VendorID", T.IntegerType()) if f.name == "VendorID"
         else T.StructField("passenger_count", T.LongType()) if f.name == "passenger_count" else f
         for f in LAYOUTS["yellow"].fields]
    )
    rows = [(r[0], r[1], r[2], None if r[3] is None else int(r[3]), r[4], r[5]) for r in _rows("yellow", "2023-02", 6)]
    write_file(spark, landing, YELLOW, "2023-02", rows, drift)
    report = {(r[0], r[1], r[2], r[3]) for r in loads.layout_drift_report(spark, files.discover(spark, landing)).collect()}
    assert report == {
        ("bronze_yellow_2023_02", "VendorID", "int", "bigint"),
        ("bronze_yellow_2023_02", "passenger_count", "bigint", "double"),
    }
    widened = loads.union_widen_types(spark, files.discover(spark, landing))
    assert widened.schema["VendorID"].dataType == T.LongType()
    assert widened.where("source_month = '2023-02' AND trip_category = 'yellow'").count() == 7


def test_backfill_matches_at_every_step(spark, landing):
    steps = loads.sequential_month_backfill(spark, landing, scratch_database(spark, "t_backfill")).collect()
    assert [(s.step, s.source_month, s.matches) for s in steps] == [(1, "2023-01", True), (2, "2023-02", True),
                                                                     (3, "2023-03", True)]
    assert steps[-1].silver_rows == 3 * (6 + 7 + 8)


def test_reconcile_detects_a_removed_row(spark, landing):
    db = scratch_database(spark, "t_reconcile")
    loads.build_unified_trips(spark, landing, db)
    assert all(r.matches for r in loads.reconcile_counts(spark, db).collect())
    spark.sql(
        f"INSERT OVERWRITE TABLE {db}.silver_unified_trips PARTITION (trip_category='green', source_month='2023-01') "
        f"SELECT VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime "
        f"FROM {db}.bronze_green_2023_01 LIMIT 2"
    )
    bad = [(r.trip_category, r.source_month, r.bronze_rows, r.silver_rows)
           for r in loads.reconcile_counts(spark, db).collect() if not r.matches]
    assert bad == [("green", "2023-01", 6, 2)]


def test_timestamps_round_trip_under_any_session_time_zone(spark, landing):
    db = scratch_database(spark, "t_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        loads.build_unified_trips(spark, landing, db)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        stored = _bag(spark.table(f"{db}.silver_unified_trips"))
        raw = spark.table(f"{db}.bronze_yellow_2023_01").select("tpep_pickup_datetime").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert stored == _bag(_expected(spark, landing))
    assert {r[0].hour for r in raw if r[0] is not None} == {i % 10 for i in range(5)}


def test_export_rewrites_only_the_months_given(spark, landing, tmp_path):
    from tripmart.sources.export import export_partitioned, read_export

    out = str(tmp_path / "export")
    trips = _expected(spark, landing)
    export_partitioned(trips, out)
    assert _bag(read_export(spark, out)) == _bag(trips)
    others = {r[0] for r in read_export(spark, out).where("source_month <> '2023-02'")
              .select(F.input_file_name()).collect()}
    export_partitioned(trips.where("source_month = '2023-02'"), out)
    assert _bag(read_export(spark, out)) == _bag(trips)
    assert others == {r[0] for r in read_export(spark, out).where("source_month <> '2023-02'")
                      .select(F.input_file_name()).collect()}


def test_add_month_after_a_stop_half_way(spark, landing):
    db = scratch_database(spark, "t_resume")
    loads.full_refresh(spark, landing, db, months=MONTHS[:2])
    table = catalog.ensure_unified_table(spark, db)
    # a first attempt that stopped after loading one feed's file of the month
    (first,) = [ff for ff in files.discover(spark, landing, [GREEN]) if ff.month == MONTHS[2]]
    loads.load_files(spark, [first], db, table)
    done = loads.add_month(spark, landing, db, MONTHS[2])
    assert _bag(done) == _bag(_expected(spark, landing))


def test_only_rewritten_partitions_move(spark, landing):
    db = scratch_database(spark, "t_fp")
    loads.build_unified_trips(spark, landing, db)
    table = f"`{db}`.`silver_unified_trips`"
    before = catalog.partition_folders(spark, table)
    loads.add_month(spark, landing, db, "2023-02", [GREEN])
    after = catalog.partition_folders(spark, table)
    changed = {k for k in before if before[k] != after[k]}
    assert changed == {("green", "2023-02")}


def test_count_table_rows_in_one_result(spark, landing):
    db = scratch_database(spark, "t_counts")
    loads.bronze_ingest(spark, landing, db, [YELLOW], MONTHS[:2])
    got = {r.table_name: r.row_count for r in catalog.count_table_rows(
        spark, ["bronze_yellow_2023_01", "bronze_yellow_2023_02"], db).collect()}
    assert got == {"bronze_yellow_2023_01": 6, "bronze_yellow_2023_02": 7}


def test_discovery_under_a_root_that_repeats_a_feed_folder_name(spark, tmp_path):
    root = str(tmp_path / "yellow" / "landing")
    write_file(spark, root, YELLOW, "2023-01", _rows("yellow", "2023-01", 3))
    write_file(spark, root, YELLOW, "2023-02", _rows("yellow", "2023-02", 3))
    assert [ff.month for ff in files.discover(spark, root, [YELLOW])] == ["2023-01", "2023-02"]


def test_column_names_match_regardless_of_case(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_case")
    write_file(spark, root, YELLOW, "2023-01", _rows("yellow", "2023-01", 3))
    other_case = spark.read.parquet(YELLOW.file_path(root, "2023-01")).withColumnRenamed("VendorID", "vendorid")
    other_case.write.parquet(YELLOW.file_path(root, "2023-02"))
    problems, table = loads.isolate_bad_layout(spark, root, db, [YELLOW])
    assert problems.count() == 0
    assert {r.source_month: r["count"] for r in table.groupBy("source_month").count().collect()} == {
        "2023-01": 4, "2023-02": 4}


def test_feed_names_with_underscores_reconcile_and_refresh(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_for_hire")
    for_hire = Feed("for_hire", "for_hire", "for_hire", YELLOW.mapping)
    write_file(spark, root, for_hire, "2023-01", _rows("yellow", "2023-01", 3), LAYOUTS["yellow"])
    write_file(spark, root, YELLOW, "2023-01", _rows("yellow", "2023-01", 2))
    loads.add_feed(spark, root, db, for_hire)
    assert [tuple(r) for r in loads.reconcile_counts(spark, db).collect()] == [("for_hire", "2023-01", 4, 4, True)]
    loads.full_refresh(spark, root, db, [YELLOW])
    assert [name for name, _, _ in catalog.raw_tables(spark, db)] == ["bronze_yellow_2023_01"]


def test_added_feeds_are_part_of_later_loads(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_added")
    for_hire = Feed("for_hire", "for_hire", "for_hire", HVFHV.mapping)
    write_file(spark, root, YELLOW, "2023-01", _rows("yellow", "2023-01", 2))
    write_file(spark, root, for_hire, "2023-01", _rows("hvfhv", "2023-01", 3), LAYOUTS["hvfhv"])
    loads.add_feed(spark, root, db, for_hire)
    loads.add_feed(spark, root, db, for_hire)
    assert spark.table(f"{db}.trip_feeds").count() == 1
    write_file(spark, root, for_hire, "2023-02", _rows("hvfhv", "2023-02", 1), LAYOUTS["hvfhv"])
    both = {("yellow", "2023-01"), ("for_hire", "2023-01"), ("for_hire", "2023-02")}
    for load in (loads.incremental_update, loads.full_refresh):
        load(spark, root, db)
        counts = loads.reconcile_counts(spark, db).collect()
        assert {(r.trip_category, r.source_month) for r in counts} == both
        assert all(r.matches for r in counts)


def test_replacing_the_unified_table_ignores_the_overwrite_mode_of_the_session(spark, landing):
    db = scratch_database(spark, "t_mode")
    stored = loads.build_unified_trips(spark, landing, db)
    table = catalog.qualified(db, "silver_unified_trips")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        catalog.overwrite_unified(stored.where("source_month = '2023-02'"), table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert _bag(spark.table(table)) == _bag(_expected(spark, landing).where("source_month = '2023-02'"))


def test_only_files_that_are_not_parquet_count_as_unreadable(spark, tmp_path, monkeypatch):
    root = tmp_path / "landing"
    path = root / "yellow" / "yellow_tripdata_2023-01.parquet"
    path.parent.mkdir(parents=True)
    path.write_text("made-up bytes that are not Parquet")
    ff = files.FeedFile(YELLOW, "2023-01", str(path))
    assert files.file_status(spark, ff, {path.name}) == ("unreadable", [])

    def refuse(*_):
        raise OSError("made-up refusal: permission denied")

    monkeypatch.setattr("pyspark.sql.DataFrameReader.parquet", refuse)
    with pytest.raises(OSError):
        files.file_status(spark, ff, {path.name})
