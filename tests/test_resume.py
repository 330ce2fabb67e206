"""Jobs stopped part-way converge on a rerun: no lost and no doubled rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import LAYOUTS, feed_row, write_file
from tripmart.feeds import FEEDS, GREEN, UNIFIED_SCHEMA, YELLOW, months_between
from tripmart.plans import changes, loads
from tripmart.sources import catalog, files
from tripmart.sources.workspace import scratch_database
from tripmart.streaming.file_ingest import ingest_available

T0 = dt.datetime(2023, 4, 1, 8, 0)


class Stop(RuntimeError):
    pass


def _failing_after(monkeypatch, calls_before_failure: int):
    real = catalog.point_partition
    state = {"calls": 0}

    def flaky(*args, **kwargs):
        state["calls"] += 1
        if state["calls"] > calls_before_failure:
            raise Stop("stopped for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(catalog, "point_partition", flaky)


def _stopped_write(monkeypatch):
    """Conformed rows whose write fails after some of its files are complete."""
    real = loads.conformed_raw

    def half(*args):
        df = real(*args)
        return df.union(df.withColumn("total_amount", F.raise_error(F.lit("stopped for the test")).cast("double")))

    monkeypatch.setattr(loads, "conformed_raw", half)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_update_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "landing")
    for f in FEEDS:
        for m in months_between("2023-01", "2023-03"):
            rows = [feed_row(f.name, 1, 1.0, 2.5, f"{m}-03 10:00:00", i) for i in range(3)]
            write_file(spark, root, f, m, rows + rows[:1])
    db = scratch_database(spark, "t_resume_update")
    _failing_after(monkeypatch, 4)
    with pytest.raises(Stop):
        loads.incremental_update(spark, root, db)
    monkeypatch.undo()
    table = loads.incremental_update(spark, root, db)
    want = loads.union_widen_types(spark, files.discover(spark, root))
    assert _bag(table) == _bag(want)
    states = [r.state for r in spark.table(f"{db}.load_runs").orderBy("started_at").collect()]
    assert states == ["FAILED", "COMPLETED"]


def test_apply_change_feed_resumes_after_a_stop(spark, monkeypatch):
    def trip(vendor, amount, month):
        return (vendor, 1.0, amount, T0, T0 + dt.timedelta(minutes=5), "yellow", month)

    before = [trip(1, 1.0, "2023-01"), trip(2, 2.0, "2023-02"), trip(3, 3.0, "2023-03")]
    after = [trip(1, 1.5, "2023-01"), trip(2, 2.0, "2023-02"), trip(3, 3.5, "2023-03")]
    db = scratch_database(spark, "t_resume_apply")
    target = catalog.ensure_unified_table(spark, db, "copy")
    catalog.overwrite_unified(spark.createDataFrame(before, UNIFIED_SCHEMA), target)
    feed = changes.write_change_feed(
        spark, db, spark.table(target), spark.createDataFrame(after, UNIFIED_SCHEMA), "feed"
    )
    _failing_after(monkeypatch, 1)  # one of two touched partitions rewritten, then a stop
    with pytest.raises(Stop):
        changes.apply_change_feed(spark, db, "copy", feed, "s1")
    monkeypatch.undo()
    out = changes.apply_change_feed(spark, db, "copy", feed, "s1")
    assert _bag(out.select(*UNIFIED_SCHEMA.names)) == _bag(spark.createDataFrame(after, UNIFIED_SCHEMA))
    changes.apply_change_feed(spark, db, "copy", feed, "s1")
    assert _bag(spark.table(target).select(*UNIFIED_SCHEMA.names)) == _bag(
        spark.createDataFrame(after, UNIFIED_SCHEMA)
    )


def _land(spark, root, feed, month, n, schema=None):
    rows = [feed_row(feed.name, 1, 1, 2.5, f"{month}-03 10:00:00", i) for i in range(n)]
    if schema is None:
        rows = [feed_row(feed.name, 1, 1.0, 2.5, f"{month}-03 10:00:00", i) for i in range(n)]
    write_file(spark, root, feed, month, rows, schema)


def test_a_write_stopped_half_way_keeps_the_loaded_month(spark, tmp_path, monkeypatch):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_half")
    _land(spark, root, YELLOW, "2023-01", 5)
    before = _bag(loads.add_month(spark, root, db, "2023-01"))
    assert len(before) == 5
    _land(spark, root, YELLOW, "2023-02", 3)
    _stopped_write(monkeypatch)
    for month in ("2023-01", "2023-02"):
        with pytest.raises(Exception, match="stopped for the test"):
            loads.add_month(spark, root, db, month)
    monkeypatch.undo()
    assert _bag(spark.table(f"{db}.silver_unified_trips")) == before
    table = loads.incremental_update(spark, root, db)
    assert _bag(table) == _bag(loads.union_widen_types(spark, files.discover(spark, root)))


def test_files_left_by_a_killed_write_are_not_in_the_way(spark, tmp_path):
    root, db = str(tmp_path / "landing"), scratch_database(spark, "t_leftover")
    _land(spark, root, YELLOW, "2023-01", 5)
    home = spark.catalog.getDatabase(db).locationUri
    spark.range(3).write.parquet(f"{home}/bronze_yellow_2023_01")  # made up: no table knows these files
    assert loads.incremental_update(spark, root, db).count() == 5
    assert spark.table(f"{db}.bronze_yellow_2023_01").count() == 5


def test_batch_and_stream_loads_share_the_table(spark, tmp_path):
    root, db, ck = str(tmp_path / "landing"), scratch_database(spark, "t_mixed"), str(tmp_path / "ck")
    _land(spark, root, YELLOW, "2023-01", 3)
    loads.add_month(spark, root, db, "2023-01")
    whole_riders = T.StructType(
        [T.StructField(f.name, T.LongType() if f.name == "passenger_count" else f.dataType) for f in LAYOUTS["yellow"]]
    )
    _land(spark, root, YELLOW, "2023-02", 4, whole_riders)
    ingest_available(spark, root, db, ck)
    _land(spark, root, GREEN, "2023-03", 2)
    loads.add_month(spark, root, db, "2023-03")
    ingest_available(spark, root, db, ck)
    table = spark.table(f"{db}.silver_unified_trips")
    assert table.count() == 9
    assert _bag(table) == _bag(loads.union_widen_types(spark, files.discover(spark, root)))
