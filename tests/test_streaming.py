"""Streams: restartable file ingestion, running hourly counts, run status from the event log."""

import datetime as dt

import pyarrow.parquet as pq

from tests.builders import feed_row, write_file
from tripmart.feeds import GREEN, HVFHV, YELLOW, months_between
from tripmart.plans.loads import union_widen_types
from tripmart.sources.files import discover
from tripmart.sources.workspace import scratch_database
from tripmart.streaming.file_ingest import ingest_available, read_ingested
from tripmart.streaming.hourly_counts import hourly_counts, read_hourly_counts, update_hourly_counts
from tripmart.streaming.run_status import (
    _keyed_events, read_run_status, run_status, run_status_stream_job, update_run_status,
)

MONTHS = months_between("2023-01", "2023-03")


def _land(spark, root, months):
    for f in (YELLOW, GREEN, HVFHV):
        for m in months:
            rows = [feed_row(f.name, 1, 2.0, 3.5, f"{m}-02 0{i}:10:00", i) for i in range(4)]
            rows.append(feed_row(f.name, 1, 2.0, None, None, 99))
            rows.append(rows[0])
            write_file(spark, root, f, m, rows)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_resumes_without_loss_or_doubling(spark, tmp_path):
    landing, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    database = scratch_database(spark, "t_ingest")
    _land(spark, landing, MONTHS[:1])
    ingest_available(spark, landing, database, ck)
    ingest_available(spark, landing, database, ck)  # nothing new: no change
    _land(spark, str(tmp_path / "later"), MONTHS[1:])
    for f in (YELLOW, GREEN, HVFHV):
        for m in MONTHS[1:]:
            spark.read.parquet(f.file_path(str(tmp_path / "later"), m)).write.parquet(f.file_path(landing, m))
    ingest_available(spark, landing, database, ck)
    got = read_ingested(spark, database)
    assert _bag(got) == _bag(union_widen_types(spark, discover(spark, landing)))


def test_hourly_counts_match_batch(spark, tmp_path):
    landing, db, ck = str(tmp_path / "in"), scratch_database(spark, "t_hourly"), str(tmp_path / "ck")
    _land(spark, landing, MONTHS[:2])
    update_hourly_counts(spark, landing, db, ck, max_files_per_trigger=2)
    _land(spark, landing + "2", MONTHS[2:])
    for f in (YELLOW, GREEN, HVFHV):
        spark.read.parquet(f.file_path(landing + "2", MONTHS[2])).write.parquet(f.file_path(landing, MONTHS[2]))
    update_hourly_counts(spark, landing, db, ck)
    batch = hourly_counts(union_widen_types(spark, discover(spark, landing)))
    assert _bag(read_hourly_counts(spark, db)) == _bag(batch)
    assert spark.catalog.tableExists(f"{db}.hourly_trip_counts")


def test_run_status_ignores_redelivery_and_order(spark, tmp_path):
    t = dt.datetime(2023, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    schema = ("event_id long, run_id long, flow_id string, ts timestamp, level string, event_type string, "
              "table_name string, message string, rows_written long")
    # made-up log events: run 1 fails then is reported completed later; run 2 never reports a state
    events = [
        (1, 1, "f", t, "INFO", "create_update", None, "Update 1 started by schedule", None),
        (2, 1, "f", t + dt.timedelta(minutes=5), "ERROR", "flow_progress", "bronze_x", "boom\n at x", None),
        (3, 1, "f", t + dt.timedelta(minutes=9), "INFO", "update_progress", None, "Update 1 is COMPLETED.", None),
        (4, 1, "f", t + dt.timedelta(minutes=6), "INFO", "update_progress", None, "Update 1 is FAILED.", None),
        (5, 2, "f", t, "INFO", "create_update", None, "Update 2 started by schedule", None),
    ]
    folder = str(tmp_path / "events")
    # out of time order across files, with re-deliveries
    spark.createDataFrame([events[2], events[0]], schema).write.parquet(f"{folder}/a.parquet")
    spark.createDataFrame([events[1], events[3], events[2]], schema).write.parquet(f"{folder}/b.parquet")
    spark.createDataFrame([events[4], events[1]], schema).write.parquet(f"{folder}/c.parquet")
    out, ck = str(tmp_path / "status"), str(tmp_path / "ck")
    update_run_status(spark, folder, out, ck, max_files_per_trigger=1)
    got = {r.run_id: (r.events, r.errors, r.final_state) for r in read_run_status(spark, out).collect()}
    assert got == {1: (4, 1, "COMPLETED"), 2: (1, 0, None)}
    batch = {r.run_id: (r.events, r.errors, r.final_state)
             for r in run_status(spark.read.schema(schema).parquet(f"{folder}/*.parquet")).collect()}
    assert batch == got


def test_run_status_state_holds_no_message_text(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.001/load_events.parquet")
    assert "message" not in _keyed_events(events).columns


def test_run_status_keeps_state_across_restarts(spark, tmp_path):
    t = dt.datetime(2023, 7, 1, 9, 0, tzinfo=dt.timezone.utc)
    schema = ("event_id long, run_id long, flow_id string, ts timestamp, level string, event_type string, "
              "table_name string, message string, rows_written long")
    # made-up log events arriving in two deliveries, the second repeating one event of the first
    first = [
        (10, 7, "f", t, "INFO", "create_update", None, "Update 7 started by schedule", None),
        (11, 7, "f", t + dt.timedelta(minutes=3), "ERROR", "flow_progress", "bronze_y", "bad\nstack", None),
    ]
    second = [
        (11, 7, "f", t + dt.timedelta(minutes=3), "ERROR", "flow_progress", "bronze_y", "bad\nstack", None),
        (12, 7, "f", t + dt.timedelta(minutes=4), "INFO", "update_progress", None, "Update 7 is FAILED.", None),
    ]
    folder, out, ck = str(tmp_path / "events"), str(tmp_path / "status"), str(tmp_path / "ck")
    spark.createDataFrame(first, schema).write.parquet(f"{folder}/part1.parquet")
    update_run_status(spark, folder, out, ck)
    assert [(r.events, r.errors, r.final_state) for r in read_run_status(spark, out).collect()] == [(2, 1, None)]
    spark.createDataFrame(second, schema).write.parquet(f"{folder}/part2.parquet")
    update_run_status(spark, folder, out, ck)
    got = [(r.run_id, r.events, r.errors, r.final_state) for r in read_run_status(spark, out).collect()]
    assert got == [(7, 3, 1, "FAILED")]


def test_run_status_counts_a_hot_event_once(spark, tmp_path):
    t = dt.datetime(2023, 8, 1, 6, 0, tzinfo=dt.timezone.utc)
    schema = ("event_id long, run_id long, flow_id string, ts timestamp, level string, event_type string, "
              "table_name string, message string, rows_written long")
    # made-up log: one event re-delivered hundreds of times across three files
    hot = (20, 9, "f", t, "ERROR", "flow_progress", "silver_unified_trips", "made-up failure", None)
    done = (21, 9, "f", t + dt.timedelta(minutes=1), "INFO", "update_progress", None, "Update 9 is FAILED.", None)
    folder, out, ck = str(tmp_path / "events"), str(tmp_path / "status"), str(tmp_path / "ck")
    for i in range(3):
        spark.createDataFrame([hot] * 300 + ([done] if i == 2 else []), schema).write.parquet(
            f"{folder}/f{i}.parquet"
        )
        update_run_status(spark, folder, out, ck)
    got = [(r.run_id, r.events, r.errors, r.final_state) for r in read_run_status(spark, out).collect()]
    assert got == [(9, 2, 1, "FAILED")]


def test_run_status_reads_a_file_or_a_folder_of_part_files(spark, tmp_path):
    t = dt.datetime(2023, 9, 1, 7, 0, tzinfo=dt.timezone.utc)
    schema = "event_id long, run_id long, ts timestamp, level string, event_type string, message string"
    # made-up log events of four runs
    rows = [(i, i % 4, t + dt.timedelta(minutes=i), "INFO", "update_progress", f"Update {i % 4} is RUNNING.") for i in range(12)]
    log = spark.createDataFrame(rows, schema)
    log.repartition(3).write.parquet(str(tmp_path / "parts" / "load_events.parquet"))
    log.limit(5).write.parquet(str(tmp_path / "parts" / "other_events.parquet"))  # not part of the log
    (tmp_path / "single").mkdir()
    pq.write_table(log.toArrow(), tmp_path / "single" / "load_events.parquet")
    for folder in ("parts", "single"):
        found = run_status_stream_job(spark, str(tmp_path / folder)).collect()
        assert sorted((r.run_id, r.events, r.final_state) for r in found) == [(i, 3, "RUNNING") for i in range(4)]
