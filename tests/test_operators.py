"""Operators checked against brute force on small made-up rows, odd rows included."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators.ranking import top_n_per_group
from tripmart.operators.sequence import with_next


def test_with_next_equals_a_plain_lead(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2023, 6, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 10 < 8 else rnd.choice(["a", "b"])
        rows.append((key, t0 + dt.timedelta(hours=rnd.randint(0, 24 * 20)), i, rnd.choice(["OK", "FAILED"])))
    rows.append(("lonely", t0, 1000, "FAILED"))  # a key with a single row
    rows.append(("hot", t0, 1001, "OK"))  # same start as another row: the id breaks the tie
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, state string")
    got = with_next(df, ["k"], ["ts", "id"], ["id", "state"], F.date_trunc("day", "ts"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("state").over(w).alias("next_state"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_n_breaks_ties_and_keeps_small_groups(spark):
    df = spark.createDataFrame(
        [("g", 1, 5), ("g", 2, 5), ("g", 3, 9), ("g", 4, 1), ("h", 9, 2)], "grp string, id int, n int"
    )
    got = top_n_per_group(df, ["grp"], [F.col("n").desc(), F.col("id").asc()], 2)
    assert sorted((r.grp, r.rank, r.id) for r in got.collect()) == [("g", 1, 3), ("g", 2, 1), ("h", 1, 9)]


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    from tripmart.functions import minutes_between

    df = spark.sql("SELECT TIMESTAMP_NTZ'2023-03-12 02:30:00' AS a, TIMESTAMP_NTZ'2023-03-12 03:10:00.5' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            there, back = df.select(minutes_between("a", "b"), minutes_between("b", "a")).first()
            assert abs(there - 40 - 0.5 / 60) < 1e-9 and there == -back
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_table_landed_again_shows_its_new_column(spark, tmp_path):
    from tripmart.sources.landed import read_table

    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    assert read_table(spark, str(tmp_path), "t").columns == ["id"]
    spark.range(3).selectExpr("id", "id AS more").write.mode("overwrite").parquet(path)
    assert read_table(spark, str(tmp_path), "t").columns == ["id", "more"]


def test_event_filters_reach_the_files(spark, data_dir):
    import os

    from tripmart.plans import runlog

    root = os.path.join(data_dir, "sf0.001")
    for job in (runlog.table_refresh_history_job, runlog.error_rate_by_table_job, runlog.load_events_by_table_job):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(" in plan


def test_codes_are_trimmed_of_any_white_space_and_upper_cased(spark):
    from tripmart.functions import normalised_code

    df = spark.createDataFrame([(" b02510 ",), ("\tB02510\n",), ("hv0003",), (None,), ("  ",)], "c string")
    got = [r[0] for r in df.select(normalised_code("c")).collect()]
    assert got == ["B02510", "B02510", "HV0003", None, ""]


def test_records_of_one_key_and_the_newest(spark):
    import datetime as dt

    from tripmart.operators.records import latest_records, rows_with_key

    t = dt.datetime(2023, 6, 1)
    df = spark.createDataFrame(
        [(7, t, 1), (7, t, 2), (7, t - dt.timedelta(days=1), 3), (8, t, 4), (None, t, 5)], "k long, ts timestamp, id long"
    )
    assert sorted(r.id for r in rows_with_key(df, "k", 7).collect()) == [1, 2, 3]
    assert [r.id for r in latest_records(rows_with_key(df, "k", 7), "ts", "id", 2).collect()] == [2, 1]
    assert rows_with_key(df, "k", 9).count() == 0
