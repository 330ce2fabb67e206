"""Bag arithmetic, change feeds and applying them downstream."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.feeds import UNIFIED_SCHEMA
from tripmart.operators.bags import apply_bag_changes, compare_bags, count_copies, replicate
from tripmart.plans import changes
from tripmart.sources import catalog
from tripmart.sources.workspace import scratch_database

T0 = dt.datetime(2023, 4, 1, 8, 0)


def _trip(vendor, amount, month="2023-04", cat="yellow", riders=1.0):
    return (vendor, riders, amount, T0, T0 + dt.timedelta(minutes=9), cat, month)


def _df(spark, rows):
    return spark.createDataFrame(rows, UNIFIED_SCHEMA)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replicate_splits_large_counts_exactly(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 3)], "k string, n long")
    out = replicate(df, "n", chunk_rows=2)
    got = {r[0]: r[1] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 7, "b": 1, "d": 3}


def test_change_feed_respects_repeats_and_nulls(spark):
    before = _df(spark, [_trip(1, 10.0)] * 3 + [_trip(None, None)] * 2 + [_trip(2, -4.0)])
    after = _df(spark, [_trip(1, 10.0)] * 1 + [_trip(None, None)] * 2 + [_trip(2, 4.0)] * 2)
    feed = changes.change_feed(before, after)
    got = sorted((r.VendorID, r.total_amount, r._change_type) for r in feed.collect())
    assert got == [(1, 10.0, "delete"), (1, 10.0, "delete"), (2, -4.0, "delete"), (2, 4.0, "insert"),
                   (2, 4.0, "insert")]
    rebuilt = apply_bag_changes(before, feed)
    assert compare_bags(rebuilt, after).first().equal


def test_delete_of_absent_row_is_refused(spark):
    base = _df(spark, [_trip(1, 10.0)])
    bad = _df(spark, [_trip(9, 1.0)]).withColumn("_change_type", F.lit("delete"))
    try:
        apply_bag_changes(base, bad).collect()
    except Exception as e:
        assert "does not hold" in str(e)
    else:
        raise AssertionError("a delete of an absent row was accepted")


def test_compare_bags_counts_multiplicity(spark):
    a = _df(spark, [_trip(1, 1.0)] * 2)
    b = _df(spark, [_trip(1, 1.0)])
    row = compare_bags(a, b).first()
    assert (row.equal, row.left_rows, row.right_rows) == (False, 2, 1)
    assert count_copies(a).first().copies == 2


def test_apply_change_feed_in_place_once(spark):
    db = scratch_database(spark, "t_apply")
    before_rows = [_trip(1, 10.0)] * 2 + [_trip(2, -3.0)] + [_trip(3, 5.0, month="2023-03")]
    after_rows = [_trip(1, 10.0)] * 2 + [_trip(4, 1.0, month="2023-05")] + [_trip(3, 5.0, month="2023-03")]
    table = catalog.ensure_unified_table(spark, db, "copy")
    catalog.overwrite_unified(_df(spark, before_rows), table)
    march_files = {r[0] for r in spark.table(table).where("source_month='2023-03'").select(F.input_file_name()).collect()}
    feed = changes.write_change_feed(spark, db, spark.table(table), _df(spark, after_rows), "feed")
    changes.apply_change_feed(spark, db, "copy", feed, "s1")
    out = changes.apply_change_feed(spark, db, "copy", feed, "s1")
    assert _bag(out.select(*UNIFIED_SCHEMA.names)) == _bag(_df(spark, after_rows))
    assert spark.table(f"{db}.applied_change_sets").count() == 1
    now_march = {r[0] for r in spark.table(table).where("source_month='2023-03'").select(F.input_file_name()).collect()}
    assert now_march == march_files  # untouched partition was not rewritten


def test_change_feed_law_on_tables(spark, data_dir):
    from tripmart.plans.unified import unified_trips

    root = f"{data_dir}/sf0.001"
    before = unified_trips(spark, root, months=["2023-01", "2023-02"])
    after = unified_trips(spark, root).where(F.col("total_amount").isNull() | (F.col("total_amount") >= 0))
    feed = changes.change_feed(before, after)
    assert compare_bags(apply_bag_changes(before, feed), after).first().equal
