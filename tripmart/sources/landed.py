"""Landed tables: a folder holding one Parquet table per name, ``<root>/<name>.parquet``.

This is how trip records arrive before any load: one table per feed with every
row tagged by its monthly ``source_file``, plus the zone lookup and the load
run log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, LANDED_TABLES, SOURCE_FILE, Feed, feed


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table by name, in the layout it has now."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(
    spark: SparkSession,
    root: str,
    feed_or_name: Feed | str,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """The landed rows of one feed, optionally only those of some file months.

    The month filter is stated on ``source_file`` with ``contains`` so that it
    reaches the Parquet reader as a pushed string predicate and row groups of
    other files are skipped; callers still check the exact month downstream.
    """
    f = feed(feed_or_name)
    df = read_table(spark, root, LANDED_TABLES[f.name])
    if months is not None:
        months = list(months)
        cond = F.lit(False)
        for m in months:
            cond = cond | F.col(SOURCE_FILE).contains(m)
        df = df.where(cond)
    return df


def read_feeds(
    spark: SparkSession,
    root: str,
    feeds: Iterable[Feed | str] = FEEDS,
    months: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Landed rows of several feeds, keyed by feed name."""
    months = None if months is None else list(months)
    return {feed(f).name: read_feed(spark, root, f, months) for f in feeds}


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs")


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_events")
