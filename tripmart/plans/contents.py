"""Checking that the unified table holds the very rows of the raw tables.

A bag of rows is summed up by its count and two sums of row hashes, which do
not depend on the order of rows and need no shuffle of them: each task sends a
few numbers. Bags that differ get equal sums with a chance of about one in
2^128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import LAYOUT_COLUMNS, MAPPED_COLUMNS, UNIFIED_SCHEMA, UNIFIED_TABLE
from tripmart.operators.conform import conform, union_all
from tripmart.plans.loads import loaded_raw_tables
from tripmart.sources import catalog
from tripmart.sources.known_feeds import known_feeds


def _canonical(name: str) -> Column:
    """Equal values hash alike: -0.0 as 0.0, and every NaN the same."""
    value = F.col(name)
    if isinstance(UNIFIED_SCHEMA[name].dataType, T.DoubleType):
        return F.when(value == 0, 0.0).when(F.isnan(value), float("nan")).otherwise(value)
    return value


def fingerprint() -> list[Column]:
    """Aggregates that sum up a bag of unified rows: ``rows``, ``one`` and ``two``."""
    # A hash passes over nulls, so where they are counts as well.
    values = [part for name in MAPPED_COLUMNS for part in (_canonical(name), F.col(name).isNull())]
    one, two = F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)
    return [F.count(F.lit(1)).alias("rows"), *(F.sum(h.cast("decimal(20, 0)")).alias(n) for h, n in ((one, "one"), (two, "two")))]


def reconcile_contents(spark: SparkSession, database: str | None, name: str = UNIFIED_TABLE) -> DataFrame:
    """Per feed and file month on either side: row counts of both tables, and whether they hold the same rows.

    Raw rows are compared as the unified layout maps them. Order is ignored,
    repeats count, and null equals null. A raw table of a feed that the
    database does not know cannot be mapped and is refused.
    """
    feeds = known_feeds(spark, database)
    raw = [
        conform(spark.table(catalog.qualified(database, table)), feeds[feed], month).groupBy(*LAYOUT_COLUMNS).agg(*fingerprint())
        for table, feed, month in loaded_raw_tables(spark, database)
    ]
    unified = spark.table(catalog.qualified(database, name)).groupBy(*LAYOUT_COLUMNS).agg(*fingerprint())
    parts = union_all([unified.withColumn("side", F.lit("silver")), *(part.withColumn("side", F.lit("bronze")) for part in raw)])
    side = lambda column, which: F.max(F.when(F.col("side") == which, F.col(column)))
    same = [side(column, "bronze").eqNullSafe(side(column, "silver")) for column in ("rows", "one", "two")]
    return parts.groupBy(*LAYOUT_COLUMNS).agg(
        *(F.coalesce(side("rows", which), F.lit(0)).alias(f"{which}_rows") for which in ("bronze", "silver")),
        (same[0] & same[1] & same[2]).alias("same_rows"),
    )
