"""Storing unified trips laid out by category and file month, and reading slices back.

The unified table is partitioned by (``trip_category``, ``source_month``):
both have few values, so the folders stay few and large, and a filter on
either key becomes a partition filter that skips all other folders (visible
as ``PartitionFilters`` in the scan of ``explain``). Writes carry the
``REBALANCE`` hint so adaptive execution splits a large month into several
evenly sized files instead of one task per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import UNIFIED_TABLE
from tripmart.plans.loads import read_category_month
from tripmart.plans.unified import UNIFIED_TRIPS_CTE, unified_trips
from tripmart.sources import catalog
from tripmart.sources.export import export_whole, read_export
from tripmart.sources.workspace import new_work_dir, scratch_database


def cluster_layout(trips: DataFrame, database: str | None, name: str = UNIFIED_TABLE) -> DataFrame:
    """Store unified trips in the partitioned unified table (replacing it) and return the stored table."""
    spark = trips.sparkSession
    table = catalog.ensure_unified_table(spark, database, name)
    catalog.overwrite_unified(trips, table)
    catalog.set_table_metadata(spark, table, catalog.UNIFIED_COMMENT)
    return spark.table(table)


def cluster_layout_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Lay out the landed trips under ``root`` in a partitioned unified table."""
    database = database or scratch_database(spark, "layout")
    return cluster_layout(unified_trips(spark, root), database)


def read_category_month_job(
    spark: SparkSession, root: str, category: str = "yellow", month: str = "2023-05", database: str | None = None
) -> DataFrame:
    """Store the landed trips laid out, then read one category and month, pruning the other partitions."""
    database = database or scratch_database(spark, "slice")
    cluster_layout(unified_trips(spark, root), database)
    return read_category_month(spark, database, category, month)


def export_by_year_month_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the landed trips as category/month Parquet folders and read the export back."""
    out = out or new_work_dir(spark, "export")
    export_whole(unified_trips(spark, root), out)
    return read_export(spark, out)


# Reference SQL: the stored yellow trips of May 2023.
READ_CATEGORY_MONTH_SQL = UNIFIED_TRIPS_CTE + """
SELECT * FROM unified_trips WHERE trip_category = 'yellow' AND source_month = '2023-05'
"""
