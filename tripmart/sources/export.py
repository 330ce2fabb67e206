"""Exporting unified trips as partitioned Parquet folders for outside query engines.

The export is ``<out>/trip_category=<c>/source_month=<m>/part-*.parquet`` with
zone-less timestamps stored as such, readable by any engine that understands
Hive-style partition folders. A whole export goes to a new folder, so it holds
nothing else. Rewriting months of it uses dynamic partition overwrite, which
replaces only the folders present in the new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripmart.feeds import LAYOUT_COLUMNS, UNIFIED_SCHEMA


def _by_partition(trips: DataFrame) -> DataFrameWriter:
    return trips.select(*UNIFIED_SCHEMA.names).hint("rebalance", *LAYOUT_COLUMNS).write.partitionBy(*LAYOUT_COLUMNS)


def export_whole(trips: DataFrame, out: str) -> None:
    """Write all of ``trips`` to the new folder ``out``; fails if there is something already."""
    _by_partition(trips).mode("error").parquet(out)


def export_partitioned(trips: DataFrame, out: str) -> None:
    """Write (or rewrite) the partitions present in ``trips`` under ``out``; others stay as they are."""
    _by_partition(trips).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)


def read_export(spark: SparkSession, out: str) -> DataFrame:
    """The export read back as a whole, in the unified column order."""
    return spark.read.schema(UNIFIED_SCHEMA).parquet(out).select(*UNIFIED_SCHEMA.names)
