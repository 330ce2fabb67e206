"""Row-level changes between two states of the unified table, and applying them downstream.

The unified table has no key, so a change is a whole row and multiplicity
matters: a row held k times before and m times after is |k-m| deletes or
inserts. Because an overwrite removes the old files, the "before" state is
kept as a written snapshot until the change set itself has been written.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import LAYOUT_COLUMNS, UNIFIED_SCHEMA
from tripmart.operators.bags import apply_bag_changes, bag_changes
from tripmart.sources import catalog

CHANGE_TYPE = "_change_type"


def snapshot(df: DataFrame, database: str | None, name: str) -> DataFrame:
    """Write ``df`` as a table and return the stored copy; cuts lineage and survives executor loss."""
    return df.sparkSession.table(catalog.store_table(df, database, name))


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted and deleted unified rows between two states, tagged in ``_change_type``."""
    cols = list(UNIFIED_SCHEMA.names)
    return bag_changes(before.select(*cols), after.select(*cols), CHANGE_TYPE)


def write_change_feed(
    spark: SparkSession, database: str | None, before: DataFrame, after: DataFrame, name: str
) -> DataFrame:
    """Snapshot ``before``, compute the change set against ``after`` and store it as table ``name``."""
    kept = snapshot(before.select(*UNIFIED_SCHEMA.names), database, f"{name}_before")
    return snapshot(change_feed(kept, after), database, name)


STAGED_SCHEMA = "trip_category string, source_month string, folder string"

APPLIED_LOG = "applied_change_sets"
APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType(), False),
        T.StructField("change_set", T.StringType(), False),
        T.StructField("applied_at", T.TimestampType(), False),
    ]
)


def change_set_applied(spark: SparkSession, database: str | None, target: str, change_set: str) -> bool:
    """Whether the log says that table ``target`` has taken in the change set."""
    if not catalog.table_exists(spark, database, APPLIED_LOG):
        return False
    log = spark.table(catalog.qualified(database, APPLIED_LOG))
    return bool(log.where((F.col("target_table") == target) & (F.col("change_set") == change_set)).limit(1).count())


def log_change_set(spark: SparkSession, database: str | None, target: str, change_set: str) -> None:
    """Note that table ``target`` has taken in the change set."""
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(target, change_set, now)], APPLIED_SCHEMA).write.mode("append").format(
        "parquet"
    ).saveAsTable(catalog.qualified(database, APPLIED_LOG))


def apply_change_feed(
    spark: SparkSession,
    database: str | None,
    target: str,
    changes: DataFrame,
    change_set: str,
) -> DataFrame:
    """Merge a change set into a partitioned downstream copy of the unified table, in place.

    Only partitions the change set touches are rewritten. The merged
    partitions are written beside the current ones, and where they are is
    stored in a small table named after the change set. Then each partition is
    pointed at its new rows and the change set is logged. A second application
    of a logged change set changes nothing; a rerun after a stop goes on from
    the stored list, so no change is applied twice.
    """
    target_table = catalog.qualified(database, target)
    stage_name = "staged_" + re.sub(r"\W", "_", f"{target}_{change_set}").lower()
    if change_set_applied(spark, database, target, change_set):
        # A stop between logging and clean-up may have left this change set's list behind.
        catalog.drop_table(spark, database, stage_name)
        return spark.table(target_table)
    if not catalog.table_exists(spark, database, stage_name):
        # The partitions a change set touches: bounded by the partition count.
        parts = sorted(tuple(r) for r in changes.select(*LAYOUT_COLUMNS).distinct().collect())
        in_parts = F.lit(False)
        for cat, month in parts:
            in_parts = in_parts | ((F.col("trip_category") == cat) & (F.col("source_month") == month))
        base = spark.table(target_table).where(in_parts).select(*UNIFIED_SCHEMA.names)
        merged = apply_bag_changes(base, changes.select(*UNIFIED_SCHEMA.names, CHANGE_TYPE), CHANGE_TYPE)
        folders = {(cat, month): folder for cat, month, folder in catalog.write_partitions(merged, target_table)}
        staged = [(*part, folders.get(part)) for part in parts]
        snapshot(spark.createDataFrame(staged, STAGED_SCHEMA), database, stage_name)
    for cat, month, folder in spark.table(catalog.qualified(database, stage_name)).collect():
        if folder:
            catalog.point_partition(spark, target_table, cat, month, folder)
        else:  # all its rows were deleted
            catalog.drop_partition(spark, target_table, cat, month)
    log_change_set(spark, database, target, change_set)
    catalog.drop_table(spark, database, stage_name)
    return spark.table(target_table)
