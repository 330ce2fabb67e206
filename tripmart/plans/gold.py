"""A stored summary of amounts that follows the unified table's change sets.

The summary has one row per category, file month and vendor. A change set
(see ``tripmart.plans.changes``) moves counts and sums by what it inserts and
deletes. Only where a deleted amount was a group's least or greatest are that
group's rows read again. Sums are kept as decimals, so taking rows in and out
gives exactly what summing afresh would.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import LAYOUT_COLUMNS
from tripmart.plans.changes import CHANGE_TYPE, change_set_applied, log_change_set
from tripmart.sources import catalog

GROUP = (*LAYOUT_COLUMNS, "VendorID")
SUMMARY = "gold_vendor_amounts"

AMOUNT = "total_amount"


def _exact() -> Column:
    return F.col(AMOUNT).cast("decimal(38, 12)")


def summarise(trips: DataFrame) -> DataFrame:
    """Trips, priced trips, and exact sum, least and greatest amount per category, file month and vendor.

    A null vendor is a group of its own. Amounts must be finite.
    """
    return trips.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("trips"), F.count(AMOUNT).alias("priced"), F.sum(_exact()).cast("decimal(38, 12)").alias("amount_total"),
        F.min(AMOUNT).alias("amount_min"), F.max(AMOUNT).alias("amount_max"),
    )


def store_summary(trips: DataFrame, database: str | None, name: str = SUMMARY) -> DataFrame:
    """Compute the summary afresh and store it as table ``name``."""
    return trips.sparkSession.table(catalog.store_table(summarise(trips), database, name))


def read_summary(spark: SparkSession, database: str | None, name: str = SUMMARY) -> DataFrame:
    """The stored summary with sums and means as doubles, null where no trip has an amount."""
    total = F.col("amount_total").cast("double")
    return spark.table(catalog.qualified(database, name)).select(
        *GROUP, "trips", F.when(F.col("priced") > 0, total).alias("amount_sum"), F.try_divide(total, "priced").alias("amount_avg"),
        "amount_min", "amount_max",
    )


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    matches = [left[c].eqNullSafe(right[c]) for c in GROUP]
    return matches[0] & matches[1] & matches[2]


def adjusted(summary: DataFrame, changes: DataFrame, after: DataFrame) -> DataFrame:
    """``summary`` once ``changes`` are taken in; ``after`` is the table they lead to.

    Groups that are left without trips vanish, new ones appear, and groups
    without a change stay as they are.
    """
    inserted, deleted = F.col(CHANGE_TYPE) == "insert", F.col(CHANGE_TYPE) == "delete"
    sign = F.when(inserted, 1).otherwise(-1)
    moves = changes.groupBy(*GROUP).agg(
        F.sum(sign).alias("trips"), F.sum(F.when(F.col(AMOUNT).isNotNull(), sign)).alias("priced"),
        F.sum(F.when(inserted, _exact()).otherwise(-_exact())).alias("amount_total"),
        F.min(F.when(inserted, F.col(AMOUNT))).alias("amount_min"), F.max(F.when(inserted, F.col(AMOUNT))).alias("amount_max"),
        F.min(F.when(deleted, F.col(AMOUNT))).alias("gone_min"), F.max(F.when(deleted, F.col(AMOUNT))).alias("gone_max"),
    )
    # Both sides have a row per group, so one more aggregation joins them, null vendors included.
    old = summary.select(*GROUP, "trips", "priced", "amount_total", F.struct("amount_min", "amount_max").alias("was"))
    both = old.unionByName(moves, allowMissingColumns=True).groupBy(*GROUP).agg(
        F.sum("trips").alias("trips"), F.sum("priced").alias("priced"), F.sum("amount_total").cast("decimal(38, 12)").alias("amount_total"),
        F.max("was").alias("was"), *(F.max(c).alias(c) for c in ("amount_min", "amount_max", "gone_min", "gone_max")),
    ).where("trips > 0")
    lost = F.coalesce((F.col("gone_min") <= F.col("was.amount_min")) | (F.col("gone_max") >= F.col("was.amount_max")), F.lit(False))
    kept = both.where(~lost).select(
        *GROUP, "trips", "priced", "amount_total",
        F.least("was.amount_min", "amount_min").alias("amount_min"), F.greatest("was.amount_max", "amount_max").alias("amount_max"),
    )
    stale = both.where(lost).select(*GROUP, "trips", "priced", "amount_total")
    # The (category, month) pairs to read again: bounded by the partition count, and each prunes the scan.
    parts = [tuple(r) for r in stale.select(*LAYOUT_COLUMNS).distinct().collect()]
    in_parts = F.lit(False)
    for category, month in parts:
        in_parts = in_parts | ((F.col("trip_category") == category) & (F.col("source_month") == month))
    again = after.where(in_parts).groupBy(*GROUP).agg(F.min(AMOUNT).alias("amount_min"), F.max(AMOUNT).alias("amount_max"))
    found = stale.join(again, _same_group(stale, again), "left").select(
        *(stale[c] for c in stale.columns), again["amount_min"], again["amount_max"]
    )
    return kept.unionByName(found)


def take_in_changes(
    spark: SparkSession, database: str | None, changes: DataFrame, after: DataFrame, change_set: str, name: str = SUMMARY
) -> DataFrame:
    """Bring the stored summary up to date with a change set, once; returns it as :func:`read_summary` does.

    The new summary is stored under a name of the change set's own before the
    summary is pointed at it. A rerun after a stop finds it there instead of
    adjusting an adjusted summary, and a change set that is logged has no
    further effect.
    """
    staged = "staged_" + re.sub(r"\W", "_", f"{name}_{change_set}").lower()
    if not change_set_applied(spark, database, name, change_set):
        if not catalog.table_exists(spark, database, staged):
            catalog.store_table(adjusted(spark.table(catalog.qualified(database, name)), changes, after), database, staged)
        catalog.store_table(spark.table(catalog.qualified(database, staged)), database, name)
        log_change_set(spark, database, name, change_set)
    catalog.drop_table(spark, database, staged)
    return read_summary(spark, database, name)
