"""Data-quality and validation reports.

Whole-row comparisons (repeats, distinct rows) count copies with a single
grouping over all columns, which treats NULL as equal to NULL and collapses
copies map-side before the shuffle; every further count is derived from
that table of distinct rows and their multiplicities in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, GREEN, SOURCE_FILE, YELLOW
from tripmart.functions import file_month, year_month
from tripmart.operators.bags import count_copies
from tripmart.operators.conform import union_all
from tripmart.plans.unified import UNIFIED_TRIPS_CTE, ZONED_TRIPS_CTE, unified_trips
from tripmart.sources.landed import read_feeds

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _weighted_count(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("bigint")


def quality_profile(trips: DataFrame) -> DataFrame:
    """Rows, distinct rows and defect counts per trip category and file month."""
    copies = count_copies(trips)
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return copies.groupBy("trip_category", "source_month").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _weighted_count(F.col("total_amount").isNull()).alias("null_amounts"),
        _weighted_count(F.col("total_amount") < 0).alias("negative_amounts"),
        _weighted_count(F.col("passenger_count").isNull()).alias("null_passengers"),
        _weighted_count(F.col("passenger_count") == 0).alias("zero_passengers"),
        _weighted_count(pickup.isNull()).alias("null_pickups"),
        _weighted_count(pickup.isNotNull() & (year_month(pickup) != F.col("source_month"))).alias("out_of_month"),
        _weighted_count(pickup.isNotNull() & dropoff.isNotNull() & (dropoff <= pickup)).alias("bad_durations"),
    )


def out_of_month_pickups(trips: DataFrame) -> DataFrame:
    """Trips per file whose pickup falls in another month, by that pickup month."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .select("trip_category", "source_month", year_month(PICKUP).alias("pickup_month"))
        .where(F.col("pickup_month") != F.col("source_month"))
        .groupBy("trip_category", "source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def count_by_month_category(trips: DataFrame) -> DataFrame:
    """Validation count of unified trips per file month and category, sorted."""
    return (
        trips.groupBy("source_month", "trip_category")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("source_month", "trip_category")
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per landed feed file, judged on all of the feed's columns.

    Each feed's rows are counted by whole row (its own columns), then the
    per-row counts of all feeds meet in one final aggregation per file.
    """
    copies = union_all(
        count_copies(tables[f.name]).select(
            F.lit(f.name).alias("trip_category"), file_month(SOURCE_FILE).alias("source_month"), "copies"
        )
        for f in FEEDS
        if f.name in tables
    )
    return (
        copies.groupBy("trip_category", "source_month")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        )
        .select(
            "trip_category",
            "source_month",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            "repeated_groups",
        )
    )


def count_bronze_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every raw feed-month table, named as the raw table would be."""
    month = file_month(SOURCE_FILE)
    names = union_all(
        tables[f.name].select(
            F.concat(
                F.lit(f"bronze_{f.name}_"), F.substring(month, 1, 4), F.lit("_"), F.substring(month, 6, 2)
            ).alias("table_name")
        )
        for f in FEEDS
        if f.name in tables
    )
    return names.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


# Charge columns that should add up to total_amount, per cab feed.
CHARGE_COLUMNS = {
    "yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee"],
    "green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "ehail_fee"],
}


def amount_component_mismatch(tables: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """Cab trips whose total differs from the sum of its charges by more than ``tolerance``."""
    parts = []
    for f in (YELLOW, GREEN):
        if f.name not in tables:
            continue
        charges = [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS[f.name]]
        total = charges[0]
        for c in charges[1:]:
            total = total + c
        parts.append(
            tables[f.name]
            .where(F.col("total_amount").isNotNull())
            .select(
                F.lit(f.name).alias("trip_category"),
                file_month(SOURCE_FILE).alias("source_month"),
                (F.abs(F.col("total_amount") - total) > tolerance).alias("mismatch"),
            )
        )
    return union_all(parts).groupBy("trip_category", "source_month").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("mismatch").alias("mismatched")
    )


def approx_amount_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_amount`` per category and file month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(F.col("total_amount").isNotNull())
        .groupBy("trip_category", "source_month")
        .agg(F.count(F.lit(1)).alias("priced_trips"), q.alias("q"))
        .select(
            "trip_category",
            "source_month",
            "priced_trips",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_zone_pairs(zoned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an approximate count of distinct (pickup, drop-off) zone pairs.

    HyperLogLog++ sketches are merged map-side; ``rsd`` 0.01 keeps the
    relative standard error near 1 %.
    """
    pair = F.struct("PULocationID", "DOLocationID")
    return zoned.groupBy("trip_category", "source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("zone_pairs")
    )


def quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_profile(unified_trips(spark, root))


def out_of_month_pickups_job(spark: SparkSession, root: str) -> DataFrame:
    return out_of_month_pickups(unified_trips(spark, root))


def count_by_month_category_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_month_category(unified_trips(spark, root))


def duplicate_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report(read_feeds(spark, root))


def count_bronze_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return count_bronze_rows(read_feeds(spark, root))


def amount_component_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_component_mismatch(read_feeds(spark, root, feeds=(YELLOW, GREEN)))


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(unified_trips(spark, root))


def approx_distinct_zone_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_zone_pairs(unified_trips(spark, root, keep=("PULocationID", "DOLocationID")))


# Reference SQL: data-quality counts per category and file month.
QUALITY_PROFILE_SQL = UNIFIED_TRIPS_CTE + """
, copies AS (
  SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         trip_category, source_month, COUNT(*) AS copies
  FROM unified_trips GROUP BY ALL
)
SELECT trip_category, source_month,
  CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
  CAST(SUM(CASE WHEN total_amount IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_amounts,
  CAST(SUM(CASE WHEN total_amount < 0 THEN copies ELSE 0 END) AS BIGINT) AS negative_amounts,
  CAST(SUM(CASE WHEN passenger_count IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_passengers,
  CAST(SUM(CASE WHEN passenger_count = 0 THEN copies ELSE 0 END) AS BIGINT) AS zero_passengers,
  CAST(SUM(CASE WHEN tpep_pickup_datetime IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_pickups,
  CAST(SUM(CASE WHEN tpep_pickup_datetime IS NOT NULL
                 AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month THEN copies ELSE 0 END) AS BIGINT)
    AS out_of_month,
  CAST(SUM(CASE WHEN tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                 AND tpep_dropoff_datetime <= tpep_pickup_datetime THEN copies ELSE 0 END) AS BIGINT)
    AS bad_durations
FROM copies GROUP BY trip_category, source_month
"""

# Reference SQL: out-of-month pickups per file and pickup month.
OUT_OF_MONTH_PICKUPS_SQL = UNIFIED_TRIPS_CTE + """
SELECT trip_category, source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips
FROM unified_trips
WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2, 3
"""

# Reference SQL: unified trips per file month and category, sorted.
COUNT_BY_MONTH_CATEGORY_SQL = UNIFIED_TRIPS_CTE + """
SELECT source_month, trip_category, COUNT(*) AS trip_count
FROM unified_trips GROUP BY 1, 2 ORDER BY 1, 2
"""

# Reference SQL: exact repeats per landed feed file.
DUPLICATE_ROWS_REPORT_SQL = r"""
WITH y AS (SELECT *, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL),
g AS (SELECT *, COUNT(*) AS copies FROM green_trips GROUP BY ALL),
h AS (SELECT *, COUNT(*) AS copies FROM hvfhv_trips GROUP BY ALL),
copies AS (
  SELECT 'yellow' AS trip_category, source_file, copies FROM y
  UNION ALL SELECT 'green', source_file, copies FROM g
  UNION ALL SELECT 'hvfhv', source_file, copies FROM h
)
SELECT trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
       CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies,
       COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM copies GROUP BY 1, 2
"""

# Reference SQL: rows per raw feed-month table.
COUNT_BRONZE_ROWS_SQL = r"""
WITH files AS (
  SELECT 'yellow' AS feed, source_file FROM yellow_trips
  UNION ALL SELECT 'green', source_file FROM green_trips
  UNION ALL SELECT 'hvfhv', source_file FROM hvfhv_trips
)
SELECT 'bronze_' || feed || '_' || replace(regexp_extract(source_file, '(\d{4}-\d{2})', 1), '-', '_') AS table_name,
       COUNT(*) AS row_count
FROM files GROUP BY 1
"""

# Reference SQL: cab trips whose total differs from the sum of its charges.
AMOUNT_COMPONENT_MISMATCH_SQL = r"""
WITH parts AS (
  SELECT 'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month, total_amount,
         COALESCE(fare_amount, 0) + COALESCE(extra, 0) + COALESCE(mta_tax, 0) + COALESCE(tip_amount, 0)
         + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0) + COALESCE(congestion_surcharge, 0)
         + COALESCE(airport_fee, 0) AS parts
  FROM yellow_trips WHERE total_amount IS NOT NULL
  UNION ALL
  SELECT 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1), total_amount,
         COALESCE(fare_amount, 0) + COALESCE(extra, 0) + COALESCE(mta_tax, 0) + COALESCE(tip_amount, 0)
         + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0) + COALESCE(congestion_surcharge, 0)
         + COALESCE(ehail_fee, 0)
  FROM green_trips WHERE total_amount IS NOT NULL
)
SELECT trip_category, source_month, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE abs(total_amount - parts) > 0.01) AS mismatched
FROM parts GROUP BY 1, 2
"""

# Reference SQL (exact counterpart of the approximate report): distinct zone pairs.
EXACT_DISTINCT_ZONE_PAIRS_SQL = ZONED_TRIPS_CTE + """
SELECT trip_category, source_month, COUNT(*) AS trips,
       COUNT(DISTINCT (PULocationID, DOLocationID)) AS zone_pairs
FROM zoned_trips GROUP BY 1, 2
"""
