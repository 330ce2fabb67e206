"""Revenue reports over unified trips.

All sums are over non-NULL ``total_amount``; negatives, zero fares and repeated
rows count as they are, and the month is always the file's month. Every report
is a grouped aggregate with partial (map-side) aggregation, so the shuffle
carries one row per group per task whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.feeds import SOURCE_FILE
from tripmart.functions import file_month, previous_month
from tripmart.operators.conform import union_all
from tripmart.sources.landed import read_feeds
from tripmart.plans.unified import UNIFIED_TRIPS_CTE, unified_trips


def monthly_total(trips: DataFrame, category: str = "yellow") -> DataFrame:
    """Sum of ``total_amount`` per file month of one trip category (NULL when all amounts are NULL)."""
    return (
        trips.where(F.col("trip_category") == category)
        .groupBy("source_month")
        .agg(F.sum("total_amount").alias("monthly_total"))
    )


def avg_monthly_total(trips: DataFrame, category: str = "yellow") -> DataFrame:
    """Mean over file months of the monthly sums: one row, NULL when no month has a sum.

    Months weigh equally; this is a mean of monthly revenue, not a mean fare.
    """
    return monthly_total(trips, category).agg(F.avg("monthly_total").alias("avg_monthly_total"))


def avg_monthly_total_by_category(trips: DataFrame) -> DataFrame:
    """The mean-monthly-revenue question asked of every trip category at once."""
    monthly = trips.groupBy("trip_category", "source_month").agg(F.sum("total_amount").alias("monthly_total"))
    return monthly.groupBy("trip_category").agg(
        F.count("monthly_total").alias("months"), F.avg("monthly_total").alias("avg_monthly_total")
    )


def month_over_month_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue per category beside the previous calendar month's.

    The previous month's total comes from ``lag`` over the (small) monthly
    aggregate and is kept only when that row really is the calendar month
    before; a gap in the months gives NULL.
    """
    monthly = trips.groupBy("trip_category", "source_month").agg(F.sum("total_amount").alias("monthly_total"))
    w = Window.partitionBy("trip_category").orderBy("source_month")
    prior_month = F.lag("source_month").over(w)
    prior_total = F.lag("monthly_total").over(w)
    return monthly.select(
        "trip_category",
        "source_month",
        "monthly_total",
        F.when(prior_month == previous_month("source_month"), prior_total).alias("previous_total"),
    ).withColumn("change", F.col("monthly_total") - F.col("previous_total"))


def _amount_stats(trips: DataFrame, keys: list[str]) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("total_amount").alias("priced_trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.avg("total_amount").alias("amount_avg"),
        F.min("total_amount").alias("amount_min"),
        F.max("total_amount").alias("amount_max"),
    )


def amount_stats_by_category_month(trips: DataFrame) -> DataFrame:
    """Trips, priced trips and sum/mean/min/max of ``total_amount`` per category and file month."""
    return _amount_stats(trips, ["trip_category", "source_month"])


def amount_stats_by_vendor(trips: DataFrame) -> DataFrame:
    """The same statistics per category, file month and vendor (NULL vendor is its own group)."""
    return _amount_stats(trips, ["trip_category", "source_month", "VendorID"]).drop("priced_trips")


def tip_share_by_payment_type(tables: dict[str, DataFrame]) -> DataFrame:
    """Cab trips, fares and tips per feed, file month and payment type, with tips as a share of fares.

    Payment type is 0 unknown, 1 card, 2 cash, 3 no charge, 4 dispute; cash
    tips are not recorded, which this report makes visible.
    """
    parts = []
    for name in ("yellow", "green"):
        if name in tables:
            parts.append(
                tables[name].select(
                    F.lit(name).alias("trip_category"),
                    file_month(SOURCE_FILE).alias("source_month"),
                    F.col("payment_type").cast("bigint").alias("payment_type"),
                    "fare_amount",
                    "tip_amount",
                )
            )
    return (
        union_all(parts)
        .groupBy("trip_category", "source_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("tip_amount").alias("tip_sum"),
        )
        .withColumn("tip_share", F.try_divide(F.col("tip_sum"), F.col("fare_sum")))
    )


def tip_share_by_payment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return tip_share_by_payment_type(read_feeds(spark, root, feeds=("yellow", "green")))


def monthly_total_job(spark: SparkSession, root: str, category: str = "yellow") -> DataFrame:
    return monthly_total(unified_trips(spark, root), category)


def avg_monthly_total_job(spark: SparkSession, root: str, category: str = "yellow") -> DataFrame:
    return avg_monthly_total(unified_trips(spark, root), category)


def avg_monthly_total_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_monthly_total_by_category(unified_trips(spark, root))


def month_over_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month_revenue(unified_trips(spark, root))


def amount_stats_by_category_month_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats_by_category_month(unified_trips(spark, root))


def amount_stats_by_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats_by_vendor(unified_trips(spark, root))


# Reference SQL: monthly yellow revenue.
MONTHLY_TOTAL_SQL = UNIFIED_TRIPS_CTE + """
SELECT source_month, SUM(total_amount) AS monthly_total
FROM unified_trips WHERE trip_category = 'yellow' GROUP BY source_month
"""

# Reference SQL: mean of the monthly yellow revenue sums.
AVG_MONTHLY_TOTAL_SQL = UNIFIED_TRIPS_CTE + """
, monthly AS (
  SELECT source_month, SUM(total_amount) AS monthly_total
  FROM unified_trips WHERE trip_category = 'yellow' GROUP BY source_month
)
SELECT AVG(monthly_total) AS avg_monthly_total FROM monthly
"""

# Reference SQL: mean monthly revenue per trip category.
AVG_MONTHLY_TOTAL_BY_CATEGORY_SQL = UNIFIED_TRIPS_CTE + """
, monthly AS (
  SELECT trip_category, source_month, SUM(total_amount) AS monthly_total
  FROM unified_trips GROUP BY trip_category, source_month
)
SELECT trip_category, COUNT(monthly_total) AS months, AVG(monthly_total) AS avg_monthly_total
FROM monthly GROUP BY trip_category
"""

# Reference SQL: monthly revenue with the previous calendar month's revenue.
MONTH_OVER_MONTH_REVENUE_SQL = UNIFIED_TRIPS_CTE + """
, monthly AS (
  SELECT trip_category, source_month, SUM(total_amount) AS monthly_total
  FROM unified_trips GROUP BY trip_category, source_month
)
SELECT m.trip_category, m.source_month, m.monthly_total, p.monthly_total AS previous_total,
       m.monthly_total - p.monthly_total AS change
FROM monthly m LEFT JOIN monthly p
  ON p.trip_category = m.trip_category
 AND p.source_month = strftime(CAST(m.source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

# Reference SQL: amount statistics per trip category and file month.
AMOUNT_STATS_BY_CATEGORY_MONTH_SQL = UNIFIED_TRIPS_CTE + """
SELECT trip_category, source_month, COUNT(*) AS trips, COUNT(total_amount) AS priced_trips,
       SUM(total_amount) AS amount_sum, AVG(total_amount) AS amount_avg,
       MIN(total_amount) AS amount_min, MAX(total_amount) AS amount_max
FROM unified_trips GROUP BY trip_category, source_month
"""

# Reference SQL: amount statistics per trip category, file month and vendor.
AMOUNT_STATS_BY_VENDOR_SQL = UNIFIED_TRIPS_CTE + """
SELECT trip_category, source_month, VendorID, COUNT(*) AS trips,
       SUM(total_amount) AS amount_sum, AVG(total_amount) AS amount_avg,
       MIN(total_amount) AS amount_min, MAX(total_amount) AS amount_max
FROM unified_trips GROUP BY trip_category, source_month, VendorID
"""

# Reference SQL: fares and tips per cab feed, file month and payment type.
TIP_SHARE_BY_PAYMENT_TYPE_SQL = r"""
WITH cab AS (
  SELECT 'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, tip_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1), CAST(payment_type AS BIGINT),
         fare_amount, tip_amount FROM green_trips
)
SELECT trip_category, source_month, payment_type, COUNT(*) AS trips, SUM(fare_amount) AS fare_sum,
       SUM(tip_amount) AS tip_sum,
       CASE WHEN SUM(fare_amount) <> 0 THEN SUM(tip_amount) / SUM(fare_amount) END AS tip_share
FROM cab GROUP BY 1, 2, 3
"""
