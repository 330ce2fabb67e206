"""Reports on the high-volume for-hire feed's own columns.

Licensee and base codes arrive in mixed case with stray blanks; both are
normalised before grouping. One licensee and one dispatching base carry a
large share of all trips, which partial aggregation absorbs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.feeds import HVFHV, SOURCE_FILE
from tripmart.functions import file_month, minutes_between, normalised_code
from tripmart.operators.ranking import top_n_per_group
from tripmart.sources.landed import read_feed


def hvfhv_pay_by_licensee(hvfhv: DataFrame) -> DataFrame:
    """Trips, passenger fares, tips and driver pay per file month and licensee."""
    return hvfhv.groupBy(
        file_month(SOURCE_FILE).alias("source_month"), normalised_code("hvfhs_license_num").alias("licensee")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fare_sum"),
        F.sum("tips").alias("tips_sum"),
        F.sum("driver_pay").alias("driver_pay_sum"),
    )


def top_dispatch_bases(hvfhv: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dispatching bases with most trips per file month, with their share of the month."""
    counts = hvfhv.groupBy(
        file_month(SOURCE_FILE).alias("source_month"), normalised_code("dispatching_base_num").alias("base")
    ).agg(F.count(F.lit(1)).alias("trips"))
    with_total = counts.withColumn("_month_trips", F.sum("trips").over(Window.partitionBy("source_month")))
    top = top_n_per_group(with_total, ["source_month"], [F.col("trips").desc(), F.col("base").asc()], n)
    return top.select(
        "source_month", "rank", "base", "trips", (F.col("trips") / F.col("_month_trips")).alias("share")
    )


def hvfhv_wait_times(hvfhv: DataFrame) -> DataFrame:
    """Request-to-pickup waits in minutes per file month and licensee.

    ``timed_trips`` counts rows with both times; waits are wall-clock
    differences, negatives kept. ``on_scene_known`` counts rows that record
    when the car arrived, which the smaller licensees mostly leave empty.
    """
    wait = minutes_between("request_datetime", "pickup_datetime")
    return hvfhv.groupBy(
        file_month(SOURCE_FILE).alias("source_month"), normalised_code("hvfhs_license_num").alias("licensee")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(wait).alias("timed_trips"),
        F.avg(wait).alias("avg_wait_minutes"),
        F.max(wait).alias("max_wait_minutes"),
        F.count("on_scene_datetime").alias("on_scene_known"),
    )


def shared_ride_match_rates(hvfhv: DataFrame) -> DataFrame:
    """Shared rides asked for and matched per file month and licensee; a match nobody asked for does not count."""
    requested = F.col("shared_request_flag") == "Y"
    counts = hvfhv.groupBy(
        file_month(SOURCE_FILE).alias("source_month"), normalised_code("hvfhs_license_num").alias("licensee")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(requested).alias("requested"),
        F.count_if(requested & (F.col("shared_match_flag") == "Y")).alias("matched"),
    )
    return counts.withColumn("match_rate", F.try_divide("matched", "requested"))


def shared_ride_match_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_ride_match_rates(read_feed(spark, root, HVFHV))


def hvfhv_pay_by_licensee_job(spark: SparkSession, root: str) -> DataFrame:
    return hvfhv_pay_by_licensee(read_feed(spark, root, HVFHV))


def hvfhv_wait_times_job(spark: SparkSession, root: str) -> DataFrame:
    return hvfhv_wait_times(read_feed(spark, root, HVFHV))


def top_dispatch_bases_job(spark: SparkSession, root: str) -> DataFrame:
    return top_dispatch_bases(read_feed(spark, root, HVFHV))


# Reference SQL: shared rides per licensee and file month.
SHARED_RIDE_MATCH_RATES_SQL = r"""
SELECT regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
       upper(trim(hvfhs_license_num, E' \t\n\x0b\f\r')) AS licensee, COUNT(*) AS trips,
       COUNT(*) FILTER (shared_request_flag = 'Y') AS requested,
       COUNT(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched,
       CAST(matched AS DOUBLE) / NULLIF(requested, 0) AS match_rate
FROM hvfhv_trips GROUP BY 1, 2
"""

# Reference SQL: pay per licensee and file month.
HVFHV_PAY_BY_LICENSEE_SQL = r"""
SELECT regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
       upper(trim(hvfhs_license_num, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS licensee,
       COUNT(*) AS trips, SUM(base_passenger_fare) AS fare_sum, SUM(tips) AS tips_sum,
       SUM(driver_pay) AS driver_pay_sum
FROM hvfhv_trips GROUP BY 1, 2
"""

# Reference SQL: ten busiest dispatching bases per file month.
TOP_DISPATCH_BASES_SQL = r"""
WITH counts AS (
  SELECT regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
         upper(trim(dispatching_base_num, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS base, COUNT(*) AS trips
  FROM hvfhv_trips GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY source_month ORDER BY trips DESC, base ASC) AS INTEGER) AS rank,
         trips / SUM(trips) OVER (PARTITION BY source_month) AS share
  FROM counts
)
SELECT source_month, rank, base, trips, share FROM ranked WHERE rank <= 10
"""

# Reference SQL: request-to-pickup waits per licensee and file month.
HVFHV_WAIT_TIMES_SQL = r"""
WITH w AS (
  SELECT regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
         upper(trim(hvfhs_license_num, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS licensee,
         CAST(epoch_us(pickup_datetime) - epoch_us(request_datetime) AS DOUBLE) / 60000000.0 AS wait,
         on_scene_datetime
  FROM hvfhv_trips
)
SELECT source_month, licensee, COUNT(*) AS trips, COUNT(wait) AS timed_trips,
       AVG(wait) AS avg_wait_minutes, MAX(wait) AS max_wait_minutes, COUNT(on_scene_datetime) AS on_scene_known
FROM w GROUP BY 1, 2
"""
