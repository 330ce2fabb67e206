"""Ridership and timing reports over unified trips.

Hours, dates and weekdays come from the zone-less wall-clock pickup time, so
the session time zone never changes a result. A NULL pickup forms its own
group where a report keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import SOURCE_FILE
from tripmart.functions import file_month, hour_of_day, iso_weekday, minutes_between
from tripmart.operators.conform import union_all
from tripmart.operators.ranking import max_by_struct
from tripmart.sources.landed import read_feeds
from tripmart.plans.unified import UNIFIED_TRIPS_CTE, unified_trips

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def avg_passengers_by_hour(trips: DataFrame, month: str = "2023-05") -> DataFrame:
    """Mean passenger count per wall-clock pickup hour in one file month, all feeds, by hour.

    Zero counts enter the mean, NULL counts do not, so an hour holding only
    trips without a passenger count appears with a NULL mean.
    """
    return (
        trips.where(F.col("source_month") == month)
        .groupBy(hour_of_day(PICKUP).alias("pickup_hour"))
        .agg(F.avg("passenger_count").alias("avg_passenger_count"))
        .orderBy(F.col("pickup_hour").asc_nulls_first())
    )


def avg_passengers_by_hour_by_month(trips: DataFrame) -> DataFrame:
    """Trips and mean passenger count per file month and pickup hour, ordered."""
    return (
        trips.groupBy("source_month", hour_of_day(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("avg_passenger_count"))
        .orderBy(F.col("source_month").asc(), F.col("pickup_hour").asc_nulls_first())
    )


def busiest_hour_by_month(trips: DataFrame) -> DataFrame:
    """Per category and file month, the pickup hour with most trips (ties: smallest hour).

    Hourly counts are a small aggregate; the arg-max over them is a second
    aggregate on a struct (count, then negated hour), with no window or sort.
    """
    hourly = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("trip_category", "source_month", hour_of_day(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    best = hourly.groupBy("trip_category", "source_month").agg(
        max_by_struct(F.col("trips"), -F.col("pickup_hour")).alias("best")
    )
    return best.select(
        "trip_category",
        "source_month",
        (-F.col("best.col2")).cast("int").alias("pickup_hour"),
        F.col("best.trips").alias("trips"),
    )


def trips_by_pickup_date(trips: DataFrame) -> DataFrame:
    """Trips and revenue per category and calendar pickup date, whatever file the rows came in."""
    return trips.groupBy("trip_category", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_sum")
    )


def trips_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean passengers per category, ISO weekday (1 Monday) and pickup hour."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("trip_category", iso_weekday(PICKUP).alias("weekday"), hour_of_day(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("avg_passenger_count"))
    )


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Duration statistics in minutes per category and file month, with impossible durations counted."""
    minutes = minutes_between(PICKUP, DROPOFF)
    return (
        trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
        .select("trip_category", "source_month", minutes.alias("minutes"))
        .groupBy("trip_category", "source_month")
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            F.avg("minutes").alias("avg_minutes"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
            F.count_if(F.col("minutes") <= 0).alias("non_positive"),
            F.count_if(F.col("minutes") > 1440).alias("over_day"),
        )
    )


# Distance column of each feed's own layout, in miles.
DISTANCE_COLUMNS = {"yellow": "trip_distance", "green": "trip_distance", "hvfhv": "trip_miles"}


def trip_distance_stats(tables: dict[str, DataFrame], outlier_miles: float = 100.0) -> DataFrame:
    """Trip distance statistics in miles per feed and file month, with zero and outlier counts.

    ``measured`` counts rows with a distance; mean, minimum and maximum are
    over those; ``zero_distance`` counts distances of exactly 0 and
    ``over_outlier`` those above ``outlier_miles``. Repeats count.
    """
    parts = []
    for name, column in DISTANCE_COLUMNS.items():
        if name in tables:
            parts.append(
                tables[name].select(
                    F.lit(name).alias("trip_category"),
                    file_month(SOURCE_FILE).alias("source_month"),
                    F.col(column).cast("double").alias("miles"),
                )
            )
    return (
        union_all(parts)
        .groupBy("trip_category", "source_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("miles").alias("measured"),
            F.avg("miles").alias("avg_miles"),
            F.min("miles").alias("min_miles"),
            F.max("miles").alias("max_miles"),
            F.count_if(F.col("miles") == 0).alias("zero_distance"),
            F.count_if(F.col("miles") > outlier_miles).alias("over_outlier"),
        )
    )


def trip_distance_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_distance_stats(read_feeds(spark, root))


def avg_passengers_by_hour_job(spark: SparkSession, root: str, month: str = "2023-05") -> DataFrame:
    return avg_passengers_by_hour(unified_trips(spark, root, months=[month]), month)


def avg_passengers_by_hour_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_passengers_by_hour_by_month(unified_trips(spark, root))


def busiest_hour_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return busiest_hour_by_month(unified_trips(spark, root))


def trips_by_pickup_date_job(spark: SparkSession, root: str) -> DataFrame:
    return trips_by_pickup_date(unified_trips(spark, root))


def trips_by_weekday_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return trips_by_weekday_hour(unified_trips(spark, root))


def trip_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_stats(unified_trips(spark, root))


# Reference SQL: mean passengers per pickup hour in May 2023, NULL hour first.
AVG_PASSENGERS_BY_HOUR_SQL = UNIFIED_TRIPS_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       AVG(passenger_count) AS avg_passenger_count
FROM unified_trips WHERE source_month = '2023-05'
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

# Reference SQL: trips and mean passengers per file month and pickup hour.
AVG_PASSENGERS_BY_HOUR_BY_MONTH_SQL = UNIFIED_TRIPS_CTE + """
SELECT source_month, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, AVG(passenger_count) AS avg_passenger_count
FROM unified_trips GROUP BY 1, 2 ORDER BY 1 ASC, 2 ASC NULLS FIRST
"""

# Reference SQL: busiest pickup hour per category and file month.
BUSIEST_HOUR_BY_MONTH_SQL = UNIFIED_TRIPS_CTE + """
, hourly AS (
  SELECT trip_category, source_month, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         COUNT(*) AS trips
  FROM unified_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT trip_category, source_month, pickup_hour, trips FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_category, source_month
                               ORDER BY trips DESC, pickup_hour ASC) AS rn
  FROM hourly
) WHERE rn = 1
"""

# Reference SQL: trips and revenue per category and pickup date.
TRIPS_BY_PICKUP_DATE_SQL = UNIFIED_TRIPS_CTE + """
SELECT trip_category, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) AS trips, SUM(total_amount) AS amount_sum
FROM unified_trips GROUP BY 1, 2
"""

# Reference SQL: trips and mean passengers per category, ISO weekday and hour.
TRIPS_BY_WEEKDAY_HOUR_SQL = UNIFIED_TRIPS_CTE + """
SELECT trip_category, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, AVG(passenger_count) AS avg_passenger_count
FROM unified_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

# Reference SQL: trip duration statistics in minutes.
TRIP_DURATION_STATS_SQL = UNIFIED_TRIPS_CTE + """
, timed AS (
  SELECT trip_category, source_month,
         CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000.0 AS minutes
  FROM unified_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
SELECT trip_category, source_month, COUNT(*) AS timed_trips, AVG(minutes) AS avg_minutes,
       MIN(minutes) AS min_minutes, MAX(minutes) AS max_minutes,
       COUNT(*) FILTER (WHERE minutes <= 0) AS non_positive,
       COUNT(*) FILTER (WHERE minutes > 1440) AS over_day
FROM timed GROUP BY 1, 2
"""

# Reference SQL: trip distance statistics per feed and file month.
TRIP_DISTANCE_STATS_SQL = r"""
WITH d AS (
  SELECT 'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
         CAST(trip_distance AS DOUBLE) AS miles FROM yellow_trips
  UNION ALL
  SELECT 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1), CAST(trip_distance AS DOUBLE) FROM green_trips
  UNION ALL
  SELECT 'hvfhv', regexp_extract(source_file, '(\d{4}-\d{2})', 1), CAST(trip_miles AS DOUBLE) FROM hvfhv_trips
)
SELECT trip_category, source_month, COUNT(*) AS trips, COUNT(miles) AS measured, AVG(miles) AS avg_miles,
       MIN(miles) AS min_miles, MAX(miles) AS max_miles,
       COUNT(*) FILTER (WHERE miles = 0) AS zero_distance, COUNT(*) FILTER (WHERE miles > 100) AS over_outlier
FROM d GROUP BY 1, 2
"""
