"""How long trips take, and how many are on the road at once.

Both reports turn trips into counts first (per travel time, or per moment), so
a busy pair of zones or a busy day is combined map-side before any sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import hour_of_day, minutes_between
from tripmart.plans.unified import unified_trips
from tripmart.plans.zones import ZONE_IDS

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def zone_travel_times(zoned: DataFrame) -> DataFrame:
    """The exact median travel time in minutes between every two zones, per wall-clock pickup hour.

    Trips whose drop-off is not later than their pickup, or whose times are
    not both known, are left out. Equal travel times are counted together;
    the median is where the running count passes the middle, so no group is
    held in memory.
    """
    keys = [*ZONE_IDS, "pickup_hour"]
    counts = (
        zoned.where(F.col(DROPOFF) > F.col(PICKUP))
        .groupBy(*ZONE_IDS, hour_of_day(PICKUP).alias("pickup_hour"), minutes_between(PICKUP, DROPOFF).alias("minutes"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({"trips": F.sum("rows").over(group), "upto": F.sum("rows").over(group.orderBy("minutes"))})
    # The middle rank, or the two middle ranks of an even number of trips.
    lower, upper = F.floor((F.col("trips") + 1) / 2), F.floor(F.col("trips") / 2) + 1
    return (
        ranked.where((F.col("upto") >= lower) & (F.col("upto") - F.col("rows") < upper))
        .groupBy(*keys)
        .agg(F.first("trips").alias("trips"), F.avg("minutes").alias("median_minutes"))
    )


def trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment per category and calendar day, and the first such moment.

    A trip is under way from its pickup up to, not including, its drop-off;
    trips without that order of times are left out. Each moment's pickups less
    its drop-offs are summed first. How many trips each day begins with comes
    from a table of one row per category and day, so days are swept side by
    side, and days on which nobody gets in or out are filled in from it.
    """
    moments = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("step")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("step"))
    )
    steps = (
        trips.where(F.col(DROPOFF) > F.col(PICKUP))
        .select("trip_category", F.inline(moments))
        .groupBy("trip_category", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", F.to_date("at"))
    )
    days = Window.partitionBy("trip_category").orderBy("day")
    after = F.sum("step").over(days)
    daily = (
        steps.groupBy("trip_category", "day")
        .agg(F.sum("step").alias("step"))
        .select("trip_category", "day", (after - F.col("step")).alias("before"), after.alias("after"), F.lead("day").over(days).alias("next"))
    )
    # Each day with events, then the quiet days after it that trips last through.
    quiet = F.when((F.col("after") > 0) & (F.date_diff("next", "day") > 1), F.sequence(F.date_add("day", 1), F.date_sub("next", 1)))
    begins = daily.select("trip_category", "day", F.col("before").alias("step")).unionByName(
        daily.select("trip_category", F.explode(quiet).alias("day"), F.col("after").alias("step"))
    )
    sweep = steps.unionByName(begins.withColumn("at", F.col("day").cast("timestamp_ntz")))
    day = Window.partitionBy("trip_category", "day")
    # Steps of one moment count together: the default frame takes in all rows of equal time.
    under_way = sweep.withColumn("trips", F.sum("step").over(day.orderBy("at"))).withColumn("peak_trips", F.max("trips").over(day))
    return (
        under_way.where((F.col("trips") == F.col("peak_trips")) & (F.col("peak_trips") > 0))
        .groupBy("trip_category", "day")
        .agg(F.first("peak_trips").alias("peak_trips"), F.min("at").alias("peak_at"))
    )


def zone_travel_times_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_travel_times(unified_trips(spark, root, keep=ZONE_IDS))


def trips_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    return trips_under_way(unified_trips(spark, root))


_TIMED_TRIPS_CTE = """
WITH timed_trips AS (
  SELECT * FROM (
    SELECT 'yellow' AS trip_category, PULocationID, DOLocationID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
    UNION ALL SELECT 'green', PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT 'hvfhv', PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM hvfhv_trips
  ) WHERE dropoff > pickup
)
"""

# Reference SQL: median minutes per pair of zones and pickup hour.
ZONE_TRAVEL_TIMES_SQL = _TIMED_TRIPS_CTE + """
SELECT PULocationID, DOLocationID, CAST(hour(pickup) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
       median((epoch_us(dropoff) - epoch_us(pickup)) / 60e6) AS median_minutes
FROM timed_trips GROUP BY ALL
"""

# Reference SQL: every day that a trip touches, and at each pickup or midnight the trips under way.
TRIPS_UNDER_WAY_SQL = _TIMED_TRIPS_CTE + """
, steps AS (
  SELECT trip_category, pickup AS moment, 1 AS step FROM timed_trips UNION ALL SELECT trip_category, dropoff, -1 FROM timed_trips
), touched AS (
  SELECT DISTINCT trip_category, CAST(unnest(generate_series(date_trunc('day', pickup), dropoff - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM timed_trips
), running AS (
  SELECT trip_category, moment, SUM(SUM(step)) OVER (PARTITION BY trip_category ORDER BY moment) AS trips
  FROM (SELECT * FROM steps UNION ALL SELECT trip_category, midnight, 0 FROM touched) GROUP BY trip_category, moment
), peaks AS (
  SELECT *, CAST(moment AS DATE) AS day, MAX(trips) OVER (PARTITION BY trip_category, CAST(moment AS DATE)) AS peak_trips FROM running
)
SELECT trip_category, day, CAST(peak_trips AS BIGINT) AS peak_trips, MIN(moment) AS peak_at
FROM peaks WHERE trips = peak_trips AND peak_trips > 0 GROUP BY trip_category, day, peak_trips
"""
