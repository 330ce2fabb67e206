"""Forecasting how many trips begin in each zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import hour_of_day, iso_weekday
from tripmart.plans.unified import unified_trips
from tripmart.sources.landed import read_zones

PRIOR_TRIPS = 500
"""A weekday's pattern counts as fully as the week's average once so many trips speak for it."""


def forecast_zone_demand(zoned: DataFrame, zones: DataFrame, history: dt.datetime, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Expected and actual pickups per zone and hour from ``begin`` up to, not including, ``end``.

    A zone's forecast is its mean at that hour of the day since ``history``,
    times how much busier the whole city is at that hour on that weekday than
    on any day. The factor is drawn towards 1 where few trips speak for it.
    Nothing from ``begin`` on enters the forecast. One row per zone and hour,
    hours without trips included; all times are wall-clock values.
    """
    at = F.col("tpep_pickup_datetime")
    hourly = (
        zoned.where((at >= F.lit(history)) & (at < F.lit(end)))
        .groupBy(F.col("PULocationID").alias("LocationID"), F.to_date(at).alias("day"), hour_of_day(at).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # Days of the history per weekday, at most 366 rows a year.
    spark, days = zoned.sparkSession, (begin - history).total_seconds() / 86_400
    pickup_hour = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), "hour", F.lit(0), F.lit(0))
    past = hourly.where(pickup_hour < F.lit(begin)).withColumn("weekday", iso_weekday("day"))
    usual = past.groupBy("LocationID", "hour").agg((F.sum("trips") / days).alias("usual"))
    calendar = spark.range(max(1, int(days))).select(iso_weekday(F.date_add(F.lit(history.date()), F.col("id").cast("int"))).alias("weekday"))
    per_weekday = past.groupBy("weekday", "hour").agg(F.sum("trips").alias("trips")).join(calendar.groupBy("weekday").agg(F.count(F.lit(1)).alias("days")), "weekday")
    per_hour = past.groupBy("hour").agg((F.sum("trips") / days).alias("per_day"))
    expected = F.col("per_day") * F.col("days")
    factors = per_weekday.join(per_hour, "hour").select(
        "weekday", "hour", ((F.col("trips") + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)).alias("factor")
    )
    hours = F.sequence(F.lit(begin), F.lit(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    wanted = zones.select("LocationID", F.explode(hours).alias("pickup_hour")).withColumns(
        {"day": F.to_date("pickup_hour"), "hour": hour_of_day("pickup_hour"), "weekday": iso_weekday("pickup_hour")}
    )
    return (
        wanted.join(hourly, ["LocationID", "day", "hour"], "left")
        .join(usual, ["LocationID", "hour"], "left")
        .join(F.broadcast(factors), ["weekday", "hour"], "left")  # at most 7 x 24 rows
        .select(
            "LocationID", "pickup_hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            (F.coalesce("usual", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        )
    )


def forecast_zone_demand_job(
    spark: SparkSession,
    root: str,
    history: dt.datetime = dt.datetime(2023, 1, 1),
    begin: dt.datetime = dt.datetime(2023, 5, 1),
    end: dt.datetime = dt.datetime(2023, 6, 1),
) -> DataFrame:
    """Pickups of all feeds in the month from ``begin``, forecast from the months before it."""
    return forecast_zone_demand(unified_trips(spark, root, keep=["PULocationID"]), read_zones(spark, root), history, begin, end)
