"""Unified trips: every landed row of every feed in the seven-column layout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, GREEN, HVFHV, YELLOW, Feed, feed
from tripmart.operators.conform import conform_landed, union_all
from tripmart.sources.landed import read_feed, read_feeds


def unified_trips(
    spark: SparkSession,
    root: str,
    feeds: Iterable[Feed | str] = FEEDS,
    months: Iterable[str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unified trips straight from the landed tables under ``root``.

    Nothing is cleaned: repeats, negatives, NULLs and out-of-month pickups all
    pass through, and ``source_month`` is the file's month. ``months`` limits
    the read to some file months (pushed to the scan); ``keep`` carries extra
    landed columns shared by the feeds, such as the zone ids.
    """
    feeds = [feed(f) for f in feeds]
    months = None if months is None else list(months)
    tables = read_feeds(spark, root, feeds, months)
    out = union_all(conform_landed(tables[f.name], f, keep) for f in feeds)
    if months is not None:
        out = out.where(F.col("source_month").isin(months))
    return out


def conform_yellow_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows in the unified layout."""
    return conform_landed(read_feed(spark, root, YELLOW), YELLOW)


def conform_green_job(spark: SparkSession, root: str) -> DataFrame:
    """Green rows in the unified layout, lpep_ times renamed."""
    return conform_landed(read_feed(spark, root, GREEN), GREEN)


def conform_hvfhv_job(spark: SparkSession, root: str) -> DataFrame:
    """High-volume for-hire rows in the unified layout: base fare as amount, NULL vendor and passengers."""
    return conform_landed(read_feed(spark, root, HVFHV), HVFHV)


def distinct_trips(tables: dict[str, DataFrame], feeds: Iterable[Feed | str] = FEEDS) -> DataFrame:
    """Unified trips with exact repeats collapsed, judged on all landed columns.

    Rows that differ only in columns the unified layout drops stay separate.
    ``distinct`` aggregates map-side first, so a row copied many times is
    collapsed before it is shuffled.
    """
    return union_all(conform_landed(tables[feed(f).name].distinct(), f) for f in feeds)


def distinct_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_trips(read_feeds(spark, root))


def unified_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return unified_trips(spark, root)


# Reference SQL: unified trips over the landed tables (shared prefix of the queries below).
UNIFIED_TRIPS_CTE = r"""
WITH unified_trips AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         tpep_pickup_datetime, tpep_dropoff_datetime,
         'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month
  FROM yellow_trips
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), CAST(passenger_count AS DOUBLE), CAST(total_amount AS DOUBLE),
         lpep_pickup_datetime, lpep_dropoff_datetime,
         'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1)
  FROM green_trips
  UNION ALL
  SELECT CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(base_passenger_fare AS DOUBLE),
         pickup_datetime, dropoff_datetime,
         'hvfhv', regexp_extract(source_file, '(\d{4}-\d{2})', 1)
  FROM hvfhv_trips
)
"""

# Reference SQL: unified trips that keep the pickup and drop-off zone ids.
ZONED_TRIPS_CTE = r"""
WITH zoned_trips AS (
  SELECT CAST(total_amount AS DOUBLE) AS total_amount, 'yellow' AS trip_category,
         regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month, PULocationID, DOLocationID
  FROM yellow_trips
  UNION ALL
  SELECT CAST(total_amount AS DOUBLE), 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1),
         PULocationID, DOLocationID
  FROM green_trips
  UNION ALL
  SELECT CAST(base_passenger_fare AS DOUBLE), 'hvfhv', regexp_extract(source_file, '(\d{4}-\d{2})', 1),
         PULocationID, DOLocationID
  FROM hvfhv_trips
)
"""

UNIFIED_TRIPS_SQL = UNIFIED_TRIPS_CTE + "SELECT * FROM unified_trips"

CONFORM_YELLOW_SQL = UNIFIED_TRIPS_CTE + "SELECT * FROM unified_trips WHERE trip_category = 'yellow'"
CONFORM_GREEN_SQL = UNIFIED_TRIPS_CTE + "SELECT * FROM unified_trips WHERE trip_category = 'green'"
CONFORM_HVFHV_SQL = UNIFIED_TRIPS_CTE + "SELECT * FROM unified_trips WHERE trip_category = 'hvfhv'"

# Reference SQL: unified trips after collapsing exact repeats within each landed table.
DISTINCT_TRIPS_SQL = r"""
SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
       CAST(total_amount AS DOUBLE) AS total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month
FROM (SELECT DISTINCT * FROM yellow_trips)
UNION ALL
SELECT CAST(VendorID AS BIGINT), CAST(passenger_count AS DOUBLE), CAST(total_amount AS DOUBLE),
       lpep_pickup_datetime, lpep_dropoff_datetime, 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1)
FROM (SELECT DISTINCT * FROM green_trips)
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(base_passenger_fare AS DOUBLE),
       pickup_datetime, dropoff_datetime, 'hvfhv', regexp_extract(source_file, '(\d{4}-\d{2})', 1)
FROM (SELECT DISTINCT * FROM hvfhv_trips)
"""
