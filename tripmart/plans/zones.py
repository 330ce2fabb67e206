"""Reports that place trips in zones and boroughs through the zone lookup.

Each report first aggregates trips by zone id, which shrinks any volume of
trips to at most one row per zone (or zone pair) per group, and only then
joins the lookup; a hot pickup zone is therefore combined map-side and never
meets the join as a skewed key. Spark chooses how the lookup is joined, from
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import feed
from tripmart.operators.conform import conform_landed, union_all
from tripmart.operators.ranking import top_n_per_group
from tripmart.plans.unified import ZONED_TRIPS_CTE, unified_trips
from tripmart.plans.ridership import DISTANCE_COLUMNS
from tripmart.sources.landed import read_feeds, read_zones

ZONE_IDS = ("PULocationID", "DOLocationID")


def _zone_attr(zones: DataFrame, key: str, **attrs: str) -> DataFrame:
    return zones.select(F.col("LocationID").alias(key), *[F.col(src).alias(dst) for dst, src in attrs.items()])


def amount_stats_by_pickup_borough(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per category, file month and pickup borough (NULL borough is its own group)."""
    per_zone = zoned.groupBy("trip_category", "source_month", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("priced"),
    )
    boroughs = _zone_attr(zones, "PULocationID", pickup_borough="Borough")
    return (
        per_zone.join(boroughs, "PULocationID", "left")
        .groupBy("trip_category", "source_month", "pickup_borough")
        .agg(F.sum("trips").alias("trips"), F.sum("amount_sum").alias("amount_sum"), F.sum("priced").alias("priced"))
        .select(
            "trip_category",
            "source_month",
            "pickup_borough",
            F.col("trips").cast("bigint").alias("trips"),
            "amount_sum",
            F.try_divide(F.col("amount_sum"), F.col("priced")).alias("amount_avg"),
        )
    )


def revenue_by_dropoff_borough(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per category, file month and drop-off borough (NULL borough is its own group)."""
    per_zone = zoned.groupBy("trip_category", "source_month", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("priced"),
    )
    boroughs = _zone_attr(zones, "DOLocationID", dropoff_borough="Borough")
    return (
        per_zone.join(boroughs, "DOLocationID", "left")
        .groupBy("trip_category", "source_month", "dropoff_borough")
        .agg(F.sum("trips").alias("trips"), F.sum("amount_sum").alias("amount_sum"), F.sum("priced").alias("priced"))
        .select(
            "trip_category",
            "source_month",
            "dropoff_borough",
            F.col("trips").cast("bigint").alias("trips"),
            "amount_sum",
            F.try_divide(F.col("amount_sum"), F.col("priced")).alias("amount_avg"),
        )
    )


def airport_fee_trips(tables: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Trips with an airport fee per category, file month and pickup borough (NULL borough is its own group).

    ``tables`` holds landed feeds that carry the fee. A negative fee is a
    refund, which lowers ``fee_sum``.
    """
    fees = union_all(conform_landed(df.where("airport_fee != 0"), name, ["PULocationID", "airport_fee"]) for name, df in tables.items())
    per_zone = fees.groupBy("trip_category", "source_month", "PULocationID").agg(
        F.count_if(F.col("airport_fee") > 0).alias("charged"),
        F.count_if(F.col("airport_fee") < 0).alias("refunded"),
        F.sum("airport_fee").alias("fees"),
    )
    return (
        per_zone.join(_zone_attr(zones, "PULocationID", pickup_borough="Borough"), "PULocationID", "left")
        .groupBy("trip_category", "source_month", "pickup_borough")
        .agg(F.sum("charged").alias("charged_trips"), F.sum("refunded").alias("refunded_trips"), F.sum("fees").alias("fee_sum"))
    )


def fare_per_mile_by_borough(tables: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Revenue per mile by pickup borough, per category and file month.

    Only trips with a positive distance and a non-NULL amount count; the
    amount is the unified one (base fare for high-volume for-hire trips) and
    the distance is the feed's own (trip_distance, or trip_miles).
    """
    parts = []
    for name, column in DISTANCE_COLUMNS.items():
        if name in tables:
            f = feed(name)
            parts.append(
                conform_landed(tables[name], f, keep=("PULocationID", column)).select(
                    "trip_category",
                    "source_month",
                    "PULocationID",
                    "total_amount",
                    F.col(column).cast("double").alias("miles"),
                )
            )
    measured = union_all(parts).where((F.col("miles") > 0) & F.col("total_amount").isNotNull())
    per_zone = measured.groupBy("trip_category", "source_month", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_sum"), F.sum("miles").alias("miles")
    )
    boroughs = _zone_attr(zones, "PULocationID", pickup_borough="Borough")
    return (
        per_zone.join(boroughs, "PULocationID", "left")
        .groupBy("trip_category", "source_month", "pickup_borough")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("amount_sum").alias("amount_sum"),
             F.sum("miles").alias("miles"))
        .withColumn("fare_per_mile", F.col("amount_sum") / F.col("miles"))
    )


def amount_stats_by_pickup_zone(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per category and pickup zone id over all months, with the zone's names."""
    per_zone = zoned.groupBy("trip_category", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.avg("total_amount").alias("amount_avg"),
    )
    names = _zone_attr(zones, "PULocationID", zone="Zone", borough="Borough")
    return per_zone.join(names, "PULocationID", "left").select(
        "trip_category", "PULocationID", "zone", "borough", "trips", "amount_sum", "amount_avg"
    )


def top_pickup_zones(zoned: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with most trips per category and file month (ties: smaller id)."""
    counts = zoned.groupBy("trip_category", "source_month", "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    top = top_n_per_group(
        counts, ["trip_category", "source_month"], [F.col("trips").desc(), F.col("PULocationID").asc()], n
    )
    names = _zone_attr(zones, "PULocationID", zone="Zone")
    return top.join(names, "PULocationID", "left").select(
        "trip_category", "source_month", "rank", "PULocationID", "zone", "trips"
    )


def top_zone_pairs(zoned: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest (pickup, drop-off) zone pairs per category and file month, with revenue.

    Ties go to the smaller pickup id, then the smaller drop-off id. Pair
    counts are bounded by the number of zone pairs, and only the top rows
    meet the lookup.
    """
    pairs = zoned.groupBy("trip_category", "source_month", *ZONE_IDS).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_sum")
    )
    top = top_n_per_group(
        pairs,
        ["trip_category", "source_month"],
        [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()],
        n,
    )
    names = zones.select("LocationID", "Zone")
    pu = names.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone"))
    do = names.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    return (
        top.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select(
            "trip_category", "source_month", "rank", "PULocationID", "DOLocationID", "pickup_zone",
            "dropoff_zone", "trips", "amount_sum",
        )
    )


def borough_flow_matrix(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs per category."""
    pairs = zoned.groupBy("trip_category", *ZONE_IDS).agg(F.count(F.lit(1)).alias("trips"))
    small = zones.select("LocationID", "Borough")
    pu = small.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("pickup_borough"))
    do = small.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("dropoff_borough"))
    return (
        pairs.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .groupBy("trip_category", "pickup_borough", "dropoff_borough")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def unknown_zone_trips(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup or drop-off id is NULL or missing from the lookup, per category and file month."""
    pairs = zoned.groupBy("trip_category", "source_month", *ZONE_IDS).agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select("LocationID")  # ids are unique in the lookup
    pu = known.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("pu_known"))
    do = known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_known"))
    flagged = pairs.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    pu_unknown = F.col("pu_known").isNull()
    do_unknown = F.col("do_known").isNull()

    def weighted(cond):
        return F.sum(F.when(cond, F.col("trips")).otherwise(F.lit(0))).cast("bigint")

    return flagged.groupBy("trip_category", "source_month").agg(
        weighted(pu_unknown).alias("unknown_pickup"),
        weighted(do_unknown).alias("unknown_dropoff"),
        weighted(pu_unknown | do_unknown).alias("either"),
    )


def _zoned(spark: SparkSession, root: str) -> DataFrame:
    return unified_trips(spark, root, keep=ZONE_IDS)


def amount_stats_by_pickup_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats_by_pickup_borough(_zoned(spark, root), read_zones(spark, root))


def revenue_by_dropoff_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_dropoff_borough(_zoned(spark, root), read_zones(spark, root))


def fare_per_mile_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return fare_per_mile_by_borough(read_feeds(spark, root), read_zones(spark, root))


def amount_stats_by_pickup_zone_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats_by_pickup_zone(_zoned(spark, root), read_zones(spark, root))


def top_pickup_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return top_pickup_zones(_zoned(spark, root), read_zones(spark, root))


def top_zone_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_zone_pairs(_zoned(spark, root), read_zones(spark, root))


def borough_flow_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return borough_flow_matrix(_zoned(spark, root), read_zones(spark, root))


def unknown_zone_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_zone_trips(_zoned(spark, root), read_zones(spark, root))


def airport_fee_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_fee_trips(read_feeds(spark, root, ["yellow", "hvfhv"]), read_zones(spark, root))


# Reference SQL: trips with an airport fee, refunds apart.
AIRPORT_FEE_TRIPS_SQL = r"""
WITH fees AS (
  SELECT 'yellow' AS trip_category, source_file, PULocationID, airport_fee FROM yellow_trips
  UNION ALL SELECT 'hvfhv', source_file, PULocationID, airport_fee FROM hvfhv_trips
)
SELECT trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month, Borough AS pickup_borough,
       COUNT(*) FILTER (airport_fee > 0) AS charged_trips, COUNT(*) FILTER (airport_fee < 0) AS refunded_trips,
       SUM(airport_fee) AS fee_sum
FROM fees LEFT JOIN taxi_zones ON PULocationID = LocationID
WHERE airport_fee <> 0 GROUP BY 1, 2, 3
"""

# Reference SQL: trips and revenue per pickup borough.
AMOUNT_STATS_BY_PICKUP_BOROUGH_SQL = ZONED_TRIPS_CTE + """
SELECT t.trip_category, t.source_month, z.Borough AS pickup_borough, COUNT(*) AS trips,
       SUM(t.total_amount) AS amount_sum, AVG(t.total_amount) AS amount_avg
FROM zoned_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY 1, 2, 3
"""

# Reference SQL: trips and revenue per pickup zone over all months.
AMOUNT_STATS_BY_PICKUP_ZONE_SQL = ZONED_TRIPS_CTE + """
SELECT t.trip_category, t.PULocationID, ANY_VALUE(z.Zone) AS zone, ANY_VALUE(z.Borough) AS borough,
       COUNT(*) AS trips, SUM(t.total_amount) AS amount_sum, AVG(t.total_amount) AS amount_avg
FROM zoned_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY 1, 2
"""

# Reference SQL: ten busiest pickup zones per category and file month.
TOP_PICKUP_ZONES_SQL = ZONED_TRIPS_CTE + """
, counts AS (
  SELECT trip_category, source_month, PULocationID, COUNT(*) AS trips FROM zoned_trips GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY trip_category, source_month
                                    ORDER BY trips DESC, PULocationID ASC) AS INTEGER) AS rank
  FROM counts
)
SELECT r.trip_category, r.source_month, r.rank, r.PULocationID, z.Zone AS zone, r.trips
FROM ranked r LEFT JOIN taxi_zones z ON z.LocationID = r.PULocationID
WHERE r.rank <= 10
"""

# Reference SQL: trips between pickup and drop-off boroughs.
BOROUGH_FLOW_MATRIX_SQL = ZONED_TRIPS_CTE + """
SELECT t.trip_category, p.Borough AS pickup_borough, d.Borough AS dropoff_borough, COUNT(*) AS trips
FROM zoned_trips t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
GROUP BY 1, 2, 3
"""

# Reference SQL: trips with a zone id missing from the lookup.
UNKNOWN_ZONE_TRIPS_SQL = ZONED_TRIPS_CTE + """
, flagged AS (
  SELECT t.trip_category, t.source_month,
         (t.PULocationID IS NULL OR t.PULocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS pu_unknown,
         (t.DOLocationID IS NULL OR t.DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS do_unknown
  FROM zoned_trips t
)
SELECT trip_category, source_month,
       COUNT(*) FILTER (WHERE pu_unknown) AS unknown_pickup,
       COUNT(*) FILTER (WHERE do_unknown) AS unknown_dropoff,
       COUNT(*) FILTER (WHERE pu_unknown OR do_unknown) AS either
FROM flagged GROUP BY 1, 2
"""

# Reference SQL: trips and revenue per drop-off borough.
REVENUE_BY_DROPOFF_BOROUGH_SQL = ZONED_TRIPS_CTE + """
SELECT t.trip_category, t.source_month, z.Borough AS dropoff_borough, COUNT(*) AS trips,
       SUM(t.total_amount) AS amount_sum, AVG(t.total_amount) AS amount_avg
FROM zoned_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.DOLocationID
GROUP BY 1, 2, 3
"""

# Reference SQL: ten busiest zone pairs per category and file month.
TOP_ZONE_PAIRS_SQL = ZONED_TRIPS_CTE + """
, pairs AS (
  SELECT trip_category, source_month, PULocationID, DOLocationID, COUNT(*) AS trips,
         SUM(total_amount) AS amount_sum
  FROM zoned_trips GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY trip_category, source_month
                                    ORDER BY trips DESC, PULocationID ASC, DOLocationID ASC) AS INTEGER) AS rank
  FROM pairs
)
SELECT r.trip_category, r.source_month, r.rank, r.PULocationID, r.DOLocationID,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone, r.trips, r.amount_sum
FROM ranked r
LEFT JOIN taxi_zones p ON p.LocationID = r.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = r.DOLocationID
WHERE r.rank <= 10
"""

# Reference SQL: revenue per mile by pickup borough.
FARE_PER_MILE_BY_BOROUGH_SQL = r"""
WITH m AS (
  SELECT 'yellow' AS trip_category, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month,
         PULocationID, CAST(total_amount AS DOUBLE) AS amount, CAST(trip_distance AS DOUBLE) AS miles
  FROM yellow_trips
  UNION ALL
  SELECT 'green', regexp_extract(source_file, '(\d{4}-\d{2})', 1), PULocationID,
         CAST(total_amount AS DOUBLE), CAST(trip_distance AS DOUBLE) FROM green_trips
  UNION ALL
  SELECT 'hvfhv', regexp_extract(source_file, '(\d{4}-\d{2})', 1), PULocationID,
         CAST(base_passenger_fare AS DOUBLE), CAST(trip_miles AS DOUBLE) FROM hvfhv_trips
)
SELECT m.trip_category, m.source_month, z.Borough AS pickup_borough, COUNT(*) AS trips,
       SUM(m.amount) AS amount_sum, SUM(m.miles) AS miles, SUM(m.amount) / SUM(m.miles) AS fare_per_mile
FROM m LEFT JOIN taxi_zones z ON z.LocationID = m.PULocationID
WHERE m.miles > 0 AND m.amount IS NOT NULL
GROUP BY 1, 2, 3
"""
