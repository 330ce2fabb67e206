"""Storing trips so that filters on a pickup zone or on a pickup day read little.

Each file month is cut into blocks of about equal size, one file each. Slices
of neighbouring zones are cut first, then each slice into runs of neighbouring
days. So a zone lies in the blocks of one or two slices, a day in one or two
blocks of each slice, and Parquet's lowest and highest values let a reader skip
the others. Where the cuts fall is worked out from counts per zone and day,
which stay small however many trips there are; trips are shuffled once, to
their blocks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.feeds import LAYOUT_COLUMNS
from tripmart.plans.unified import unified_trips
from tripmart.sources import catalog
from tripmart.sources.workspace import scratch_database

CLUSTERED_TABLE = "trips_by_zone_and_day"
ZONE, PICKUP, BLOCK = "PULocationID", "tpep_pickup_datetime", "block"

_CELL = [*LAYOUT_COLUMNS, "_zone", "_day"]


def _overlap(begin: Column, end: Column, first: Column, last: Column) -> Column:
    return F.greatest(F.least(end, last) - F.greatest(begin, first), F.lit(0.0))


def _span(group: list[str], key: str, size: Column) -> tuple[Column, Column]:
    """Where ``key``'s rows begin and end among its group's, as shares of the group, when sorted by ``key``."""
    whole = Window.partitionBy(*group)
    upto, total = F.sum("n").over(whole.orderBy(key)), F.sum("n").over(whole)
    own = F.sum("n").over(Window.partitionBy(*group, key))
    return (upto - own) / total * size, upto / total * size


def block_shares(trips: DataFrame, blocks: int) -> DataFrame:
    """Per category, file month, zone and day: ``places``, the blocks for its trips, each with the running share it takes up to.

    A zone or day that a cut falls into is spread over both sides.
    """
    slices = isqrt(blocks)
    cells = trips.groupBy(*_CELL).agg(F.count(F.lit(1)).cast("double").alias("n"))
    bounds = F.array(*[
        F.struct(F.lit(s * blocks // slices).alias("first"), F.lit((s + 1) * blocks // slices).alias("last")) for s in range(slices)
    ])
    month = [*LAYOUT_COLUMNS]
    begin, end = _span(month, "_zone", F.lit(blocks))
    sliced = (
        cells.withColumns({"begin": begin, "end": end})
        .select(*_CELL, "n", "begin", "end", F.inline(bounds))
        .withColumn("n", F.col("n") * _overlap(F.col("begin"), F.col("end"), F.col("first"), F.col("last")) / (F.col("end") - F.col("begin")))
        .where("n > 0")
    )
    begin, end = _span([*month, "first"], "_day", F.col("last") - F.col("first"))
    placed = (
        sliced.withColumns({"begin": F.col("first") + begin, "end": F.col("first") + end})
        .select(*_CELL, "n", "begin", "end", F.explode(F.sequence("first", F.col("last") - 1)).alias(BLOCK))
        .withColumn("n", F.col("n") * _overlap(F.col("begin"), F.col("end"), F.col(BLOCK), F.col(BLOCK) + 1) / (F.col("end") - F.col("begin")))
        .where("n > 0")
    )
    cell = Window.partitionBy(*_CELL)
    upto = F.sum("n").over(cell.orderBy(BLOCK)) / F.sum("n").over(cell)
    return (
        placed.select(*_CELL, F.struct(upto.alias("upto"), F.col(BLOCK)).alias("place"))
        .groupBy(*_CELL)
        .agg(F.array_sort(F.collect_list("place")).alias("places"))  # at most a place per block
    )


def place_in_blocks(zoned: DataFrame, blocks: int) -> DataFrame:
    """``zoned`` trips with the number of their ``block`` within the file month. Null zones and days come first."""
    # Drawn before any shuffle, so a task that runs again draws the same.
    trips = zoned.withColumns({"_zone": F.col(ZONE), "_day": F.to_date(PICKUP), "_draw": F.rand(7)})
    shares = block_shares(trips, blocks).toDF(*(f"{c}_of_cell" for c in _CELL), "places")
    same_cell = [F.col(c).eqNullSafe(F.col(f"{c}_of_cell")) for c in _CELL]
    reached = F.filter("places", lambda place: place["upto"] > F.col("_draw"))
    block = F.coalesce(F.get(reached, F.lit(0)), F.element_at("places", -1))[BLOCK]
    return trips.join(shares, same_cell).select(*zoned.columns, block.alias(BLOCK))


def cluster_by_zone_and_time(zoned: DataFrame, database: str | None, blocks: int = 16, name: str = CLUSTERED_TABLE) -> DataFrame:
    """Store ``zoned`` trips in ``blocks`` blocks per category and file month, replacing table ``name``; returns it.

    ``zoned`` has the unified columns and ``PULocationID``. The table holds
    exactly those rows and the number of each row's block. Choose ``blocks``
    so that one is a file of good size: a single task writes it.
    """
    if blocks < 1:
        raise ValueError("a file month needs at least one block")
    parts = [*LAYOUT_COLUMNS, BLOCK]
    rows = place_in_blocks(zoned, blocks).repartition(*parts).sortWithinPartitions(*parts, PICKUP)
    return zoned.sparkSession.table(catalog.store_partitioned(rows, database, name, parts))


def _share_read(stored: DataFrame, value: Column, name: str) -> DataFrame:
    """Per category and file month: the share of trips in blocks whose range includes a value, averaged over its values."""
    month = [*LAYOUT_COLUMNS]
    cells = stored.groupBy(*month, BLOCK, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = cells.groupBy(*month, BLOCK).agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("n"))
    values = cells.where("value IS NOT NULL").select(*month, "value").distinct()
    total = ranges.groupBy(*month).agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("blocks"))
    read = values.join(ranges, month).where("value BETWEEN low AND high").groupBy(*month, "value").agg(F.sum("n").alias("read"))
    average = read.groupBy(*month).agg((F.sum("read") / F.count(F.lit(1))).alias("read"))
    return total.join(average, month, "left").select(*month, "trips", "blocks", (F.col("read") / F.col("trips")).alias(name))


def reading_shares(stored: DataFrame) -> DataFrame:
    """How much of each file month a filter on one pickup zone, or on one pickup day, has to read on average.

    Null where no trip has a zone or a pickup time.
    """
    days = _share_read(stored, F.to_date(PICKUP), "day_share").drop("trips", "blocks")
    return _share_read(stored, F.col(ZONE), "zone_share").join(days, [*LAYOUT_COLUMNS])


def cluster_by_zone_and_time_job(spark: SparkSession, root: str, blocks: int = 16, database: str | None = None) -> DataFrame:
    """Store the landed trips under ``root`` in blocks by zone and day, and tell how much filters then read."""
    database = database or scratch_database(spark, "clustered")
    return reading_shares(cluster_by_zone_and_time(unified_trips(spark, root, keep=[ZONE]), database, blocks))
