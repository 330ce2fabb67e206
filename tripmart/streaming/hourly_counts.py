"""Running trip counts and revenue per category and hour-long pickup window.

No watermark is set: late and out-of-month rows must be counted, never
dropped, so every window stays open. The state is one row per (category,
hour) ever seen, which grows with the time span covered, not with the
number of trips. Each trigger writes the complete result and then lets the
result table show it, so a rerun after a failure gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, Feed
from tripmart.sources import catalog
from tripmart.streaming.sources import stream_feeds

HOURLY_TABLE = "hourly_trip_counts"


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per category and wall-clock pickup hour (works on batch or stream)."""
    return (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy("trip_category", F.window("tpep_pickup_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_sum"))
        .select("trip_category", F.col("w.start").alias("window_start"), "trips", "amount_sum")
    )


def update_hourly_counts(
    spark: SparkSession,
    landing: str,
    database: str | None,
    checkpoint: str,
    feeds: Iterable[Feed | str] = FEEDS,
    max_files_per_trigger: int | None = None,
    name: str = HOURLY_TABLE,
) -> None:
    """Fold every newly landed file into the running counts in table ``name``, then stop."""

    def write(batch: DataFrame, _: int) -> None:
        catalog.store_table(batch, database, name)

    query = (
        hourly_counts(stream_feeds(spark, landing, feeds, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, database: str | None, name: str = HOURLY_TABLE) -> DataFrame:
    """The counts over every file that has arrived so far."""
    return spark.table(catalog.qualified(database, name))
