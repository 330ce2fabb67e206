"""Restartable ingestion of monthly files into the partitioned unified table.

The stream only watches which monthly files arrive. Each batch loads those
files as any other load does, replacing their partitions, so a batch that is
repeated after a stop doubles nothing, column types may differ between files,
and streamed and batch-loaded months share one table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import FEEDS, UNIFIED_SCHEMA, UNIFIED_TABLE, Feed, feed
from tripmart.plans.loads import asked_tables, load_files
from tripmart.sources import catalog
from tripmart.sources.files import discover
from tripmart.sources.run_record import recorded_run
from tripmart.streaming.sources import stream_arrivals


def ingest_available(
    spark: SparkSession,
    landing: str,
    database: str | None,
    checkpoint: str,
    feeds: Iterable[Feed | str] = FEEDS,
    name: str = UNIFIED_TABLE,
) -> None:
    """Load every monthly file that arrived or grew since the last run, then stop."""
    table = catalog.ensure_unified_table(spark, database, name)
    by_name = {f.name: f for f in map(feed, feeds)}

    def load(arrived: DataFrame, _: int) -> None:
        # One row per monthly file.
        months = {tuple(r) for r in arrived.distinct().collect()}
        files = [ff for ff in discover(spark, landing, by_name.values()) if (ff.feed.name, ff.month) in months]
        with recorded_run(spark, database, asked_tables(by_name, None, files), cause="SCHEDULE") as run:
            load_files(spark, files, database, table, run)

    query = (
        stream_arrivals(spark, landing, by_name.values())
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, database: str | None, name: str = UNIFIED_TABLE) -> DataFrame:
    """The unified table, in the unified column order."""
    return spark.table(catalog.qualified(database, name)).select(*UNIFIED_SCHEMA.names)
