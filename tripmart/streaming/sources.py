"""Streaming reads of feed landing folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import FEEDS, UNIFIED_SCHEMA, Feed, feed
from tripmart.operators.conform import conform, union_all


def declared_schema(f: Feed, source_types: dict[str, T.DataType] | None = None) -> T.StructType:
    """The columns a feed's mapping reads, typed as the unified table declares them."""
    source_types = source_types or {}
    fields = []
    for silver_col, src in f.mapping:
        if src is not None:
            fields.append(T.StructField(src, source_types.get(src, UNIFIED_SCHEMA[silver_col].dataType), True))
    return T.StructType(fields)


def stream_feed(spark: SparkSession, root: str, f: Feed, max_files_per_trigger: int | None = None) -> DataFrame:
    """One feed's monthly files as a stream, conformed, with the month taken from each file's name.

    The glob matches both single files and folders of part files named like
    a monthly file; the file month comes from the path of every row.
    """
    reader = spark.readStream.schema(declared_schema(f))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(f"{root.rstrip('/')}/{f.folder}/{f.prefix}_tripdata_*.parquet")
    month = F.regexp_extract(F.col("_metadata.file_path"), rf"{f.prefix}_tripdata_(\d{{4}}-\d{{2}})\.parquet", 1)
    return conform(raw, f, month)


def stream_feeds(
    spark: SparkSession, root: str, feeds: Iterable[Feed | str] = FEEDS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All feeds' landing folders as one stream of unified trips."""
    return union_all(stream_feed(spark, root, feed(f), max_files_per_trigger) for f in feeds)


def stream_arrivals(spark: SparkSession, root: str, feeds: Iterable[Feed]) -> DataFrame:
    """(feed name, file month) of every data file that arrives; the files are listed, not read."""
    parts = []
    for f in feeds:
        files = (
            spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .load(f"{root.rstrip('/')}/{f.folder}/{f.prefix}_tripdata_*.parquet")
        )
        month = F.regexp_extract("path", rf"{f.prefix}_tripdata_(\d{{4}}-\d{{2}})\.parquet", 1)
        parts.append(files.select(F.lit(f.name).alias("trip_category"), month.alias("source_month")))
    return union_all(parts)
