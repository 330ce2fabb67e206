"""Monthly feed files in a landing folder: ``<root>/<folder>/<prefix>_tripdata_<yyyy-MM>.parquet``.

A "file" may be a single Parquet file or a folder of Parquet part files under
that name; both read the same. Listing uses Spark's ``binaryFile`` source
without its content column, so it lists the (possibly remote) folder without
reading any data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import FEEDS, Feed, feed


@dataclass(frozen=True)
class FeedFile:
    feed: Feed
    month: str
    path: str
    version: str | None = field(default=None, compare=False)
    """Changes whenever the file is written again; None if it was not looked up."""

    @property
    def table_name(self) -> str:
        return self.feed.table_name(self.month)


def landed_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """The entries directly under ``folder`` that hold data (none if it does not exist), each with its version.

    A version sums up the names, sizes and modification times of an entry's files.
    """
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    except AnalysisException:
        return {}
    base = re.escape(folder.rstrip("/").split("/")[-1])
    # A monthly file is either a file right under the folder or a folder of part files.
    first = F.regexp_extract("path", rf"/{base}/([^/]+)(?:/[^/]+)?$", 1)
    parts = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")).cast("string")
    version = F.concat_ws(":", F.count(F.lit(1)), F.sum("length"), parts)
    return {name: version for name, version in listing.groupBy(first).agg(version).collect() if name}


def landed_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the entries directly under ``folder`` that hold data (empty if it does not exist)."""
    return set(landed_versions(spark, folder))


def discover(spark: SparkSession, root: str, feeds: Iterable[Feed | str] = FEEDS) -> list[FeedFile]:
    """Every monthly file present for the given feeds, in feed then month order."""
    found = []
    for f in (feed(x) for x in feeds):
        landed = landed_versions(spark, f"{root.rstrip('/')}/{f.folder}")
        months = sorted((m, version) for name, version in landed.items() if (m := f.month_of(name)))
        found.extend(FeedFile(f, m, f.file_path(root, m), version) for m, version in months)
    return found


def expected(root: str, feeds: Iterable[Feed | str], months: Iterable[str]) -> list[FeedFile]:
    """The files a load of these feeds and months needs, whether present or not."""
    months = list(months)
    return [FeedFile(feed(f), m, feed(f).file_path(root, m)) for f in feeds for m in months]


def read_file(spark: SparkSession, ff: FeedFile) -> DataFrame:
    """One monthly file with its own inferred schema; fails if missing or not Parquet."""
    return spark.read.parquet(ff.path)


def scan_feed_file(spark: SparkSession, root: str, feed_name: str = "yellow", month: str = "2023-01") -> DataFrame:
    """All columns of one feed-month file, as stored."""
    f = feed(feed_name)
    return read_file(spark, FeedFile(f, month, f.file_path(root, month)))


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("trip_category", T.StringType(), False),
        T.StructField("source_month", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
    ]
)


# What Parquet's reader says of files in another format or with a damaged footer.
NOT_PARQUET = ("is not a Parquet file", "corrupted file")


def file_status(spark: SparkSession, ff: FeedFile, present: set[str]) -> tuple[str, list[str]]:
    """('missing' | 'unreadable' | 'incomplete' | 'ok', missing mapped columns)."""
    if ff.feed.file_name(ff.month) not in present:
        return "missing", []
    try:
        columns = {c.lower() for c in spark.read.parquet(ff.path).columns}
    except AnalysisException:  # no data file to take a schema from
        return "unreadable", []
    except Exception as error:  # a refused permission or a network fault says nothing about the file
        if not any(text in str(error) for text in NOT_PARQUET):
            raise
        return "unreadable", []
    missing = [c for c in ff.feed.required_columns if c.lower() not in columns]
    return ("incomplete", missing) if missing else ("ok", [])


def validate_sources(
    spark: SparkSession, root: str, feeds: Iterable[Feed | str], months: Iterable[str]
) -> DataFrame:
    """One row per expected file: is it there, is it Parquet, does it carry the mapped columns.

    Only file listings and Parquet footers are read, never the data.
    """
    feeds = [feed(f) for f in feeds]
    months = list(months)
    rows = []
    for f in feeds:
        present = landed_names(spark, f"{root.rstrip('/')}/{f.folder}")
        for ff in expected(root, [f], months):
            status, missing = file_status(spark, ff, present)
            rows.append((f.name, ff.month, status, missing))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)
