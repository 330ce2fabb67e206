"""Trip feeds described as data, the unified table's schema, and naming rules.

A feed is a family of monthly Parquet files sharing one layout. Adding a feed
or a month is a matter of data (a new ``Feed`` or a new month string), never of
new code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

UNIFIED_TABLE = "silver_unified_trips"

# The unified layout: five mapped columns, then the two lineage tags.
UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("trip_category", T.StringType(), False),
        T.StructField("source_month", T.StringType(), False),
    ]
)
UNIFIED_COLUMNS = tuple(UNIFIED_SCHEMA.names)
MAPPED_COLUMNS = UNIFIED_COLUMNS[:5]
LAYOUT_COLUMNS = ("trip_category", "source_month")

# Table properties set on every raw and unified table we write.
TABLE_PROPERTIES = {"change_feed": "enabled", "timestamp_ntz": "supported"}

_MONTH = re.compile(r"(\d{4})-(\d{2})")


@dataclass(frozen=True)
class Feed:
    """One trip feed.

    ``mapping`` pairs every mapped unified column with the feed's own column
    name, or with ``None`` when the feed lacks it and the unified column is a
    typed NULL.
    """

    name: str
    folder: str
    prefix: str
    mapping: tuple[tuple[str, str | None], ...]

    def source_of(self, unified_column: str) -> str | None:
        return dict(self.mapping)[unified_column]

    @property
    def required_columns(self) -> list[str]:
        """The feed's own columns the mapping reads, in mapping order."""
        return [src for _, src in self.mapping if src is not None]

    def file_name(self, month: str) -> str:
        return f"{self.prefix}_tripdata_{month}.parquet"

    def file_path(self, root: str, month: str) -> str:
        return f"{root.rstrip('/')}/{self.folder}/{self.file_name(month)}"

    def table_name(self, month: str) -> str:
        return raw_table_name(self.name, month)

    def month_of(self, file_name: str) -> str | None:
        """The yyyy-MM of one of this feed's file names, or None if it is not one."""
        m = re.fullmatch(rf"{re.escape(self.prefix)}_tripdata_(\d{{4}}-\d{{2}})\.parquet", file_name)
        return m.group(1) if m else None


def raw_table_name(feed_name: str, month: str) -> str:
    """``bronze_<feed>_<yyyy>_<MM>`` for a feed name and a yyyy-MM month."""
    m = _MONTH.fullmatch(month)
    if not m:
        raise ValueError(f"month must be yyyy-MM, got {month!r}")
    return f"bronze_{feed_name}_{m.group(1)}_{m.group(2)}"


def month_in(text: str) -> str:
    """The first yyyy-MM found in a file name."""
    m = _MONTH.search(text)
    if not m:
        raise ValueError(f"no yyyy-MM in {text!r}")
    return m.group(0)


def months_between(first: str, last: str) -> list[str]:
    """Every yyyy-MM from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# The three built-in feeds. The high-volume for-hire feed lives in folder
# "hvfhv" but its files are prefixed "fhvhv"; it has no vendor or passenger
# count, and its amount is the base passenger fare.
YELLOW = Feed(
    name="yellow",
    folder="yellow",
    prefix="yellow",
    mapping=(
        ("VendorID", "VendorID"),
        ("passenger_count", "passenger_count"),
        ("total_amount", "total_amount"),
        ("tpep_pickup_datetime", "tpep_pickup_datetime"),
        ("tpep_dropoff_datetime", "tpep_dropoff_datetime"),
    ),
)
GREEN = Feed(
    name="green",
    folder="green",
    prefix="green",
    mapping=(
        ("VendorID", "VendorID"),
        ("passenger_count", "passenger_count"),
        ("total_amount", "total_amount"),
        ("tpep_pickup_datetime", "lpep_pickup_datetime"),
        ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    ),
)
HVFHV = Feed(
    name="hvfhv",
    folder="hvfhv",
    prefix="fhvhv",
    mapping=(
        ("VendorID", None),
        ("passenger_count", None),
        ("total_amount", "base_passenger_fare"),
        ("tpep_pickup_datetime", "pickup_datetime"),
        ("tpep_dropoff_datetime", "dropoff_datetime"),
    ),
)
FEEDS = (YELLOW, GREEN, HVFHV)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Landed trip tables: one table per feed, every row tagged with its source file.
LANDED_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "hvfhv": "hvfhv_trips"}
SOURCE_FILE = "source_file"


def feed(name_or_feed: str | Feed) -> Feed:
    if isinstance(name_or_feed, Feed):
        return name_or_feed
    try:
        return FEEDS_BY_NAME[name_or_feed]
    except KeyError:
        raise ValueError(f"unknown feed {name_or_feed!r}; known: {sorted(FEEDS_BY_NAME)}") from None
