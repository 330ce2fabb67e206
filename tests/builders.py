"""Small feed files written by the tests in each feed's own layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tripmart.feeds import Feed

TS = T.TimestampNTZType()

LAYOUTS = {
    "yellow": T.StructType(
        [
            T.StructField("VendorID", T.LongType()),
            T.StructField("tpep_pickup_datetime", TS),
            T.StructField("tpep_dropoff_datetime", TS),
            T.StructField("passenger_count", T.DoubleType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("extra_id", T.LongType()),
        ]
    ),
    "green": T.StructType(
        [
            T.StructField("VendorID", T.LongType()),
            T.StructField("lpep_pickup_datetime", TS),
            T.StructField("lpep_dropoff_datetime", TS),
            T.StructField("passenger_count", T.DoubleType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("extra_id", T.LongType()),
        ]
    ),
    "hvfhv": T.StructType(
        [
            T.StructField("hvfhs_license_num", T.StringType()),
            T.StructField("pickup_datetime", TS),
            T.StructField("dropoff_datetime", TS),
            T.StructField("base_passenger_fare", T.DoubleType()),
            T.StructField("extra_id", T.LongType()),
        ]
    ),
}


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def feed_row(feed_name: str, vendor, riders, amount, pickup: str | None, extra_id: int):
    """One trip in its feed's layout; drop-off is pickup plus ten minutes."""
    p = ts(pickup)
    d = None if p is None else p + dt.timedelta(minutes=10)
    if feed_name == "hvfhv":
        return ("HV0003", p, d, amount, extra_id)
    return (vendor, p, d, riders, amount, extra_id)


def write_file(spark: SparkSession, root: str, f: Feed, month: str, rows: list[tuple], schema=None) -> None:
    schema = schema or LAYOUTS[f.name]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f.file_path(root, month))


# The ten-row semantics case, in unified form:
# (feed, file month, vendor, passengers, amount, pickup)
TEN_ROWS = [
    ("yellow", "2023-04", 1, 1.0, 10.0, "2023-04-01 08:00:00"),
    ("yellow", "2023-04", 1, 1.0, 10.0, "2023-04-01 08:00:00"),  # duplicate is kept
    ("yellow", "2023-04", 2, 5.0, -4.0, "2023-05-01 08:10:00"),  # negative; May pickup counts as April
    ("yellow", "2023-05", 1, 2.0, 30.0, "2023-04-30 23:59:00"),  # April pickup counts as May
    ("yellow", "2023-05", 2, 0.0, None, "2023-05-02 08:00:00"),  # zero passengers count; NULL amount skipped
    ("green", "2023-05", 2, 3.0, 7.0, "2023-05-03 08:30:00"),
    ("green", "2023-05", 2, None, 9.0, "2023-05-03 08:45:00"),  # NULL passengers skipped
    ("green", "2023-05", 1, 4.0, 5.0, None),  # NULL hour is its own group
    ("green", "2023-03", 1, 1.0, 6.0, "2023-03-12 02:30:00"),  # hour stays 2 in a daylight-saving gap
    ("hvfhv", "2023-05", None, None, 20.0, "2023-05-04 03:00:00"),  # hour with a NULL mean
]


def write_ten_rows(spark: SparkSession, root: str) -> None:
    from tripmart.feeds import feed

    by_file: dict[tuple[str, str], list] = {}
    for i, (f, m, v, p, a, pick) in enumerate(TEN_ROWS):
        by_file.setdefault((f, m), []).append(feed_row(f, v, p, a, pick, i))
    for (f, m), rows in by_file.items():
        write_file(spark, root, feed(f), m, rows)
