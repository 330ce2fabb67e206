"""Column functions on edge cases."""

import datetime as dt

from tripmart.functions import (
    file_month,
    first_line,
    hour_of_day,
    iso_weekday,
    minutes_between,
    previous_month,
    typed_null,
    year_month,
)


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("fhvhv_tripdata_2023-01.parquet", "2023-01", dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10),
          "first\nsecond"),
         ("notes.txt", "2024-03", None, dt.datetime(2023, 1, 1, 0, 0), "one line")],
        "f string, m string, a timestamp_ntz, b timestamp_ntz, msg string",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(
            file_month("f"), previous_month("m"), minutes_between("a", "b"), hour_of_day("b"),
            iso_weekday("b"), year_month("b"), first_line("msg"), typed_null("bigint").alias("n"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(rows[0]) == ("2023-01", "2022-12", 80.0, 3, 7, "2023-03", "first", None)
    assert tuple(rows[1]) == ("", "2024-02", None, 0, 7, "2023-01", "one line", None)
    assert df.select(typed_null("bigint").alias("n")).schema["n"].dataType.simpleString() == "bigint"
