"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from tripmart.functions.columns import (
    file_month,
    first_line,
    hour_of_day,
    iso_weekday,
    minutes_between,
    normalised_code,
    previous_month,
    seconds_between,
    typed_null,
    year_month,
)

__all__ = [
    "file_month",
    "first_line",
    "hour_of_day",
    "iso_weekday",
    "minutes_between",
    "normalised_code",
    "previous_month",
    "seconds_between",
    "typed_null",
    "year_month",
]
