"""Scalar column expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_null(data_type: T.DataType | str) -> Column:
    """A NULL of a stated type, for a unified column a feed does not have."""
    return F.lit(None).cast(data_type)


def file_month(source_file: ColumnOrName) -> Column:
    """The yyyy-MM contained in a monthly file name."""
    return F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)


def hour_of_day(ts: ColumnOrName) -> Column:
    """Wall-clock hour 0-23 of a zone-less timestamp; NULL for NULL."""
    return F.hour(_col(ts))


def year_month(ts: ColumnOrName) -> Column:
    """The yyyy-MM of a zone-less timestamp's wall-clock date."""
    return F.date_format(_col(ts), "yyyy-MM")


def iso_weekday(ts: ColumnOrName) -> Column:
    """ISO day of week of the wall-clock date: 1 Monday .. 7 Sunday."""
    return F.weekday(_col(ts)) + 1


def previous_month(month: ColumnOrName) -> Column:
    """The calendar month before a yyyy-MM string, as yyyy-MM."""
    first_day = F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first_day, -1), "yyyy-MM")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in minutes with fractions, on wall-clock values.

    The difference of zone-less timestamps is taken apart into its fields,
    which no session time zone affects, so a daylight-saving change never adds
    or removes an hour.
    """
    passed = _col(end) - _col(start)
    day, hour, minute, second = (F.extract(F.lit(field), passed) for field in ("DAY", "HOUR", "MINUTE", "SECOND"))
    micros = ((day.cast("long") * 24 + hour) * 60 + minute) * 60_000_000 + (second * 1_000_000).cast("long")
    return micros / F.lit(60_000_000.0)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in seconds with fractions, for instants (UTC timestamps)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


# White space removed around codes: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised_code(code: ColumnOrName) -> Column:
    """A licensee or base code with surrounding white space removed, upper-cased."""
    return F.upper(F.btrim(_col(code), F.lit(WHITE_SPACE)))


def first_line(text: ColumnOrName) -> Column:
    """Text up to, not including, its first line break; the whole text if none."""
    return F.substring_index(_col(text), "\n", 1)
