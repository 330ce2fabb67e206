"""Conform feed rows to the unified layout and union feeds.

``conform`` is a single projection: renames, casts to the declared unified
types, typed NULLs for columns a feed lacks, and the two lineage tags. It adds
no shuffle, so the union of all feeds streams straight from the scans into
whatever consumes it, and Catalyst prunes columns and whole feeds from it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.feeds import SOURCE_FILE, UNIFIED_SCHEMA, Feed, feed
from tripmart.functions import file_month, typed_null


def conform(
    df: DataFrame, feed_or_name: Feed | str, month: str | Column, keep: Iterable[str] = ()
) -> DataFrame:
    """Map one feed's rows to the seven unified columns.

    ``month`` is a yyyy-MM string when ``df`` is a single monthly file, or a
    column giving each row's file month when rows of many files are mixed.
    Casting is exact for the integer and floating drift seen between months
    (int to bigint, bigint to double for whole numbers); a value that cannot
    be converted fails the load under ANSI mode rather than turning NULL.
    ``keep`` appends further columns of the feed unchanged, after the seven.
    """
    f = feed(feed_or_name)
    cols = []
    for field in UNIFIED_SCHEMA.fields[:5]:
        src = f.source_of(field.name)
        expr = typed_null(field.dataType) if src is None else F.col(src).cast(field.dataType)
        cols.append(expr.alias(field.name))
    cols.append(F.lit(f.name).alias("trip_category"))
    cols.append((F.lit(month) if isinstance(month, str) else month).alias("source_month"))
    return df.select(*cols, *[F.col(k) for k in keep])


def conform_landed(df: DataFrame, feed_or_name: Feed | str, keep: Iterable[str] = ()) -> DataFrame:
    """Conform a landed feed table whose rows carry their ``source_file``."""
    return conform(df, feed_or_name, file_month(F.col(SOURCE_FILE)), keep)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union (duplicates kept) of frames that share column names."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), dfs)

