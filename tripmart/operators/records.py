"""Looking up records of one id in any log table.

Both operators filter on a plain column comparison, which reaches the
Parquet reader as a pushed predicate; the newest-records operator keeps its
limit next to the sort, so Spark plans a top-n per task instead of a full
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_key(df: DataFrame, key: str, value) -> DataFrame:
    """Every row whose ``key`` equals ``value`` exactly, all columns unchanged."""
    return df.where(F.col(key) == F.lit(value))


def latest_records(df: DataFrame, time_col: str, tie_col: str, n: int = 1) -> DataFrame:
    """The ``n`` newest rows by ``time_col``; equal times put the larger ``tie_col`` first."""
    return df.orderBy(F.col(time_col).desc(), F.col(tie_col).desc()).limit(n)
