"""Per-group top-n and arg-max.

Top-n uses ``row_number`` under a ``<= n`` filter, which Spark plans as a
group limit applied before the shuffle as well as after it, so even a hot
group ships at most n rows per task. Arg-max is an ordinary aggregate over a
struct, so it combines map-side and never gathers a group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (ties broken by them)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def max_by_struct(*fields: Column) -> Column:
    """The greatest struct of ``fields``, compared field by field left to right.

    Put the ordering fields first and the payload last; ties on the ordering
    fields are broken by the later ones, so the choice is deterministic.
    """
    return F.max(F.struct(*fields))
