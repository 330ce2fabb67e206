"""Multiset (bag) arithmetic on whole rows.

Tables without a key are compared as bags: a row's identity is all of its
columns, NULL equal to NULL (grouping semantics), and its multiplicity
matters. Rows are counted with one aggregation, which combines copies
map-side, so a row repeated a billion times costs no more to shuffle than one
repeated twice. Turning counts back into rows splits large counts into chunks
spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row emitted by a single task before the rest are spread out.
CHUNK_ROWS = 100_000


def count_copies(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row of ``cols`` (default: all), with its multiplicity."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def replicate(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    Counts up to ``chunk_rows`` are expanded where they are. Larger counts are
    cut into chunks, which are shuffled apart before expanding, so no task
    emits more than ``chunk_rows`` copies of one row.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where((n >= 1) & (n <= chunk_rows)).select(
        *cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_x")
    )
    large = (
        df.where(n > chunk_rows)
        .select(*cols, n, F.explode(F.sequence(F.lit(0), ((n - 1) / chunk_rows).cast("long"))).alias("_chunk"))
        .repartition(F.xxhash64(*cols, "_chunk"))
        .select(
            *cols,
            F.explode(
                F.array_repeat(F.lit(0), F.least(F.lit(chunk_rows), n - F.col("_chunk") * chunk_rows).cast("int"))
            ).alias("_x"),
        )
    )
    return small.unionByName(large).drop("_x")


def bag_changes(before: DataFrame, after: DataFrame, change_col: str = "_change_type") -> DataFrame:
    """Rows to delete from and insert into ``before`` to obtain ``after``.

    A row held k times before and m times after yields k-m 'delete' copies or
    m-k 'insert' copies; a changed row is one delete plus one insert.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(-1).alias("_d")).unionByName(after.select(*cols, F.lit(1).alias("_d")))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    changes = net.select(
        *cols,
        F.when(F.col("_net") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias(change_col),
        F.abs(F.col("_net")).alias("_n"),
    )
    return replicate(changes, "_n")


def apply_bag_changes(base: DataFrame, changes: DataFrame, change_col: str = "_change_type") -> DataFrame:
    """``base`` plus inserted copies minus deleted copies.

    Fails at run time (via ``raise_error``) when a delete asks for more copies
    of a row than ``base`` holds, instead of silently ignoring it.
    """
    cols = base.columns
    sign = F.when(F.col(change_col) == "insert", F.lit(1)).when(F.col(change_col) == "delete", F.lit(-1))
    tagged = base.select(*cols, F.lit(1).alias("_d")).unionByName(
        changes.select(*cols, F.coalesce(sign, F.raise_error(F.lit("unknown change type"))).alias("_d"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_n"))
    checked = net.withColumn(
        "_n",
        F.when(F.col("_n") < 0, F.raise_error(F.lit("a delete removes a row the table does not hold"))).otherwise(
            F.col("_n")
        ),
    )
    return replicate(checked, "_n")


def compare_bags(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``equal`` (same rows, equally often), ``left_rows`` and ``right_rows``."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_row.agg(
        (F.count_if(F.col("_l") != F.col("_r")) == 0).alias("equal"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
    )
