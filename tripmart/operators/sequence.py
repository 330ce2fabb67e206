"""The next row in order within a key, without gathering a hot key in one task.

A window ``lead`` partitioned by the key alone sends every row of a key to
one task; when one key holds most rows that task does most of the work.
Here rows are first cut into (key, bucket) groups, where the bucket is a
coarse function of the ordering (for example the day of a timestamp), and
``lead`` runs per group. The last row of each group takes as its successor
the first row of the next non-empty bucket of the same key, found in a
per-bucket summary with one row per (key, bucket). The result equals a
``lead`` over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each ``c`` in ``carry``, taken from the following row.

    ``order`` must be a total order within a key (add a unique tie-break) and
    ``bucket`` must not decrease along it. Keys must not be NULL.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    cols = df.columns
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner = b.select(
        *cols,
        "_bucket",
        *[F.lead(c).over(within).alias(f"_in_{c}") for c in carry],
        F.lead(F.lit(True)).over(within).isNull().alias("_last"),
    )
    first = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)],
    )
    firsts = b.groupBy(*keys, "_bucket").agg(F.min(first).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    successors = firsts.select(*keys, "_bucket", F.lead("_first").over(across).alias("_succ"))
    joined = inner.join(successors, [*keys, "_bucket"], "left")
    return joined.select(
        *cols,
        *[
            F.when(F.col("_last"), F.col(f"_succ._c{i}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
            for i, c in enumerate(carry)
        ],
    )
