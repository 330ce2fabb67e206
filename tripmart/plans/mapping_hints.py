"""Finding which columns of an unknown feed fill the unified table, by their values.

A column is summed up by evenly spaced quantiles, and two columns differ by the
largest gap between the distributions these stand for. Times are judged in
pairs: a trip's pickup and drop-off lie as far apart as those of known trips.
All summaries of a feed come from one pass; names play no part.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import GREEN, HVFHV, MAPPED_COLUMNS, SOURCE_FILE, UNIFIED_SCHEMA, YELLOW, feed
from tripmart.operators.conform import conform_landed
from tripmart.sources.landed import read_feed

QUANTILES = 200
FIT = 0.4
"""The largest difference at which a column still fits."""

_TIMES = (T.TimestampType, T.TimestampNTZType)
_PICKUP, _DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
HINT_COLUMNS = "trip_category string, unified_column string, source_column string"

Summary = tuple[float, bool, list[float]]
"""Share of nulls, whether all values are whole numbers, and quantiles."""


def summarise_values(df: DataFrame) -> dict[tuple[str, ...], Summary]:
    """A summary of each number column, and of the seconds from one time column to another for all pairs.

    Keys hold one column name, or two. Columns and pairs without a value are left out.
    """
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, _TIMES)]
    values: dict[tuple[str, ...], Column] = {
        (f.name,): F.col(f"`{f.name}`").cast("double") for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
    }
    for a, b in permutations(times, 2):
        values[a, b] = F.timestamp_diff("SECOND", F.col(f"`{a}`"), F.col(f"`{b}`")).cast("double")
    if not values:
        return {}
    steps = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    facts = [
        F.struct(F.count(v).alias("known"), F.count_if(v != F.floor(v)).alias("broken"), F.percentile_approx(v, steps).alias("quantiles"))
        for v in values.values()
    ]
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*facts).alias("facts")).first()
    return {
        key: (1 - fact.known / row.rows, fact.broken == 0, fact.quantiles) for key, fact in zip(values, row.facts) if fact.known
    }


def difference(a: Summary, b: Summary) -> float:
    """The largest gap between two distributions, plus the difference of their null shares; infinite if only one is of whole numbers."""
    if a[1] != b[1]:
        return float("inf")
    gap = max(abs(bisect_right(a[2], x) - bisect_right(b[2], x)) for x in {*a[2], *b[2]}) / QUANTILES
    return gap + abs(a[0] - b[0])


def suggest_mapping(known: DataFrame, unknown: DataFrame) -> dict[str, str | None]:
    """The column of ``unknown`` that fits each mapped unified column of ``known``, or None.

    The closest match is settled first, and no column is suggested twice. Of
    equally close ones, values decide, so neither names nor the order of
    columns or rows matter.
    """
    have, found = summarise_values(known), summarise_values(unknown)
    numbers = [(c,) for c in MAPPED_COLUMNS if not isinstance(UNIFIED_SCHEMA[c].dataType, _TIMES)]
    wanted = [key for key in (*numbers, (_PICKUP, _DROPOFF)) if key in have]
    matches = sorted(
        ((difference(have[key], summary), summary, key, columns) for key in wanted for columns, summary in found.items() if len(columns) == len(key)),
        key=lambda match: match[:3],
    )
    out: dict[str, str | None] = dict.fromkeys(MAPPED_COLUMNS)
    for gap, _, key, columns in matches:
        if gap <= FIT and out[key[0]] is None and not set(columns) & set(out.values()):
            out.update(zip(key, columns))
    return out


def suggest_feed_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggest the mappings of the green and the high-volume feed from the yellow trips, their column names hidden."""
    known = conform_landed(read_feed(spark, root, YELLOW), YELLOW)
    rows = []
    for f in (feed(GREEN), feed(HVFHV)):
        trips = read_feed(spark, root, f).drop(SOURCE_FILE)
        hidden = {f"c{i}": name for i, name in enumerate(trips.columns)}
        rows += [(f.name, column, hidden.get(found)) for column, found in suggest_mapping(known, trips.toDF(*hidden)).items()]
    return spark.createDataFrame(rows, HINT_COLUMNS)
