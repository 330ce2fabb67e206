"""The feeds a database knows: the built-in ones and those added to it later.

Added feeds are rows of the table ``trip_feeds``, so that every later load
includes them without being told. The newest description of a feed holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tripmart.feeds import FEEDS, Feed
from tripmart.sources import catalog

FEED_TABLE = "trip_feeds"
FEED_COLUMNS = (
    "name string, folder string, prefix string, "
    "mapping array<struct<unified_column: string, feed_column: string>>, added_at timestamp"
)


def known_feeds(spark: SparkSession, database: str | None) -> dict[str, Feed]:
    """Built-in and added feeds by name."""
    known = {f.name: f for f in FEEDS}
    if catalog.table_exists(spark, database, FEED_TABLE):
        # One row per feed added or changed.
        for row in spark.table(catalog.qualified(database, FEED_TABLE)).orderBy("added_at").collect():
            known[row["name"]] = Feed(row["name"], row["folder"], row["prefix"], tuple(tuple(m) for m in row["mapping"]))
    return known


def remember_feed(spark: SparkSession, database: str | None, new_feed: Feed) -> None:
    """Let later loads into ``database`` include ``new_feed``; nothing is written if they already do."""
    if known_feeds(spark, database).get(new_feed.name) == new_feed:
        return
    table = catalog.qualified(database, FEED_TABLE)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({FEED_COLUMNS}) USING parquet")
    row = (new_feed.name, new_feed.folder, new_feed.prefix, list(new_feed.mapping), dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], FEED_COLUMNS).coalesce(1).write.insertInto(table)


def chosen_feeds(spark: SparkSession, database: str | None, feeds: Iterable[Feed | str] | None = None) -> list[Feed]:
    """The given feeds, names looked up among the known ones; all known feeds if none are given."""
    known = known_feeds(spark, database)
    if feeds is None:
        return list(known.values())
    chosen = []
    for f in feeds:
        if not isinstance(f, Feed) and f not in known:
            raise ValueError(f"unknown feed {f!r}; known: {sorted(known)}")
        chosen.append(f if isinstance(f, Feed) else known[f])
    return chosen
