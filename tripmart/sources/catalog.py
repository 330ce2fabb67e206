"""Catalog sinks: raw tables, the partitioned unified table, and their metadata.

Every write goes to a new folder first. Only when it has finished is the table
or partition pointed at it, so a write that is stopped changes nothing that
readers see, and its leftover files are never in the way of the next one. The
folders that a write supersedes stay until their owner removes them; readers
that began before the switch can finish on them.

The unified table is a Parquet table partitioned by ``trip_category`` and
``source_month``: a filter on either prunes whole folders, and a month is
replaced without touching any other partition. A partition in the catalog
stands for a finished write.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import LAYOUT_COLUMNS, MAPPED_COLUMNS, TABLE_PROPERTIES, UNIFIED_SCHEMA, UNIFIED_TABLE

_RAW_NAME = re.compile(r"bronze_(.+)_(\d{4})_(\d{2})")


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_table_metadata(
    spark: SparkSession, table: str, comment: str, properties: Mapping[str, str] = TABLE_PROPERTIES
) -> None:
    """Set a table's comment and properties (a rewrite with ``saveAsTable`` drops both)."""
    spark.sql(f"COMMENT ON TABLE {table} IS {_quote(comment)}")
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table by bare (``t``) or qualified (``db.t``) name."""
    return spark.table(qualified(database, name) if database else name)


def count_table_rows(spark: SparkSession, names: list[str], database: str | None = None) -> DataFrame:
    """``COUNT(*)`` of each named table in one result (one job, one small aggregate per table)."""
    parts = [
        read_catalog_table(spark, n, database).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_exists(spark: SparkSession, database: str | None, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}" if database else name)


def write_rows(df: DataFrame, folder: str) -> int:
    """Write ``df`` to a new folder; returns how many rows it had, counted while they were written."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return written.get["rows"]


def store_table(df: DataFrame, database: str | None, name: str) -> str:
    """Store ``df`` as table ``name``; a table of that name is replaced once all rows are written."""
    folder = _folder_beside_tables(df.sparkSession, database, name)
    df.write.parquet(folder)
    return point_table(df, database, name, folder)


def _folder_beside_tables(spark: SparkSession, database: str | None, name: str) -> str:
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def point_table(df: DataFrame, database: str | None, name: str, folder: str) -> str:
    """Let table ``name`` hold the rows of ``df``, which were written to ``folder``."""
    spark, table = df.sparkSession, qualified(database, name)
    if table_exists(spark, database, name) and spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(folder)}")  # readers always find a table
        spark.catalog.refreshTable(table)
    else:
        drop_table(spark, database, name)
        spark.catalog.createTable(table, path=folder, source="parquet")
    return table


def store_partitioned(df: DataFrame, database: str | None, name: str, by: list[str]) -> str:
    """Store ``df`` as table ``name`` with a folder for each value of the columns ``by``.

    A table of that name is replaced once all rows are written and listed.
    """
    spark = df.sparkSession
    folder = _folder_beside_tables(spark, database, name)
    df.write.partitionBy(*by).parquet(folder)
    staged = qualified(database, f"{name}_{uuid.uuid4().hex}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {staged} ({cols}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION {_quote(folder)}")
    spark.sql(f"ALTER TABLE {staged} RECOVER PARTITIONS")
    drop_table(spark, database, name)
    spark.sql(f"ALTER TABLE {staged} RENAME TO {qualified(database, name)}")
    return qualified(database, name)


def write_raw_table(df: DataFrame, database: str | None, name: str, comment: str) -> int:
    """Store ``df`` unchanged (its own columns and types) as table ``name``, replacing it; returns its rows."""
    folder = _folder_beside_tables(df.sparkSession, database, name)
    rows = write_rows(df, folder)
    set_table_metadata(df.sparkSession, point_table(df, database, name, folder), comment)
    return rows


LOADED_VERSION = "loaded_version"


def note_version(spark: SparkSession, database: str | None, name: str, version: str) -> None:
    """Remember with a raw table which version of its file both it and the unified table hold."""
    spark.sql(f"ALTER TABLE {qualified(database, name)} SET TBLPROPERTIES ({_quote(LOADED_VERSION)} = {_quote(version)})")


def noted_version(spark: SparkSession, database: str | None, name: str) -> str | None:
    properties = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {qualified(database, name)}").collect()))
    return properties.get(LOADED_VERSION)


def raw_tables(spark: SparkSession, database: str | None) -> list[tuple[str, str, str]]:
    """(table name, feed name, yyyy-MM) of every raw feed-month table in ``database``.

    Catalogs may return names in lower case, whatever they were written in.
    """
    out = []
    for t in spark.catalog.listTables(database) if database else spark.catalog.listTables():
        m = _RAW_NAME.fullmatch(t.name)
        if m and not t.isTemporary:
            out.append((t.name, m.group(1), f"{m.group(2)}-{m.group(3)}"))
    return sorted(out)


def drop_table(spark: SparkSession, database: str | None, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")


UNIFIED_COMMENT = "Trips of all feeds in one layout, tagged with feed and file month; nothing cleaned"


def ensure_unified_table(spark: SparkSession, database: str | None, name: str = UNIFIED_TABLE) -> str:
    """Create the partitioned unified table with its declared types unless it exists."""
    table = qualified(database, name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in UNIFIED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(LAYOUT_COLUMNS)}) COMMENT {_quote(UNIFIED_COMMENT)}"
    )
    set_table_metadata(spark, table, UNIFIED_COMMENT)
    return table


def _partition(category: str, month: str) -> str:
    return f"PARTITION (trip_category = {_quote(category)}, source_month = {_quote(month)})"


def table_folder(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]


def _new_folder(spark: SparkSession, table: str) -> str:
    """A fresh folder under a table's own, which Spark removes with the table."""
    return f"{table_folder(spark, table).rstrip('/')}/write-{uuid.uuid4().hex}"


def point_partition(spark: SparkSession, table: str, category: str, month: str, folder: str) -> None:
    """Let one (category, month) partition of the unified table hold the rows written to ``folder``."""
    part = _partition(category, month)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION {_quote(folder)}")
    spark.sql(f"ALTER TABLE {table} {part} SET LOCATION {_quote(folder)}")


def write_partitions(df: DataFrame, table: str) -> list[tuple[str, str, str]]:
    """Write unified rows beside the table's partitions; returns (category, month, folder) of each written.

    Readers of the table see the rows only after ``point_partition``. The
    rebalance hint lets adaptive execution cut each (category, month) into
    evenly sized write tasks instead of one task per partition or a small
    file per task and partition.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, table)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in UNIFIED_SCHEMA.fields])
    rows.hint("rebalance", *[F.col(c) for c in LAYOUT_COLUMNS]).write.partitionBy(*LAYOUT_COLUMNS).parquet(folder)
    # One row per partition, from a listing; no data is read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    parts = files.select(F.regexp_extract("path", "^(.*)/[^/]+$", 1)).distinct().collect()
    return [(*(unquote(key.split("=", 1)[1]) for key in part.split("/")[-2:]), part) for (part,) in parts]


def overwrite_unified(df: DataFrame, table: str) -> None:
    """Replace the whole unified table with ``df`` (seven unified columns)."""
    spark = df.sparkSession
    written, present = write_partitions(df, table), partitions(spark, table)
    new = [f"{_partition(c, m)} LOCATION {_quote(folder)}" for c, m, folder in written if (c, m) not in present]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    for category, month, folder in written:
        if (category, month) in present:
            point_partition(spark, table, category, month, folder)
    for category, month in sorted(present - {w[:2] for w in written}):
        drop_partition(spark, table, category, month)


def overwrite_partition(df: DataFrame, table: str, category: str, month: str) -> int:
    """Replace one (category, month) partition of the unified table with ``df``'s mapped columns; returns its rows.

    No shuffle is added: each task of ``df`` writes its rows into the one
    target partition, so files come out about as large as the input splits.
    Different partitions can be written at the same time.
    """
    spark = df.sparkSession
    folder = f"{_new_folder(spark, table)}/trip_category={category}/source_month={month}"
    rows = write_rows(df.select(*[F.col(c).cast(UNIFIED_SCHEMA[c].dataType) for c in MAPPED_COLUMNS]), folder)
    point_partition(spark, table, category, month, folder)
    return rows


def drop_partition(spark: SparkSession, table: str, category: str, month: str) -> None:
    """Remove one (category, month) partition of a unified table this library writes."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition(category, month)}")


def partitions(spark: SparkSession, table: str) -> set[tuple[str, str]]:
    """(category, month) partitions registered for the unified table (catalog metadata only)."""
    out = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        out.add((spec["trip_category"], spec["source_month"]))
    return out


def partition_folders(spark: SparkSession, table: str) -> dict[tuple[str, str], str]:
    """Where each partition's rows are. Every write has its own folder, so an equal folder means equal rows."""
    out = {}
    for part in partitions(spark, table):
        about = spark.sql(f"DESCRIBE FORMATTED {table} {_partition(*part)}").where("col_name = 'Location'")
        out[part] = about.first()["data_type"]
    return out
