"""What earlier loads left in a database's storage.

Every write goes to a new folder, and folders that no table reads any more stay
until their owner removes them. This lists them; nothing is deleted here.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import catalog

FOLDER_COLUMNS = "folder string, table_name string, data_files bigint, bytes bigint"


def _data_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Path and size of every Parquet file in ``folder`` and below, those of unfinished writes included.

    Spark's own listings pass over unfinished writes, so the file system is asked.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return
    listing = system.listFiles(path, True)
    while listing.hasNext():
        status = listing.next()
        found = status.getPath().toUri().getPath()
        if found.endswith(".parquet"):
            yield found, status.getLen()


def _parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def superseded_folders(spark: SparkSession, database: str | None) -> DataFrame:
    """The folders in a database's storage that hold data which none of its tables reads, with their size.

    No listed folder lies within another, and a table's own folder is never
    listed. What a stopped load left behind counts as well, so run this while
    no load is under way: its unfinished folders would be listed too. Only
    file listings are read.
    """
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    root = unquote(urlparse(home).path)
    kept = {root}  # folders that must stay: those that tables read or own, and all above them
    tables = [t for t in spark.catalog.listTables(database) if t.tableType != "VIEW" and not t.isTemporary]
    for t in tables:
        name = catalog.qualified(database, t.name)
        spark.catalog.refreshTable(name)
        used = {_parent(unquote(urlparse(file).path)) for file in spark.table(name).inputFiles()}
        used.add(unquote(urlparse(catalog.table_folder(spark, name)).path).rstrip("/"))
        for folder in used:
            while folder.startswith(f"{root}/") and folder not in kept:
                kept.add(folder)
                folder = _parent(folder)
    files, sizes = Counter(), Counter()
    for file, size in _data_files(spark, home):
        folder = _parent(file)
        if folder in kept:
            continue
        while _parent(folder) not in kept:
            folder = _parent(folder)
        files[folder] += 1
        sizes[folder] += size
    scheme = home[: len(home) - len(urlparse(home).path)]
    written_for = {f: re.sub(r"-[0-9a-f]{32}$", "", f[len(root) + 1 :].split("/")[0]) for f in files}
    return spark.createDataFrame([(scheme + f, written_for[f], files[f], sizes[f]) for f in sorted(files)], FOLDER_COLUMNS)
