"""The run log that loads keep in their database.

Every load is one run: an entry when it begins and one when it ends, so a load
that is killed leaves an open run behind. Entries are only ever appended, which
lets loads run side by side. The view ``load_runs`` gives one row per run, and
``load_events`` tells what happened to each table; both have the columns of the
landed logs of those names, so the reports of ``tripmart.plans.runlog`` read
either.
"""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import catalog

RUNS, RUN_ENTRIES, EVENTS = "load_runs", "load_run_entries", "load_events"
RUN_COLUMNS = (
    "run_id bigint, flow_id string, started_at timestamp, ended_at timestamp, state string, "
    "full_refresh boolean, cause string, refresh_tables array<string>"
)
EVENT_COLUMNS = (
    "event_id bigint, run_id bigint, flow_id string, ts timestamp, level string, event_type string, "
    "table_name string, message string, rows_written bigint"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _new_id() -> int:
    """Larger for later calls; calls within one microsecond differ by chance."""
    return int(_now().timestamp() * 1_000_000) * 1000 + random.randrange(1000)


class LoadRun:
    """What one load did; its events are written when it ends."""

    def __init__(self, flow_id: str):
        self.run_id, self.flow_id, self.started_at = _new_id(), flow_id, _now()
        self.events: list[tuple] = []

    def log(self, level: str, event_type: str, message: str, table: str | None = None, rows: int | None = None) -> None:
        event_id = self.run_id + len(self.events)
        self.events.append((event_id, self.run_id, self.flow_id, _now(), level, event_type, table, message, rows))

    @contextmanager
    def writing(self, table: str) -> Iterator[list[int]]:
        """Log one table's write; the block appends the row counts that it wrote."""
        self.log("INFO", "flow_progress", f"Flow '{table}' is RUNNING.", table)
        rows: list[int] = []
        try:
            yield rows
        except Exception as error:
            self.log("ERROR", "flow_progress", f"Flow '{table}' has FAILED.\n{error}", table)
            raise
        self.log("METRICS", "flow_progress", f"Flow '{table}' has COMPLETED.", table, sum(rows))


def _append(spark: SparkSession, database: str | None, name: str, columns: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, columns).coalesce(1).write.insertInto(catalog.qualified(database, name))


def ensure_run_log(spark: SparkSession, database: str | None) -> None:
    """Create the log's tables and view unless they exist."""
    if catalog.table_exists(spark, database, RUNS):
        return
    for name, columns in ((RUN_ENTRIES, RUN_COLUMNS), (EVENTS, EVENT_COLUMNS)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.qualified(database, name)} ({columns}) USING parquet")
    # The entry that closes a run is greater than the one that opens it, whose end is null.
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {catalog.qualified(database, RUNS)} AS
        SELECT run_id, flow_id, started_at, last.ended_at, last.state, full_refresh, cause, refresh_tables
        FROM (
          SELECT run_id, flow_id, started_at, full_refresh, cause, refresh_tables, max(struct(ended_at, state)) AS last
          FROM {catalog.qualified(database, RUN_ENTRIES)}
          GROUP BY run_id, flow_id, started_at, full_refresh, cause, refresh_tables
        )""")


def flow_of(spark: SparkSession, database: str | None) -> str:
    """The id that all loads into one database share."""
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{home.locationUri}#{home.name}"))


@contextmanager
def recorded_run(
    spark: SparkSession,
    database: str | None,
    tables: Iterable[str] | None = None,
    full_refresh: bool = False,
    cause: str = "USER_ACTION",
) -> Iterator[LoadRun]:
    """Record the block as one run; ``tables`` are those it was asked to load, None if it was not asked for any."""
    ensure_run_log(spark, database)
    run = LoadRun(flow_of(spark, database))
    asked = None if tables is None else sorted(tables)

    def entry(ended_at: dt.datetime | None, state: str) -> None:
        row = (run.run_id, run.flow_id, run.started_at, ended_at, state, full_refresh, cause, asked)
        _append(spark, database, RUN_ENTRIES, RUN_COLUMNS, [row])

    entry(None, "RUNNING")
    run.log("INFO", "create_update", f"Update {run.run_id} started by {cause.lower().replace('_', ' ')}")
    state, level = "FAILED", "ERROR"
    try:
        yield run
        state, level = "COMPLETED", "INFO"
    finally:
        run.log(level, "update_progress", f"Update {run.run_id} is {state}.")
        _append(spark, database, EVENTS, EVENT_COLUMNS, run.events)
        entry(_now(), state)


def read_load_runs(spark: SparkSession, database: str | None) -> DataFrame:
    """One row per load into ``database``, in the columns of a landed run log."""
    ensure_run_log(spark, database)
    return spark.table(catalog.qualified(database, RUNS))


def read_load_events(spark: SparkSession, database: str | None) -> DataFrame:
    """What happened to each table during those loads, in the columns of a landed event log."""
    ensure_run_log(spark, database)
    return spark.table(catalog.qualified(database, EVENTS))
