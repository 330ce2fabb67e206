"""Reports over the load run log (``load_runs``) and its event log (``load_events``).

Events may be delivered twice (identical rows) and out of time order, so
every report counts an event once per ``event_id`` and picks "latest" rows
by time with an explicit tie-break instead of by arrival. "Latest" is an
arg-max aggregate, never a sort of a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import first_line, seconds_between
from tripmart.operators.ranking import max_by_struct
from tripmart.operators.records import latest_records, rows_with_key
from tripmart.operators.sequence import with_next
from tripmart.sources.landed import read_events, read_runs

RUN_COLUMNS = ("run_id", "flow_id", "started_at", "ended_at", "state", "full_refresh", "cause", "refresh_tables")


def dedup_events(events: DataFrame) -> DataFrame:
    """Each event once; re-deliveries are identical rows sharing an ``event_id``."""
    return events.dropDuplicates(["event_id"])


def busiest_flow(runs: DataFrame) -> DataFrame:
    """One-row frame: the flow with most runs, ties to the smallest id."""
    return (
        runs.groupBy("flow_id")
        .agg(F.count(F.lit(1)).alias("runs"))
        .orderBy(F.col("runs").desc(), F.col("flow_id").asc())
        .limit(1)
        .select("flow_id")
    )


def _runs_of(runs: DataFrame, flow_id: str | None) -> DataFrame:
    if flow_id is not None:
        return rows_with_key(runs, "flow_id", flow_id)
    # A one-row frame is safe to broadcast; the semi join keeps the run log's columns.
    return runs.join(F.broadcast(busiest_flow(runs)), "flow_id", "left_semi")


def run_status_lookup(runs: DataFrame, flow_id: str | None = None) -> DataFrame:
    """Every run of one flow, all columns; by default the flow with most runs."""
    return _runs_of(runs, flow_id).select(*RUN_COLUMNS)


def latest_run(runs: DataFrame, flow_id: str | None = None, n: int = 1) -> DataFrame:
    """The ``n`` newest runs of a flow by start time; equal start times put the larger run id first."""
    return latest_records(_runs_of(runs, flow_id).select(*RUN_COLUMNS), "started_at", "run_id", n)


def run_durations(runs: DataFrame) -> DataFrame:
    """Run counts and run-time statistics in seconds per flow and state."""
    secs = F.when(F.col("ended_at").isNotNull(), seconds_between("started_at", "ended_at"))
    return runs.groupBy("flow_id", "state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("ended_at").alias("closed_runs"),
        F.avg(secs).alias("avg_seconds"),
        F.min(secs).alias("min_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def failed_run_errors(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Error events with a table name from failed runs, with the message's first line."""
    failed = runs.where(F.col("state") == "FAILED").select("run_id", "started_at")
    errors = (
        events.where((F.col("level") == "ERROR") & F.col("table_name").isNotNull())
        .select("event_id", "run_id", "flow_id", "table_name", "ts", first_line("message").alias("error_line"))
        .distinct()  # re-deliveries are identical rows
    )
    return errors.join(failed, "run_id", "inner").select(
        "event_id", "run_id", "flow_id", "table_name", "started_at", "ts", "error_line"
    )


def table_refresh_history(events: DataFrame) -> DataFrame:
    """Per written table: writes, last write time, rows of that write, rows over all writes."""
    writes = (
        events.where((F.col("level") == "METRICS") & F.col("table_name").isNotNull() & F.col("rows_written").isNotNull())
        .select("event_id", "table_name", "ts", "rows_written")
        .distinct()  # re-deliveries are identical rows
    )
    return (
        writes.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            max_by_struct(F.col("ts"), F.col("event_id"), F.col("rows_written")).alias("last"),
            F.sum("rows_written").alias("total_rows_written"),
        )
        .select(
            "table_name",
            "writes",
            F.col("last.ts").alias("last_written_at"),
            F.col("last.rows_written").alias("last_rows_written"),
            "total_rows_written",
        )
    )


def open_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Runs never closed, with how many events they logged and when the last one was."""
    still_open = runs.where(F.col("ended_at").isNull()).select("run_id", "flow_id", "started_at", "state")
    theirs = events.select("run_id", "event_id", "ts").join(still_open.select("run_id"), "run_id", "left_semi")
    per_run = theirs.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_event_at"))
    return still_open.join(per_run, "run_id", "left").select(
        "run_id",
        "flow_id",
        "started_at",
        "state",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        "last_event_at",
    )


def retry_after_failure(runs: DataFrame) -> DataFrame:
    """For every failed run, the next run of the same flow (by start time, then id) and how it ended.

    One flow holds most runs, so the successor is found per (flow, start day)
    with a small per-day summary bridging the days (see
    ``tripmart.operators.sequence``) instead of one window over the flow.
    """
    nxt = with_next(
        runs.select("run_id", "flow_id", "started_at", "state"),
        keys=["flow_id"],
        order=["started_at", "run_id"],
        carry=["run_id", "state", "started_at"],
        bucket=F.date_trunc("day", F.col("started_at")),
    )
    return nxt.where(F.col("state") == "FAILED").select(
        "run_id",
        "flow_id",
        "started_at",
        "next_run_id",
        "next_state",
        "next_started_at",
        F.when(F.col("next_started_at").isNotNull(), seconds_between("started_at", "next_started_at")).alias(
            "gap_seconds"
        ),
    )


def _is_attempt(message: Column) -> Column:
    return message.endswith("is RUNNING.")


def error_rate_by_table(events: DataFrame) -> DataFrame:
    """Load attempts, failures and failure rate per table over all runs."""
    progress = (
        events.where(F.col("table_name").isNotNull() & (F.col("event_type") == "flow_progress"))
        .select("event_id", "table_name", "level", _is_attempt(F.col("message")).alias("attempt"))
        .distinct()  # re-deliveries are identical rows
    )
    return (
        progress.groupBy("table_name")
        .agg(
            F.count_if("attempt").alias("attempts"),
            F.count_if(F.col("level") == "ERROR").alias("failures"),
        )
        .where(F.col("attempts") > 0)
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def load_events_by_table(events: DataFrame, table_name: str = "silver_unified_trips") -> DataFrame:
    """Every event of one table across all runs, each once, with all columns."""
    return events.where(F.col("table_name") == table_name).distinct()


def load_events_by_table_job(
    spark: SparkSession, root: str, table_name: str = "silver_unified_trips"
) -> DataFrame:
    return load_events_by_table(read_events(spark, root), table_name)


def run_status_lookup_job(spark: SparkSession, root: str, flow_id: str | None = None) -> DataFrame:
    return run_status_lookup(read_runs(spark, root), flow_id)


def latest_run_job(spark: SparkSession, root: str, flow_id: str | None = None, n: int = 1) -> DataFrame:
    return latest_run(read_runs(spark, root), flow_id, n)


def run_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return run_durations(read_runs(spark, root))


def event_log_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_events(read_events(spark, root))


def failed_run_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_run_errors(read_runs(spark, root), read_events(spark, root))


def table_refresh_history_job(spark: SparkSession, root: str) -> DataFrame:
    return table_refresh_history(read_events(spark, root))


def open_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return open_runs(read_runs(spark, root), read_events(spark, root))


def retry_after_failure_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_after_failure(read_runs(spark, root))


def error_rate_by_table_job(spark: SparkSession, root: str) -> DataFrame:
    return error_rate_by_table(read_events(spark, root))


_BUSIEST_FLOW_CTE = """
WITH busiest AS (
  SELECT flow_id FROM load_runs GROUP BY flow_id ORDER BY COUNT(*) DESC, flow_id ASC LIMIT 1
)
"""

# Reference SQL: all runs of the flow with most runs.
RUN_STATUS_LOOKUP_SQL = _BUSIEST_FLOW_CTE + """
SELECT r.* FROM load_runs r WHERE r.flow_id IN (SELECT flow_id FROM busiest)
"""

# Reference SQL: newest run of the flow with most runs.
LATEST_RUN_SQL = _BUSIEST_FLOW_CTE + """
SELECT r.* FROM load_runs r WHERE r.flow_id IN (SELECT flow_id FROM busiest)
ORDER BY started_at DESC, run_id DESC LIMIT 1
"""

# Reference SQL: run-time statistics per flow and state.
RUN_DURATIONS_SQL = """
SELECT flow_id, state, COUNT(*) AS runs, COUNT(ended_at) AS closed_runs,
       AVG(epoch(ended_at) - epoch(started_at)) AS avg_seconds,
       MIN(epoch(ended_at) - epoch(started_at)) AS min_seconds,
       MAX(epoch(ended_at) - epoch(started_at)) AS max_seconds
FROM load_runs GROUP BY 1, 2
"""

_EVENTS_ONCE_CTE = """
WITH events AS (SELECT DISTINCT * FROM load_events)
"""

# Reference SQL: the event log with re-deliveries removed.
EVENT_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM load_events"

# Reference SQL: error events of failed runs with the first message line.
FAILED_RUN_ERRORS_SQL = _EVENTS_ONCE_CTE + """
SELECT e.event_id, e.run_id, e.flow_id, e.table_name, r.started_at, e.ts,
       split_part(e.message, chr(10), 1) AS error_line
FROM events e JOIN load_runs r ON r.run_id = e.run_id
WHERE e.level = 'ERROR' AND e.table_name IS NOT NULL AND r.state = 'FAILED'
"""

# Reference SQL: write history per table.
TABLE_REFRESH_HISTORY_SQL = _EVENTS_ONCE_CTE + """
, writes AS (
  SELECT * FROM events WHERE level = 'METRICS' AND table_name IS NOT NULL AND rows_written IS NOT NULL
)
SELECT table_name, COUNT(*) AS writes, MAX(ts) AS last_written_at,
       arg_max(rows_written, (ts, event_id)) AS last_rows_written,
       SUM(rows_written) AS total_rows_written
FROM writes GROUP BY table_name
"""

# Reference SQL: runs never closed, with their event counts.
OPEN_RUNS_SQL = _EVENTS_ONCE_CTE + """
SELECT r.run_id, r.flow_id, r.started_at, r.state,
       (SELECT COUNT(*) FROM events e WHERE e.run_id = r.run_id) AS events,
       (SELECT MAX(ts) FROM events e WHERE e.run_id = r.run_id) AS last_event_at
FROM load_runs r WHERE r.ended_at IS NULL
"""

# Reference SQL: the run after each failed run of the same flow.
RETRY_AFTER_FAILURE_SQL = """
WITH ordered AS (
  SELECT run_id, flow_id, started_at, state,
         LEAD(run_id) OVER w AS next_run_id, LEAD(state) OVER w AS next_state,
         LEAD(started_at) OVER w AS next_started_at
  FROM load_runs WINDOW w AS (PARTITION BY flow_id ORDER BY started_at, run_id)
)
SELECT run_id, flow_id, started_at, next_run_id, next_state, next_started_at,
       epoch(next_started_at) - epoch(started_at) AS gap_seconds
FROM ordered WHERE state = 'FAILED'
"""

# Reference SQL: failure rate per table.
ERROR_RATE_BY_TABLE_SQL = _EVENTS_ONCE_CTE + """
SELECT table_name,
       COUNT(*) FILTER (WHERE ends_with(message, 'is RUNNING.')) AS attempts,
       COUNT(*) FILTER (WHERE level = 'ERROR') AS failures,
       (COUNT(*) FILTER (WHERE level = 'ERROR'))::DOUBLE
         / (COUNT(*) FILTER (WHERE ends_with(message, 'is RUNNING.'))) AS failure_rate
FROM events WHERE table_name IS NOT NULL AND event_type = 'flow_progress'
GROUP BY table_name HAVING COUNT(*) FILTER (WHERE ends_with(message, 'is RUNNING.')) > 0
"""

# Reference SQL: the unified table's events across runs.
LOAD_EVENTS_BY_TABLE_SQL = "SELECT DISTINCT * FROM load_events WHERE table_name = 'silver_unified_trips'"
