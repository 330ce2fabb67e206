"""Each load run's current status, maintained from the event log read as a stream.

Re-delivered events are recognised by ``event_id``. The stream groups events
by (run id, event id) in update mode: a streaming aggregation combines
copies map-side before its shuffle, so even an event delivered a vast number
of times costs one row per task. Each updated key carries the first and the
latest micro-batch time at which it was seen; it is new exactly when the two
are equal, and only new events enter the per-run figures. Each micro-batch
writes its per-run partial figures to its own folder; reading folds all
partials together. First and last event time and the latest state are
order-insensitive (the latest state is an arg-max on (ts, event_id)), so
arrival order changes nothing, and no watermark is set, so no event is ever
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.workspace import new_work_dir
from tripmart.streaming.results import write_batch


def _reported_state():
    """STATE from a message reading 'Update <run_id> is <STATE>.'; empty when it reads otherwise."""
    return F.regexp_extract("message", r"^Update \S+ is ([A-Z_]+)\.$", 1)


def _per_run(events: DataFrame) -> DataFrame:
    """Per-run figures of events that are each counted once and carry the state they report."""
    update = F.when(F.col("event_type") == "update_progress", F.struct("ts", "event_id", "state"))
    return events.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.min("ts").alias("first_event_at"),
        F.max("ts").alias("last_event_at"),
        F.max(update).alias("latest_update"),
    )


def _finish(per_run: DataFrame) -> DataFrame:
    return per_run.select(
        "run_id",
        "events",
        "errors",
        "first_event_at",
        "last_event_at",
        F.nullif(F.col("latest_update.state"), F.lit("")).alias("final_state"),
    )


def run_status(events: DataFrame) -> DataFrame:
    """Per run: distinct events, errors, first and last event time, latest reported state (batch)."""
    return _finish(_per_run(events.withColumn("state", _reported_state()).dropDuplicates(["event_id"])))


def _keyed_events(events: DataFrame) -> DataFrame:
    """One row per (run, event) seen in a micro-batch, with the first and latest batch time it was seen.

    Of an event's message only the state it reports is kept.
    """
    stamped = events.select(
        "run_id", "event_id", "ts", "level", "event_type",
        _reported_state().alias("state"),
        F.current_timestamp().alias("_seen"),  # the micro-batch's time
    )
    return stamped.groupBy("run_id", "event_id").agg(
        F.first("ts").alias("ts"),
        F.first("level").alias("level"),
        F.first("event_type").alias("event_type"),
        F.first("state").alias("state"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def update_run_status(
    spark: SparkSession,
    events_folder: str,
    result_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold newly arrived event files into the per-run status, then stop."""
    folder = events_folder.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{file_glob}").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob in the path matches single files and folders of part files alike; braces make one of a plain name.
    pattern = file_glob if any(c in file_glob for c in "*?[{") else f"{{{file_glob}}}"
    events = reader.parquet(f"{folder}/{pattern}")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        write_batch(_per_run(new), batch_id, result_path)

    query = (
        _keyed_events(events)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_run_status(spark: SparkSession, result_path: str) -> DataFrame:
    """The current status of every run: all micro-batches' partial figures folded together."""
    partials = spark.read.parquet(result_path)
    folded = partials.groupBy("run_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        F.max("latest_update").alias("latest_update"),
    )
    return _finish(folded)


def run_status_stream_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the status stream over the landed event log under ``root`` and return the result."""
    work = work or new_work_dir(spark, "run-status")
    update_run_status(spark, root, f"{work}/status", f"{work}/checkpoint", file_glob="load_events.parquet")
    return read_run_status(spark, f"{work}/status")


# Reference SQL: per-run status from the event log.
RUN_STATUS_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM load_events)
SELECT run_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE level = 'ERROR') AS errors,
       MIN(ts) AS first_event_at, MAX(ts) AS last_event_at,
       NULLIF(regexp_extract(arg_max(CASE WHEN event_type = 'update_progress' THEN message END,
                                     CASE WHEN event_type = 'update_progress' THEN (ts, event_id) END),
                             '^Update \S+ is ([A-Z_]+)\.$', 1), '') AS final_state
FROM events GROUP BY run_id
"""
