"""Loading monthly feed files into raw tables and the unified table.

The shape of every load is the same: each monthly file becomes its own raw
table, read with its own inferred schema so that a file with a defective
layout can still be explored; the raw tables are conformed and written into
the unified table, partitioned by (category, month). Every write replaces
whole partitions (one per monthly file) and never appends, so any load can
be repeated or resumed after a stop without doubling rows. Each load is
recorded as a run (see ``tripmart.sources.run_record``).
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import UNIFIED_SCHEMA, UNIFIED_TABLE, Feed
from tripmart.operators.bags import compare_bags
from tripmart.operators.conform import conform, union_all
from tripmart.sources import catalog
from tripmart.sources.files import FeedFile, discover, expected, read_file, validate_sources
from tripmart.sources.known_feeds import chosen_feeds, known_feeds, remember_feed
from tripmart.sources.run_record import LoadRun, recorded_run

BRONZE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("trip_category", T.StringType(), False),
        T.StructField("source_month", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("column_count", T.IntegerType(), False),
    ]
)


def select_files(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
    months: Iterable[str] | None = None,
) -> list[FeedFile]:
    """The files to load: all present ones, or exactly the given months (missing ones fail on read).

    Without ``feeds``, those of every feed that ``database`` knows.
    """
    feeds = chosen_feeds(spark, database, feeds)
    present = discover(spark, root, feeds)
    if months is None:
        return present
    known = {ff: ff for ff in present}
    return [known.get(ff, ff) for ff in expected(root, feeds, sorted(set(months)))]


def asked_tables(
    feeds: Iterable[Feed | str] | None, months: Iterable[str] | None, files: Iterable[FeedFile], unified: bool = True
) -> list[str] | None:
    """The tables that a load was asked for, for its record; None if it was to take whatever there is."""
    if feeds is None and months is None:
        return None
    return [ff.table_name for ff in files] + [UNIFIED_TABLE] * unified


def land_raw(spark: SparkSession, ff: FeedFile, database: str | None) -> int:
    """Store one file unchanged as its raw table, with comment and properties; returns its rows."""
    comment = f"{ff.feed.name} trips of {ff.month}, as delivered in {ff.feed.file_name(ff.month)}"
    return catalog.write_raw_table(read_file(spark, ff), database, ff.table_name, comment)


# Files loaded at the same time. Each write is its own Spark job with its own
# folder, so they can share the cluster.
LANDING_THREADS = 4


def land_all(spark: SparkSession, files: Iterable[FeedFile], database: str | None, run: LoadRun | None = None) -> None:
    """Land several files as raw tables, a few at a time; the first failure is raised."""
    run = run or LoadRun("")

    def land(ff: FeedFile) -> None:
        with run.writing(ff.table_name) as rows:
            rows.append(land_raw(spark, ff, database))

    with ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        list(pool.map(land, files))


def write_months(
    spark: SparkSession, files: Iterable[FeedFile], database: str | None, table: str, run: LoadRun | None = None
) -> None:
    """Write the landed raw tables of ``files`` into their unified partitions, a few at a time.

    Conforming resolves every mapped column from the schemas alone, so a file
    lacking one fails the load here, before any partition is replaced. The
    version of a file is noted last, when both of its tables hold its rows.
    """

    def write(part: tuple[FeedFile, DataFrame]) -> int:
        ff, rows = part
        written = catalog.overwrite_partition(rows, table, ff.feed.name, ff.month)
        if ff.version:
            catalog.note_version(spark, database, ff.table_name, ff.version)
        return written

    with (run or LoadRun("")).writing(UNIFIED_TABLE) as rows, ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        conformed = [(ff, conformed_raw(spark, database, ff)) for ff in files]
        rows.extend(pool.map(write, conformed))


def raw_summary(spark: SparkSession, database: str | None, files: Iterable[FeedFile]) -> DataFrame:
    """Row and column counts of the raw tables of ``files`` (one small job over all of them)."""
    parts = []
    for ff in files:
        t = spark.table(catalog.qualified(database, ff.table_name))
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(ff.table_name).alias("table_name"),
                F.lit(ff.feed.name).alias("trip_category"),
                F.lit(ff.month).alias("source_month"),
                "row_count",
                F.lit(len(t.columns)).cast("int").alias("column_count"),
            )
        )
    if not parts:
        return spark.createDataFrame([], BRONZE_REPORT_SCHEMA)
    return union_all(parts)


def bronze_ingest(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Land every selected feed-month file as its own raw table; report what was written.

    A missing or non-Parquet expected file makes the job fail.
    """
    files = select_files(spark, root, database, feeds, months)
    with recorded_run(spark, database, asked_tables(feeds, months, files, unified=False)) as run:
        land_all(spark, files, database, run)
    return raw_summary(spark, database, files)


def conformed_raw(spark: SparkSession, database: str | None, ff: FeedFile) -> DataFrame:
    """One raw table in the unified layout; fails if the file lacks a mapped column."""
    return conform(spark.table(catalog.qualified(database, ff.table_name)), ff.feed, ff.month)


def build_unified(
    spark: SparkSession, database: str | None, files: Iterable[FeedFile], name: str = UNIFIED_TABLE, run: LoadRun | None = None
) -> str:
    """Make the unified table hold exactly the conformed raw tables of ``files``.

    Every monthly file belongs to exactly one (category, month) partition, so
    each raw table is written into its own partition: scan tasks write their
    rows straight into that partition and nothing is shuffled. Partitions of
    files not in ``files`` are dropped afterwards.
    Each step is an overwrite, so a rerun after a failure converges to the
    same table.
    """
    files = list(files)
    table = catalog.ensure_unified_table(spark, database, name)
    write_months(spark, files, database, table, run)
    keep = {(ff.feed.name, ff.month) for ff in files}
    for category, month in sorted(catalog.partitions(spark, table) - keep):
        catalog.drop_partition(spark, table, category, month)
    catalog.set_table_metadata(spark, table, catalog.UNIFIED_COMMENT)
    return table


def build_unified_trips(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Files to raw tables to the unified table; returns the stored unified table."""
    files = select_files(spark, root, database, feeds, months)
    with recorded_run(spark, database, asked_tables(feeds, months, files)) as run:
        land_all(spark, files, database, run)
        return spark.table(build_unified(spark, database, files, run=run))


def loaded_raw_tables(spark: SparkSession, database: str | None) -> list[tuple[str, str, str]]:
    """(table name, feed name, yyyy-MM) of every raw table, the feed spelt as it was when loaded.

    Catalogs lower-case table names. The unified table keeps the feeds'
    spelling in its partitions, and the database that of the feeds it knows.
    """
    names = [*known_feeds(spark, database)]
    if catalog.table_exists(spark, database, UNIFIED_TABLE):
        names += sorted({c for c, _ in catalog.partitions(spark, catalog.qualified(database, UNIFIED_TABLE))})
    spelt = {name.lower(): name for name in names}
    return [(table, spelt.get(name.lower(), name), month) for table, name, month in catalog.raw_tables(spark, database)]


def full_refresh(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Rebuild raw and unified tables for exactly the chosen feeds and months.

    Raw tables of files no longer selected are dropped; every selected
    partition of the unified table is overwritten and every other one dropped,
    so nothing from an earlier load survives or doubles.
    """
    files = select_files(spark, root, database, feeds, months)
    keep = {ff.table_name.lower() for ff in files}
    with recorded_run(spark, database, asked_tables(feeds, months, files), full_refresh=True) as run:
        land_all(spark, files, database, run)
        for name, _, _ in catalog.raw_tables(spark, database):
            if name.lower() not in keep:
                catalog.drop_table(spark, database, name)
        return spark.table(build_unified(spark, database, files, run=run))


def load_files(
    spark: SparkSession, files: Iterable[FeedFile], database: str | None, table: str, run: LoadRun | None = None
) -> None:
    """Raw tables of all ``files``, then their unified partitions, a few at a time.

    A file's partition is written only after its raw table, so a stop at any
    point leaves every file either loaded or to be redone by overwrites.
    """
    files = list(files)
    land_all(spark, files, database, run)
    write_months(spark, files, database, table, run)


def add_month(
    spark: SparkSession,
    root: str,
    database: str | None,
    month: str,
    feeds: Iterable[Feed | str] | None = None,
) -> DataFrame:
    """Load one file month of every feed that has it, replacing only that month's partitions.

    Running it again, or after a stop half-way, gives the same table. Fails if
    no feed has a file of that month.
    """
    table = catalog.ensure_unified_table(spark, database)
    feeds = chosen_feeds(spark, database, feeds)
    with recorded_run(spark, database, asked_tables(feeds, [month], expected(root, feeds, [month]))) as run:
        files = [ff for ff in discover(spark, root, feeds) if ff.month == month]
        if not files:
            raise FileNotFoundError(f"no feed has a file of {month} under {root}")
        load_files(spark, files, database, table, run)
    return spark.table(table)


def add_feed(
    spark: SparkSession,
    root: str,
    database: str | None,
    new_feed: Feed,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Bring a further feed (described as data) into the unified table, leaving other feeds untouched.

    The database remembers the feed, so later loads of all feeds include it.
    """
    table = catalog.ensure_unified_table(spark, database)
    remember_feed(spark, database, new_feed)
    files = select_files(spark, root, database, [new_feed], months)
    with recorded_run(spark, database, asked_tables([new_feed], months, files)) as run:
        load_files(spark, files, database, table, run)
    return spark.table(table)


def _loaded(spark: SparkSession, database: str | None, table: str, files: Iterable[FeedFile]) -> list[FeedFile]:
    """Those of ``files`` whose raw table and unified partition both exist.

    Both appear only once all their rows are written.
    """
    done = catalog.partitions(spark, table)
    return [ff for ff in files if (ff.feed.name, ff.month) in done and catalog.table_exists(spark, database, ff.table_name)]


def incremental_update(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
) -> DataFrame:
    """Load only the landed files not loaded yet; loaded partitions are not rewritten.

    A stop leaves a file loaded or not, and the next run redoes those that
    are not, replacing and never appending.
    """
    table = catalog.ensure_unified_table(spark, database)
    with recorded_run(spark, database) as run:
        landed = discover(spark, root, chosen_feeds(spark, database, feeds))
        loaded = set(_loaded(spark, database, table, landed))
        if todo := [ff for ff in landed if ff not in loaded]:
            load_files(spark, todo, database, table, run)
    return spark.table(table)


def reload_revised_files(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
) -> DataFrame:
    """Load again the files that were published anew under their old names since they were loaded.

    A file is revised when the names, sizes or modification times of its parts
    differ from those noted when it was loaded; its contents are not read to
    find out. Files never loaded are left to :func:`incremental_update`. The
    noted version changes last, so a file whose reload was stopped counts as
    revised again.
    """
    table = catalog.ensure_unified_table(spark, database)
    with recorded_run(spark, database) as run:
        loaded = _loaded(spark, database, table, discover(spark, root, chosen_feeds(spark, database, feeds)))
        if revised := [ff for ff in loaded if catalog.noted_version(spark, database, ff.table_name) != ff.version]:
            load_files(spark, revised, database, table, run)
    return spark.table(table)


# Problems that hold a file back from the unified table.
MISSING = "missing column"
UNCONVERTIBLE = "unconvertible values"
LOSSY = "lossy values"

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("problem", T.StringType(), False),
        T.StructField("bad_values", T.LongType(), False),
    ]
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _value_checks(raw: DataFrame, ff: FeedFile) -> list[tuple[str, object, object]]:
    """(column, unconvertible count expr, lossy count expr) for mapped columns present in ``raw``."""
    stored_columns = {f.name.lower(): f for f in raw.schema.fields}
    checks = []
    for silver_col, mapped in ff.feed.mapping:
        if mapped is None or mapped.lower() not in stored_columns:
            continue
        declared = UNIFIED_SCHEMA[silver_col].dataType
        src, stored = stored_columns[mapped.lower()].name, stored_columns[mapped.lower()].dataType
        if stored == declared:
            continue
        value = F.col(src)
        converted = value.try_cast(declared)
        if isinstance(stored, T.StringType) and isinstance(declared, _NUMERIC):
            as_number = value.try_cast(T.DoubleType())
            bad = value.isNotNull() & as_number.isNull()
            lossy = as_number.isNotNull() & (converted.isNull() | (converted.cast("double") != as_number))
        elif isinstance(stored, _NUMERIC) and isinstance(declared, _NUMERIC):
            bad = value.isNotNull() & converted.isNull()
            lossy = converted.isNotNull() & (converted.cast(stored) != value)
        else:
            bad = value.isNotNull() & converted.isNull()
            lossy = F.lit(False)
        checks.append((src, F.count_if(bad), F.count_if(lossy)))
    return checks


def layout_problems(spark: SparkSession, database: str | None, files: Iterable[FeedFile]) -> DataFrame:
    """Per raw table and mapped column: missing columns, unconvertible values, lossy values.

    Column names match regardless of case, as everywhere in Spark. Missing
    columns come from the schema alone; a raw table whose mapped columns are
    not all of the declared type is read once to count its values.
    """
    parts = []
    missing_rows = []
    for ff in files:
        raw = spark.table(catalog.qualified(database, ff.table_name))
        present = {c.lower() for c in raw.columns}
        missing_rows += [(ff.table_name, c, MISSING, 0) for c in ff.feed.required_columns if c.lower() not in present]
        checks = _value_checks(raw, ff)
        if not checks:
            continue
        counts = [
            F.struct(
                F.lit(ff.table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("problem"),
                count.cast("bigint").alias("bad_values"),
            )
            for column, unconvertible, lossy in checks
            for kind, count in ((UNCONVERTIBLE, unconvertible), (LOSSY, lossy))
        ]
        parts.append(raw.agg(F.array(*counts).alias("problems")).select(F.inline("problems")).where("bad_values > 0"))
    parts.append(spark.createDataFrame(missing_rows, PROBLEM_SCHEMA))
    return union_all(parts)


def isolate_bad_layout(
    spark: SparkSession,
    root: str,
    database: str | None,
    feeds: Iterable[Feed | str] | None = None,
    months: Iterable[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land every file, load only the good ones, and report why the others were held back.

    Returns (problem report, unified table). Every raw table, bad ones
    included, is written and stays readable for exploration.
    """
    files = select_files(spark, root, database, feeds, months)
    with recorded_run(spark, database, asked_tables(feeds, months, files)) as run:
        land_all(spark, files, database, run)
        good, problems = hold_back(spark, database, files, run)
        table = build_unified(spark, database, good, run=run)
    return spark.createDataFrame(problems, PROBLEM_SCHEMA), spark.table(table)


def hold_back(
    spark: SparkSession, database: str | None, files: list[FeedFile], run: LoadRun
) -> tuple[list[FeedFile], list[Row]]:
    """The landed files fit for the unified table, and the problems of the others, which the run logs."""
    problems = layout_problems(spark, database, files).collect()  # bounded by files x mapped columns
    for r in problems:
        run.log("WARN", "flow_progress", f"Held back: {r.problem} in {r.column_name} ({r.bad_values} values)", r.table_name)
    held_back = {r.table_name for r in problems}
    return [ff for ff in files if ff.table_name not in held_back], problems


CHECKED_LOAD_SCHEMA = "trip_category string, source_month string, outcome string, raw_rows bigint, unified_rows bigint"


def checked_load(
    spark: SparkSession,
    root: str,
    database: str | None,
    months: Iterable[str],
    feeds: Iterable[Feed | str] | None = None,
) -> DataFrame:
    """Load the expected files if all are there, hold back those with a bad layout, and count the result.

    Fails before any trip table changes if an expected file is missing or not
    Parquet. Every file becomes a raw table. One with a problem (see
    :func:`layout_problems`) is held back from the unified table, which then
    has no rows of its feed and month, whatever was loaded before; the reasons
    are in the load events. Fails if a loaded file has other counts in its two
    tables. Returns one row per expected file; doing it again, also after a
    stop, gives the same rows and tables.
    """
    feeds, months = chosen_feeds(spark, database, feeds), sorted(set(months))
    files = select_files(spark, root, database, feeds, months)
    with recorded_run(spark, database, asked_tables(feeds, months, files)) as run:
        unusable = validate_sources(spark, root, feeds, months).where("status IN ('missing', 'unreadable')").collect()
        if unusable:
            raise FileNotFoundError("; ".join(f"{r.trip_category} {r.source_month} is {r.status}" for r in unusable))
        table = catalog.ensure_unified_table(spark, database)
        land_all(spark, files, database, run)
        good, _ = hold_back(spark, database, files, run)
        write_months(spark, good, database, table, run)
        for ff in files:
            if ff not in good:
                catalog.drop_partition(spark, table, ff.feed.name, ff.month)
        counts = {(r.trip_category, r.source_month): r for r in reconcile_counts(spark, database).collect()}  # a row per file
        rows = []
        for ff in files:
            count = counts[ff.feed.name, ff.month]
            if ff in good and not count.matches:
                raise RuntimeError(f"{ff.table_name} has {count.bronze_rows} rows, but {count.silver_rows} in {UNIFIED_TABLE}")
            rows.append((ff.feed.name, ff.month, "loaded" if ff in good else "held back", count.bronze_rows, count.silver_rows))
    return spark.createDataFrame(rows, CHECKED_LOAD_SCHEMA)


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("file_type", T.StringType(), False),
        T.StructField("declared_type", T.StringType(), False),
    ]
)


def layout_drift_report(spark: SparkSession, files: Iterable[FeedFile]) -> DataFrame:
    """Mapped columns whose stored type differs from the declared unified type (footers only)."""
    rows = []
    for ff in files:
        types = {f.name.lower(): f.dataType for f in read_file(spark, ff).schema.fields}
        for silver_col, src in ff.feed.mapping:
            stored = types.get(src.lower()) if src else None
            declared = UNIFIED_SCHEMA[silver_col].dataType
            if stored is not None and stored != declared:
                rows.append((ff.table_name, silver_col, stored.simpleString(), declared.simpleString()))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def union_widen_types(spark: SparkSession, files: Iterable[FeedFile]) -> DataFrame:
    """Unified trips of files whose column types drift between months.

    Each file is read on its own and cast to the declared types before the
    union, so no single read has to reconcile differing Parquet types.
    """
    return union_all(conform(read_file(spark, ff), ff.feed, ff.month) for ff in files)


STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType(), False),
        T.StructField("source_month", T.StringType(), False),
        T.StructField("silver_rows", T.LongType(), False),
        T.StructField("matches", T.BooleanType(), False),
    ]
)


def sequential_month_backfill(
    spark: SparkSession, root: str, database: str | None, feeds: Iterable[Feed | str] | None = None
) -> DataFrame:
    """Fill an empty unified table month by month, checking after each step that it equals a full build so far.

    Each step is checked in time proportional to the month it loads, not to
    the table: the new month's partitions must equal its files as bags, and
    the partitions of earlier months must still be the folders they were
    before the step. By induction the table then equals a full build of all
    months so far.
    """
    files = discover(spark, root, chosen_feeds(spark, database, feeds))
    table = catalog.ensure_unified_table(spark, database)
    for category, month in sorted(catalog.partitions(spark, table)):
        catalog.drop_partition(spark, table, category, month)
    steps, rows_so_far, consistent, before = [], 0, True, {}
    for i, month in enumerate(sorted({ff.month for ff in files}), start=1):
        month_files = [ff for ff in files if ff.month == month]
        with recorded_run(spark, database, asked_tables(feeds, [month], month_files)) as run:
            load_files(spark, month_files, database, table, run)
        after = catalog.partition_folders(spark, table)
        untouched = {k: v for k, v in after.items() if k[1] != month} == before
        stored = spark.table(table).where(F.col("source_month") == month).select(*UNIFIED_SCHEMA.names)
        check = compare_bags(stored, union_widen_types(spark, month_files)).first()
        rows_so_far += check["left_rows"]
        consistent = consistent and untouched and check["equal"]
        steps.append((i, month, rows_so_far, consistent))
        before = after
    return spark.createDataFrame(steps, STEP_SCHEMA)


def reconcile_counts(spark: SparkSession, database: str | None, name: str = UNIFIED_TABLE) -> DataFrame:
    """Rows of every raw feed-month table beside the unified rows carrying its tags."""
    raw = loaded_raw_tables(spark, database)
    bronze_parts = [
        spark.table(catalog.qualified(database, t))
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
        .select(F.lit(f).alias("trip_category"), F.lit(m).alias("source_month"), "bronze_rows")
        for t, f, m in raw
    ]
    silver = (
        spark.table(catalog.qualified(database, name))
        .groupBy("trip_category", "source_month")
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    if bronze_parts:
        joined = union_all(bronze_parts).join(silver, ["trip_category", "source_month"], "full_outer")
    else:
        joined = silver.withColumn("bronze_rows", F.lit(None).cast("bigint"))
    bronze_rows = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "trip_category",
        "source_month",
        bronze_rows.alias("bronze_rows"),
        silver_rows.alias("silver_rows"),
        (bronze_rows == silver_rows).alias("matches"),
    )


def read_category_month(
    spark: SparkSession, database: str | None, category: str = "yellow", month: str = "2023-05",
    name: str = UNIFIED_TABLE,
) -> DataFrame:
    """One category and file month of the stored unified table; partition pruning skips the rest."""
    table = spark.table(catalog.qualified(database, name))
    return table.where((F.col("trip_category") == category) & (F.col("source_month") == month)).select(
        *UNIFIED_SCHEMA.names
    )

