"""Finding and removing benchmark passages in training documents.

The windows of all benchmark items form a set that is broadcast while it is
small; windows of documents are looked up in it as text, so a hit is an exact
one. The longest word of each benchmark window forms a second, smaller set:
only windows that hold such a word are put together at all, which passes over
nearly the whole of a clean text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.exchange import stored

WINDOW = 10
BROADCAST_WINDOWS = 2_000_000
"""Up to so many benchmark windows are broadcast, about 100 bytes each; more are joined by shuffling."""

MARKER_WORDS = 20_000
"""Up to so many words mark where to look; with more, every window is looked up."""

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of letters, digits and any non-ASCII characters; A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_IN_WORDS), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, though ``use`` names it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _up_to(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _windows(words: Column, length: Column | int, markers: list[str] | None = None) -> Column:
    """(place, window) of runs of ``length`` words, those that hold a marker word if such are given."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.size(words) - length + 1
    starts = _up_to(F.lit(1), last)
    if markers is not None:
        marked = F.filter(_up_to(F.lit(1), F.size(words)), lambda i: F.element_at(words, i).isin(markers))
        around = F.transform(marked, lambda i: _up_to(F.greatest(i - length + 1, F.lit(1)), F.least(i, last)))
        starts = F.array_distinct(F.flatten(around))
    return F.transform(starts, lambda i: F.struct((i - 1).alias("place"), F.array_join(F.slice(words, i, length), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(window, length, items): every window of the items and the ids that hold it.

    An item shorter than a window is one window; one without words has none.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), normalised_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    found = _once(F.struct("words", "length"), lambda x: _windows(x["words"], x["length"]))
    each = items.select("item", "length", F.explode(found).alias("run")).select("item", "length", "run.window")
    return each.groupBy("window", "length").agg(F.collect_set("item").alias("items"))


def _scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs) of every document, with the runs worth looking up; texts are read once."""
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # at most one per window size
    longest = F.array_sort(F.split("window", " "), lambda a, b: F.char_length(b) - F.char_length(a))[0]
    markers = [r[0] for r in known.select(longest).distinct().limit(MARKER_WORDS + 1).collect()]
    if len(markers) > MARKER_WORDS:
        markers = None
    none = F.array().cast("array<struct<length:int,place:int,window:string>>")

    def scan(words: Column) -> Column:
        runs = [
            F.transform(_windows(words, n, markers), lambda r: F.struct(F.lit(n).alias("length"), r["place"].alias("place"), r["window"].alias("window")))
            for n in lengths
        ]
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(*runs, none).alias("runs"))

    return stored(docs.select("doc_id", _once(normalised_words(F.col("text")), scan).alias("scan")).select("doc_id", "scan.*"))


def _leaks(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, hit_words, items) of documents that hold known windows."""
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    found = scanned.select("doc_id", F.inline("runs")).join(known, ["window", "length"])
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["place"], h["place"] + h["length"] - 1)))
    return (
        found.groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "length")).alias("hits"), F.collect_set("items").alias("items"))
        .select("doc_id", F.array_distinct(covered).alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, hit_words, items) of documents that hold benchmark windows.

    ``hit_words`` are the places, from 0, of words inside any benchmark window
    that occurs in the document, ``items`` the sorted ids of the items it is
    from. Null texts have no words. Rows that share an id are one document.
    """
    known = benchmark_windows(benchmark, window)
    return _leaks(_scan(docs, known), known)


def leak_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document: (doc_id, n_words, n_hit, items), with ``items`` empty for clean ones."""
    known = benchmark_windows(benchmark, window)
    scanned = _scan(docs, known)
    leaks = _leaks(scanned, known).withColumnRenamed("doc_id", "_id")
    return scanned.join(leaks, scanned.doc_id.eqNullSafe(leaks._id), "left").select(
        "doc_id", "n_words",
        F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold any benchmark window, columns unchanged."""
    leaks = find_leaks(docs, benchmark, window).select(F.col("doc_id").alias("_id"))
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks._id), "left_anti")


def remove_leaked_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with benchmark windows cut from their texts; a text that had any is left as its other normalised words."""
    leaks = find_leaks(docs, benchmark, window).select(F.col("doc_id").alias("_id"), "hit_words")
    rest = F.filter(normalised_words(F.col("text")), lambda w, i: ~F.array_contains("hit_words", i))
    joined = docs.join(leaks, docs.doc_id.eqNullSafe(leaks._id), "left")
    return joined.withColumn("text", F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(F.array_join(rest, " "))).select(docs.columns)


def benchmark_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of how many items."""
    report = leak_report(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return report.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
