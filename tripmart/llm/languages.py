"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import codes

TRAINING_ROWS = 5_000
"""Labelled documents learnt from, per language, about; all of them where there are fewer."""

FEATURES = 1 << 16
UNKNOWN = "und"

CHUNK = 1 << 18
"""Bytes of text handled together. Each takes some fifty bytes of memory, much of which stays with the Python process."""

ROWS_OUT = 1_000
"""Rows that are looked at, and passed on, together."""

_LETTER = re.compile(r"[^\W\d_]")


def _features(column: pa.Array):
    """(first row, n-gram hashes by length of n-gram, first character of each text) of each chunk of texts."""
    for first, data, offsets in codes.chunks(column, CHUNK):
        data = codes.LOWER[data]
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        char = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        hashes = []
        gram = np.zeros(len(char), np.uint32)
        for n in range(3):
            # N-grams of neighbouring texts' ends are kept out by giving each text its own start.
            step = np.zeros_like(char)
            step[: len(char) - n] = char[n:] + np.uint32(1)
            for text_end in range(n):
                ends = begins[1:] - 1 - text_end
                step[ends[ends >= 0]] = 0
            gram = gram * np.uint32(0x9E3779B1) + step
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            hashes.append((mixed >> np.uint32(16)).astype(np.int64))
        yield first, hashes, begins


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """(languages, log probability of each n-gram hash in each) from (doc_id, text, lang).

    Rows without text or label are passed over. About ``rows`` documents per
    language are used, chosen by a hash of their id.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((FEATURES, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            total: dict[str, np.ndarray] = {}
            for first, hashes, begins in _features(batch.column("text")):
                here = langs[first : first + len(begins) - 1]
                of = np.repeat(here, np.diff(begins))
                for lang in set(here):
                    mine = of == lang
                    for h in hashes:
                        total[lang] = total.get(lang, 0) + np.bincount(h[mine], minlength=FEATURES)
            for lang, n in total.items():
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())], ["lang", "feature", "n"])

    # At most one row per language and feature.
    found = sample.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts)
    table = np.ones((FEATURES, len(langs)))
    table[found["feature"], found["lang"].map({lang: i for i, lang in enumerate(langs)})] += found["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _score(texts: pa.Array, langs: list[str], columns: list[np.ndarray]) -> tuple[list[str], list[float]]:
    best: list[str] = []
    probability: list[float] = []
    for first, hashes, begins in _features(texts):
        filled = np.flatnonzero(np.diff(begins))
        likely = np.zeros((len(begins) - 1, max(1, len(langs))))
        for i, column in enumerate(columns):
            if len(filled):
                likely[filled, i] = np.add.reduceat(sum(column[h] for h in hashes), begins[filled], dtype=np.float64)
        top = likely.argmax(axis=1)
        sure = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        for row in range(len(begins) - 1):
            known = bool(langs) and _LETTER.search(texts[first + row].as_py()) is not None
            best.append(langs[top[row]] if known else UNKNOWN)
            probability.append(float(sure[row]) if known else 0.0)
    return best, probability


def _share(spark: SparkSession, table: np.ndarray):
    return spark.sparkContext.broadcast([np.ascontiguousarray(column) for column in table.T])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Per row: (doc_id, lang_pred, score); ``score`` is the probability of the predicted language.

    Only texts are looked at. A text that is null or has no letter is ``und``
    with score 0, as is every text if the model knows no language.
    """
    langs, table = model
    shared = _share(docs.sparkSession, table)

    def score(batches):
        for batch in batches:
            best, probability = _score(batch.column("text"), langs, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(probability, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: tuple[list[str], np.ndarray], least: float = 0.5) -> DataFrame:
    """``docs`` whose language is known with at least that probability, columns unchanged."""
    langs, table = model
    shared = _share(docs.sparkSession, table)

    def keep(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(first, ROWS_OUT)
                best, probability = _score(part.column("text").fill_null(""), langs, shared.value)
                yield part.filter(pa.array([b != UNKNOWN and p >= least for b, p in zip(best, probability)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs, train(docs.where(~is_held_out(F.col("doc_id")))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
