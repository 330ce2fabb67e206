"""Removing word passages that already stand earlier in the corpus.

The suffixes of all texts that share a passage share a branch of the corpus's
suffix tree, so a branching node at the depth of one window is a repeated
window. The tree is never built whole. Suffixes are split into groups by a
prefix whose length varies: a short prefix ends the branch of every suffix
where it occurs once, and only where it occurs again is the prefix extended to
the full window. Groups of suffixes then fit into a task's memory, and each
group's deepest nodes, with their leaves in corpus order, tell which windows
stand earlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import codes, exchange

WINDOW = 20
PREFIX = 5


def _documents(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, places, "right") - 1


def _prefixes(window: int, prefix: int):
    """Short prefixes at the least place of each window: few places stand for all suffixes."""

    def occurrences(batch: pa.RecordBatch):
        ids, found = batch.column("doc_id").to_numpy(), []
        for first, data, offsets in codes.chunks(batch.column("text")):
            word, bounds = codes.words(data, offsets)
            gram, place = codes.anchors(word, window, prefix)
            place = place[codes.windows(bounds, window, len(place))]
            place = place[exchange.changed(place)]
            row = _documents(bounds, place)
            found.append((gram[place], ids[first + row], place - bounds[row]))
        return exchange.joined(found)

    return occurrences


def _full_windows(window: int, prefix: int):
    """Whole windows, only where their short prefix occurs again."""

    def occurrences(batch: pa.RecordBatch):
        ids, found = batch.column("doc_id").to_numpy(), []
        again, edges = exchange.places_in(batch)
        for first, data, offsets in codes.chunks(batch.column("text")):
            word, bounds = codes.words(data, offsets)
            _, place = codes.anchors(word, window, prefix)
            rows = len(bounds) - 1
            mine = slice(edges[first], edges[first + rows])
            repeated = np.zeros(len(word) + 1, bool)
            at = again[mine] + np.repeat(bounds[:-1], np.diff(edges[first : first + rows + 1]))
            repeated[np.minimum(at, len(word))] = True
            start = np.flatnonzero(codes.windows(bounds, window, len(place)) & repeated[place])
            row = _documents(bounds, start)
            found.append((codes.grams(word, window)[start], ids[first + row], start - bounds[row]))
        return exchange.joined(found)

    return occurrences


def repeated_windows(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """(doc_id, places): the first word of every window that stands earlier in the corpus."""
    texts = exchange.text_column(docs)
    short = exchange.repeated_places(texts, _prefixes(window, prefix))
    joined = texts.join(exchange.per_document(short), "doc_id")
    return exchange.per_document(exchange.repeated_places(joined, _full_windows(window, prefix), first="drop"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """Per document: (doc_id, n_words, n_removed, text), the text without repeated passages.

    A word goes if it lies in a run of ``window`` words that also starts
    earlier: in a document of smaller id, or before it in the same one. Runs
    are judged on the texts as given. Words are separated by ASCII white
    space; kept words are joined by one space.

    A null text has no words. Texts shorter than a window stay whole. Repeated
    rows are one document and are each returned; different texts under one id
    count as one document too. A null id counts as the smallest. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    texts = exchange.text_column(docs)
    repeats = repeated_windows(docs, window, prefix)

    def remove(batches):
        for batch in batches:
            starts, edges = exchange.places_in(batch)
            n_words, n_removed, kept = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                word = text.as_py().split()
                n_words.append(len(word))
                if edges[i] == edges[i + 1]:
                    n_removed.append(0)
                else:
                    gone = exchange.covered(len(word), starts[edges[i] : edges[i + 1]], window)
                    n_removed.append(int(gone.sum()))
                    word = [word[k] for k in np.flatnonzero(~gone)]
                kept.append(b" ".join(word))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    out = texts.join(repeats, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
    return exchange.with_missing_ids(out)


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of 20 words that stand earlier are gone."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
