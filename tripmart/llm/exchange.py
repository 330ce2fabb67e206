"""Moving packed numpy columns between tasks through Spark's shuffle.

A map task sends one row per bucket and batch; its columns are the packed
values of all entries that fall into the bucket. Entries of one key meet in
one bucket. Map tasks combine entries of equal keys first, so a key sends at
most one entry per batch however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.workspace import work_root

NO_ID = -(2**63)
"""Stands for a missing document id inside a job."""


def text_column(df: DataFrame, text: str = "text") -> DataFrame:
    """The id and text columns alone, null ids and texts replaced."""
    return df.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )


def with_missing_ids(df: DataFrame) -> DataFrame:
    """Undo the replacement of null ids."""
    return df.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, which users set by the size of their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(bucket: np.ndarray, buckets: int, order: np.ndarray | None = None, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket in use: its number and the packed entries of each column.

    ``order`` sorts the entries by bucket; without it they keep their order within a bucket.
    """
    if order is None:
        order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(edges))
    cuts = np.append(edges[used], len(order))
    out = {"bucket": pa.array(used, pa.int32())}
    for name, values in columns.items():
        out[name] = _cut(values[order], cuts)
    return pa.RecordBatch.from_pydict(out)


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring cuts, not copied."""
    if values.nbytes >= 2**31:
        raise ValueError(f"{values.nbytes} bytes do not fit into one binary column")
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpack(batches: Iterator[pa.RecordBatch], **kinds: str) -> dict[str, np.ndarray]:
    """All entries that reached this task, by column."""
    found: dict[str, list[bytes]] = {name: [] for name in kinds}
    for batch in batches:
        for name in kinds:
            found[name] += batch.column(name).to_pylist()
    return {name: np.frombuffer(b"".join(found.pop(name)), kind) for name, kind in kinds.items()}


def joined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, document ids and places of several chunks as one. Empties ``found``, so that each column is held twice only while it is joined."""
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    columns = list(zip(none, *found))
    found.clear()
    return tuple(np.concatenate(columns.pop(0)) for _ in none)


def changed(*columns: np.ndarray) -> np.ndarray:
    """Where the next group of equal neighbours begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return new


def by_document(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One row per document: its id and sorted places."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    heads = np.flatnonzero(changed(doc))
    places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(doc)), pa.int32()), pa.array(place, pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(doc[heads], pa.int64()), places], ["doc_id", "places"])


def spread(doc: np.ndarray) -> np.ndarray:
    """A code of each document id, to deal out entries that need not meet others."""
    return (doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)


PLACES = "bucket int, doc binary, place binary"
_ANSWER = ["bucket", "doc", "place", "hot_key", "hot_doc"]


def for_documents(doc: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places packed by document, for :func:`per_document`."""
    home = (spread(doc) % np.uint64(buckets)).astype(np.int32)
    return pack(home, buckets, np.lexsort((place, doc, home)), doc=doc, place=place.astype(np.int64, copy=False))


def repeated_places(
    df: DataFrame,
    occurrences: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
    first: str = "keep",
    hot: int | None = None,
    shift: int = 0,
) -> DataFrame:
    """Places whose key occurs at more than one place, packed; :func:`per_document` unpacks them.

    ``occurrences`` gives the keys, document ids and places in a batch of
    ``df``. The earliest place of a key (smallest document id, then smallest
    place) is returned too (``first="keep"``), left out (``"drop"``), or told
    apart (``"mark"``: every place comes doubled, plus one for one place of
    each key). One place met twice, as in repeated rows, is one place.

    Places are shifted left by ``shift`` bits. With ``hot``, keys met at more
    places than that also come as rows of their own: (hot_key, hot_doc), the
    latter being the first document.
    """
    buckets = bucket_count(df.sparkSession)

    def send(batches):
        for batch in batches:
            key, doc, place = occurrences(batch)
            if not len(key):
                continue
            # One column after the other, so that only one is held twice.
            place = place.astype(np.int32)
            order = np.lexsort((place, doc, key))
            key = key[order]
            doc = doc[order]
            place = place[order]
            fresh = changed(key, doc, place)
            if not fresh.all():
                key, doc, place = key[fresh], doc[fresh], place[fresh]
            head = changed(key)
            heads = np.flatnonzero(head)
            count = np.zeros(len(key), np.int32)  # 0: known to be repeated, so it travels by document
            count[heads] = np.diff(np.append(heads, len(key)))
            home = (np.where(head, key, spread(doc)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((place, doc, home))  # neighbours compress well
            yield pack(home, buckets, order, key=key, doc=doc, place=place, count=count)

    def answer(batches):
        x = unpack(batches, key="u8", doc="i8", place="i4", count="i4")
        asked = np.flatnonzero(x["count"])
        asked = asked[np.lexsort((x["place"][asked], x["doc"][asked], x["key"][asked]))]
        key, doc, place, count = (x[n][asked] for n in ("key", "doc", "place", "count"))
        known = x["count"] == 0
        if not len(key):
            hit = lead = np.zeros(0, bool)
        else:
            head = changed(key)
            group, heads = np.cumsum(head) - 1, np.flatnonzero(head)
            other = (doc != doc[heads][group]) | (place != place[heads][group])
            repeated = (np.bincount(group, other) > 0) | (np.maximum.reduceat(count, heads) > 1)
            hit = other if first == "drop" else repeated[group]
            lead = head[hit]
            if hot is not None:
                many = np.add.reduceat(count.astype(np.int64), heads) > hot
                if many.any():
                    none = [pa.nulls(int(many.sum()), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
                    yield pa.RecordBatch.from_arrays([*none, pa.array(key[heads][many].view(np.int64)), pa.array(doc[heads][many])], _ANSWER)
        doc = np.concatenate([doc[hit], x["doc"][known]])
        place = np.concatenate([place[hit], x["place"][known]]).astype(np.int64)
        if first == "mark":
            place = place * 2 + np.concatenate([lead, np.zeros(int(known.sum()), bool)])
        if len(doc):
            found = for_documents(doc, place << shift, buckets)
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([*found.columns, none, none], _ANSWER)

    sent = df.mapInArrow(send, "bucket int, key binary, doc binary, place binary, count binary")
    return sent.repartitionById(buckets, "bucket").mapInArrow(answer, f"{PLACES}, hot_key long, hot_doc long")


def per_document(places: DataFrame) -> DataFrame:
    """(doc_id, places): all places of a document in one row, bounded by its length."""

    def collect(batches):
        x = unpack(batches, doc="i8", place="i8")
        if len(x["doc"]):
            yield by_document(x["doc"], x["place"])

    packed = places.where("bucket is not null").select("bucket", "doc", "place")
    return packed.repartitionById(bucket_count(places.sparkSession), "bucket").mapInArrow(collect, "doc_id long, places array<long>")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, which outlives lost executors."""
    work_root(df.sparkSession)  # chooses a folder where a local session has none
    return df.checkpoint()


def places_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(values, offsets by row) of the column ``places``; null is empty."""
    column = batch.column("places")
    sizes = np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def covered(length: int, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Which of ``length`` neighbours lie in any of the runs."""
    inside = starts < length
    ends = np.minimum(starts + sizes, length)[inside]
    steps = np.bincount(starts[inside], minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0
