"""Removing byte strings that occur more than once in the corpus, with suffix arrays.

Every window of 400 bytes holds one place chosen by content, its anchor (see
``codes.anchors``), so equal windows meet at equal anchors. Windows around an
anchor that occurs once are unique. Where all windows of an anchor occur again
with the same surroundings, one code for the surroundings settles it. What is
left are anchors near the edges of repeated text; their surroundings travel to
a common task, which sorts them with a suffix array and reads off how far any
two agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import codes, exchange
from tripmart.llm.suffix_array import suffix_array

WINDOW = 400
ANCHOR = 64
GROUP_LIMIT = 200_000
"""Anchors met more often are compared window by window, which needs no common task."""

_BITS = 20  # a run of window starts is one number: its first start, then how many more


def _runs(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Neighbour windows that share an anchor, one entry per run; places count from the chunk's start."""
    byte = codes.BYTE_CODES[data]
    gram, place = codes.anchors(byte, window, anchor)
    start = np.flatnonzero(codes.windows(offsets, window, len(place)))
    heads = exchange.changed(place[start])
    low, at = start[heads], place[start[heads]]
    high = start[np.append(np.flatnonzero(heads)[1:], len(start)) - 1] if len(start) else low
    whole = codes.grams(byte, window)
    shape = ((high - low) * 2 * window + (at - low)).astype(np.uint64)
    around = codes.mix(codes.mix(whole[low] + shape) ^ whole[high]) if len(low) else np.zeros(0, np.uint64)
    row = np.searchsorted(offsets, low, "right") - 1
    return {"row": row, "at": at, "low": low, "high": high, "gram": gram[at], "around": around, "whole": whole}


def _anchors_and_surroundings(window: int, anchor: int):
    """Both keys of every run: the anchor at even places, its whole surroundings at odd ones."""

    def occurrences(batch: pa.RecordBatch):
        ids, found = batch.column("doc_id").to_numpy(), []
        for first, data, offsets in codes.chunks(batch.column("text")):
            run = _runs(data, offsets, window, anchor)
            doc, place = ids[first + run["row"]], (run["at"] - offsets[run["row"]]) * 2
            found += [(run["gram"], doc, place), (run["around"], doc, place + 1)]
        return exchange.joined(found)

    return occurrences


def _marked_runs(batch: pa.RecordBatch, window: int, anchor: int):
    """Runs of each chunk with what is known of them: anchor repeated, surroundings repeated, first of those."""
    marks, edges = exchange.places_in(batch)
    for first, data, offsets in codes.chunks(batch.column("text")):
        run = _runs(data, offsets, window, anchor)
        rows = len(offsets) - 1
        mark = marks[edges[first] : edges[first + rows]]
        at = (mark >> 2) + np.repeat(offsets[:-1], np.diff(edges[first : first + rows + 1]))
        known = np.zeros((3, len(data) + 1), bool)
        at = np.minimum(at, len(data))
        known[0, at[mark & 2 == 0]] = True
        known[1, at[mark & 2 == 2]] = True
        known[2, at[mark & 3 == 3]] = True
        yield first, data, offsets, run, known[:, run["at"]]


def _packed_runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << _BITS) | (count - 1)


def _agreeing_windows(left: np.ndarray, span: np.ndarray, before: np.ndarray, after: np.ndarray, window: int) -> np.ndarray:
    """For each surroundings, at which distances before its anchor a window starts that another one shares.

    ``before`` holds the bytes left of the anchors, nearest first, ``after``
    those from the anchors on; windows start ``left - span`` to ``left`` bytes
    before the anchor.
    """
    many, block = len(left), -(-window // 4)
    padded = np.zeros((many, 4 * block), np.uint8)
    padded[:, :window] = after
    rank = np.unique(padded.reshape(-1, block).view(f"V{block}").ravel(), return_inverse=True)[1]
    text = np.ones((many, 5), np.int64)  # a 1 after each, below all blocks
    text[:, :4] = rank.reshape(many, 4) + 2
    order = np.array(suffix_array([*text.ravel().tolist(), 0]))
    order = order[(order % 5 == 0) & (order < 5 * many)] // 5
    agree = np.zeros(many, np.int64)  # bytes shared with the neighbour before in the suffix array
    for i in range(1, many, 4096):
        ours, theirs = order[i : i + 4096], order[i - 1 : i - 1 + 4096][: len(order[i : i + 4096])]
        differ = after[ours] != after[theirs]
        agree[i : i + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
    left, span, before = left[order], span[order], before[order]
    shared = np.zeros((many, before.shape[1] + 1), bool)
    tail = np.zeros(many, np.uint64)
    for distance in range(before.shape[1] + 1):
        if distance:
            tail = codes.mix(tail + codes.BYTE_CODES[before[:, distance - 1]])
        here = np.flatnonzero((left - span <= distance) & (distance <= left))
        if len(here) < 2:
            continue
        branch = np.cumsum(agree < window - distance).astype(np.uint64)[here]
        key = codes.mix(branch) ^ tail[here]
        by_key = np.argsort(key)
        same = key[by_key][1:] == key[by_key][:-1]
        shared[here[by_key[1:][same]], distance] = True
        shared[here[by_key[:-1][same]], distance] = True
    out = np.empty_like(shared)
    out[order] = shared
    return out


def repeated_runs(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(doc_id, places): runs of starts of windows that also start elsewhere, each as one number."""
    texts = exchange.text_column(docs)
    buckets = exchange.bucket_count(docs.sparkSession)
    marks = exchange.stored(exchange.repeated_places(texts, _anchors_and_surroundings(window, anchor), first="mark", hot=group_limit))
    # Each of these stands for more than group_limit places, so there are few.
    hot = np.array(sorted(r[0] for r in marks.where("hot_key is not null").select("hot_key").distinct().collect()), np.int64).view(np.uint64)
    marked = texts.join(exchange.per_document(marks), "doc_id")
    reach = window - anchor

    def send(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets, run, (repeated, again, leads) in _marked_runs(batch, window, anchor):
                doc = ids[first + run["row"]]
                low, span = run["low"] - offsets[run["row"]], run["high"] - run["low"]
                if again.any():
                    home = (exchange.spread(doc[again]) % np.uint64(buckets)).astype(np.int32)
                    settled = exchange.pack(home, buckets, doc=doc[again], run=_packed_runs(low[again], span[again] + 1))
                    none = pa.nulls(len(settled), pa.binary())
                    yield pa.RecordBatch.from_arrays([*settled.columns, none, none, none, none], ["bucket", "doc", "run", "key", "left", "again", "bytes"])
                open_ = repeated & (~again | leads) & ~np.isin(run["gram"], hot)
                open_ = np.flatnonzero(open_)
                bucket = (run["gram"][open_] % np.uint64(buckets)).astype(np.int32)
                open_, bucket = open_[np.argsort(bucket, kind="stable")], np.sort(bucket)
                if not len(open_):
                    continue
                packed = exchange.pack(
                    bucket, buckets, doc=doc[open_], run=_packed_runs(low[open_], span[open_] + 1), key=run["gram"][open_],
                    left=(run["at"] - run["low"])[open_].astype(np.int32), again=again[open_],
                )
                edges = np.searchsorted(bucket, np.append(packed.column("bucket").to_numpy(), buckets))
                pieces = [data[a : b + window].tobytes() for a, b in zip(run["low"][open_], run["high"][open_])]
                content = [b"".join(pieces[a:b]) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([*packed.columns, pa.array(content, pa.binary())], [*packed.schema.names, "bytes"])

    def compare(batches):
        settled, opened = [], []
        for batch in batches:
            compared = batch.column("key").is_valid()
            opened.append(batch.filter(compared))
            settled.append(batch.filter(pa.compute.invert(compared)))
        x = exchange.unpack(settled, doc="i8", run="i8")
        if len(x["doc"]):
            yield exchange.for_documents(x["doc"], x["run"], buckets)
        x = exchange.unpack(opened, doc="i8", run="i8", key="u8", left="i4", again="?", bytes="u1")
        low, span = x["run"] >> _BITS, x["run"] & ((1 << _BITS) - 1)
        begin = np.concatenate([[0], np.cumsum(span + window)])[:-1].astype(np.int64)
        order = np.lexsort((low, x["doc"], x["key"]))
        order = order[exchange.changed(x["key"][order], x["doc"][order], low[order])]  # repeated rows are one place
        head = exchange.changed(x["key"][order])
        sizes = np.diff(np.append(np.flatnonzero(head), len(order)))
        order = order[np.repeat(sizes > 1, sizes)]
        if not len(order):
            return
        low, span, begin, left, doc, again = low[order], span[order], begin[order], x["left"][order].astype(np.int64), x["doc"][order], x["again"][order]
        data = x["bytes"]
        after, before = np.zeros((len(order), window), np.uint8), np.zeros((len(order), reach), np.uint8)
        for i, (b, l, s) in enumerate(zip(begin.tolist(), left.tolist(), span.tolist())):
            after[i, : s + window - l] = data[b + l : b + s + window]
            before[i, :l] = data[b : b + l][::-1]
        shared = _agreeing_windows(left, span, before, after, window)
        shared[again] = False  # settled before
        edge = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edge == 1)
        far = np.nonzero(edge == -1)[1]  # one past the farthest distance
        if len(row):
            yield exchange.for_documents(doc[row], _packed_runs(low[row] + left[row] - far + 1, far - near), buckets)

    fields = "bucket int, doc binary, run binary, key binary, left binary, again binary, bytes binary"
    runs = marked.mapInArrow(send, fields).repartitionById(buckets, "bucket").mapInArrow(compare, exchange.PLACES)
    if len(hot):

        def hot_windows(batch: pa.RecordBatch):
            ids, found = batch.column("doc_id").to_numpy(), []
            for first, data, offsets, run, _ in _marked_runs(batch, window, anchor):
                mine = np.isin(run["gram"], hot)
                count = (run["high"] - run["low"] + 1)[mine]
                start = np.repeat(run["low"][mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.repeat(run["row"][mine], count)
                found.append((run["whole"][start], ids[first + row], start - offsets[row]))
            return exchange.joined(found)

        single = exchange.repeated_places(marked, hot_windows, shift=_BITS)  # runs of one window
        runs = runs.unionByName(single.select("bucket", "doc", "place"))
    return exchange.per_document(runs)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Per document: (doc_id, n_bytes, n_removed, n_spans, kept), its UTF-8 bytes without repeated strings.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    anywhere else, in this document or another; all occurrences go. Strings
    are judged on the texts as given and lie within one document. ``n_spans``
    counts the gaps this leaves. ``kept`` is binary, since a cut may fall
    inside a character.

    A null text is empty. Repeated rows are one document and are each
    returned; different texts under one id count as one document too. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    texts = exchange.text_column(docs)
    runs = repeated_runs(docs, window, anchor, group_limit)

    def remove(batches):
        for batch in batches:
            packed, edges = exchange.places_in(batch)
            data, offsets = codes.texts_of(batch.column("text"))
            n_removed, n_spans, kept = [], [], []
            for i in range(batch.num_rows):
                text = data[offsets[i] : offsets[i + 1]]
                if edges[i] < edges[i + 1]:
                    mine = packed[edges[i] : edges[i + 1]]
                    gone = exchange.covered(len(text), mine >> _BITS, (mine & ((1 << _BITS) - 1)) + window)
                    n_removed.append(int(gone.sum()))
                    n_spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                    text = text[~gone]
                else:
                    n_removed.append(0)
                    n_spans.append(0)
                kept.append(text.tobytes())
            counts = [pa.array(c, pa.int64()) for c in (np.diff(offsets), n_removed, n_spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(runs, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return exchange.with_missing_ids(out)


def repeated_bytes_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once strings of 400 bytes that occur again anywhere are gone."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
