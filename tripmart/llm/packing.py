"""Packing tokenised documents into sequences of bounded length.

Every partition packs its pieces best-fit. Sequences that are nearly full, or
that no other fits into, are finished. The rest travel as single items to fewer
partitions, which pack them again, until one partition holds the few that remain
or many remain that hardly combine.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.exchange import bucket_count, stored, text_column, with_missing_ids
from tripmart.llm.tokens import PieceEncoder, tokenizer_file

CAPACITY = 2048
ROOM = 8
"""A sequence with at most this many free places is nearly full."""

FAN_IN = 8
"""So many partitions hand their rest to one of the next round."""

TASK_ITEMS = 200_000
"""Items that one partition packs after the first round."""

TASK_BYTES = 2**26
"""Size of their members."""

PIECE = np.dtype([("doc_id", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("crc", "<i8")])


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(length, members): every document's ids with ``end_id`` after them, cut only where longer than ``capacity``."""

    def pieces(batches):
        encoder = PieceEncoder(tokenizer)
        for batch in batches:
            found = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                raw = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                for piece, start in enumerate(range(0, len(raw) // 4, capacity)):
                    part = raw[4 * start : 4 * (start + capacity)]
                    found.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
            table = np.array(found, PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(table["length"], pa.int32()), pa.array([x.tobytes() for x in table], pa.binary())], ["length", "members"])

    return text_column(docs).mapInArrow(pieces, "length int, members binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by bin; longest first, each into the fullest bin that still takes it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r places free
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[item] << lengths[item]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        room -= lengths[item]
        by_room[room].append(target)
        rooms |= 1 << room
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, room: int = ROOM, fan_in: int = FAN_IN, task_items: int = TASK_ITEMS) -> DataFrame:
    """(length, members) of as few sequences as best-fit rounds reach, from pieces of the same form."""

    def one_round(batches):
        lengths, members = [], []
        for batch in batches:
            lengths += batch.column("length").to_pylist()
            members += batch.column("members").to_pylist()
        bins = best_fit(lengths, capacity)
        for i in range(0, len(bins), 10_000):
            part = bins[i : i + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sum(lengths[k] for k in b) for b in part], pa.int32()), pa.array([b"".join(members[k] for k in b) for b in part], pa.binary())],
                ["length", "members"],
            )

    partitions = bucket_count(pieces.sparkSession)
    finished, rest, items = [], pieces.repartition(partitions), None
    while True:
        packed = stored(rest.mapInArrow(one_round, "length int, members binary"))
        found = packed.groupBy("length").agg(F.count("*"), F.sum(F.length("members"))).collect()
        longest = min(capacity - room - 1, capacity - min((length for length, *_ in found), default=capacity))
        left = [(count, size) for length, count, size in found if length <= longest]
        before, items = items, sum(count for count, _ in left)
        fewer = max(-(-partitions // fan_in), -(-items // task_items), -(-sum(size for _, size in left) // TASK_BYTES))
        saved = None if before is None else before - sum(count for _, count, _ in found)
        if not items or partitions == fewer == 1 or (fewer >= partitions and saved is not None and 100 * saved < before):
            finished.append(packed)
            break
        finished.append(packed.where(F.col("length") > longest))
        partitions = fewer
        rest = packed.where(F.col("length") <= longest).repartition(partitions)
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of a document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and ``end_id``. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a last one. ``start``
    counts the document's ids before the piece, ``offset`` the places before
    it in its sequence. A null text is empty: one id. Repeated rows are packed
    once each. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sequences = pack(stored(tokenised_pieces(docs, tokenizer, end_id, capacity)), capacity)

    def lay_out(batches):
        for batch in batches:
            members = batch.column("members").to_pylist()
            table = np.frombuffer(b"".join(members), PIECE)
            count = np.fromiter((len(m) // PIECE.itemsize for m in members), np.int64, len(members))
            before = np.concatenate([[0], np.cumsum(table["length"])])
            first = np.cumsum(count) - count
            offset = before[:-1] - np.repeat(before[first], count)
            sequence = np.repeat(batch.column("sequence_id").to_numpy(), count)
            columns = [*(np.ascontiguousarray(table[n]) for n in PIECE.names), sequence, offset]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = sequences.select("members", F.monotonically_increasing_id().alias("sequence_id"))
    out = numbered.mapInArrow(lay_out, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return with_missing_ids(out).withColumn("piece", F.col("piece").cast("int"))


def packing_job(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document goes when all are packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer or tokenizer_file("word_bpe_49k.json"))
