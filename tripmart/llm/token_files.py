"""Files of token ids that can be read document by document.

A file is a series of independent Zstandard frames, each with a checksum and
the ids (unsigned 32-bit, little-endian) of some neighbouring documents. A
skippable frame lists the documents; the seek table of the Zstandard seekable
format, which gives each frame's sizes and checksum, ends the file. Plain
``zstd -d`` gives all ids in order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.exchange import text_column, with_missing_ids
from tripmart.llm.tokens import PieceEncoder, tokenizer_file
from tripmart.sources.workspace import new_work_dir

FRAME_IDS = 1 << 16
"""A frame is closed once it holds so many ids; a document is never split."""

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1  # the format's magic numbers
DOCUMENT = np.dtype([("doc_id", "<i8"), ("length", "<i8"), ("frame", "<i8")])


def write_file(out, documents: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents in the order given to a binary stream; returns how many documents and ids."""
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
    frames, listed, waiting, size = [], [], [], 0

    def close() -> None:
        raw = b"".join(waiting)
        frame = compressor.compress(raw)
        out.write(frame)
        frames.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        waiting.clear()

    total = 0
    for doc, ids in documents:
        listed.append((doc, len(ids), len(frames)))
        waiting.append(ids.astype("<u4").tobytes())
        size += len(ids)
        total += len(ids)
        if size >= FRAME_IDS:
            close()
            size = 0
    if waiting:
        close()
    index = zstandard.ZstdCompressor(level=3).compress(np.array(listed, DOCUMENT).tobytes())
    out.write(struct.pack("<II", SKIPPABLE, len(index) + 4) + index + struct.pack("<I", len(index)))
    table = b"".join(frames) + struct.pack("<IBI", len(frames), 0x80, SEEKABLE)
    out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
    return len(listed), total


class TokenFile:
    """Reads single documents of a file from a seekable binary stream."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        table = end - 9 - 12 * count
        stream.seek(table)
        self.frames = np.frombuffer(stream.read(12 * count), "<u4").reshape(count, 3)
        self.begins = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        stream.seek(table - 12)
        (size,) = struct.unpack("<I", stream.read(4))
        stream.seek(table - 12 - size)
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(stream.read(size)), DOCUMENT)

    def frame(self, number: int) -> np.ndarray:
        self.stream.seek(int(self.begins[number]))
        raw = zstandard.ZstdDecompressor().decompress(self.stream.read(int(self.frames[number, 0])))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.frames[number, 2]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(raw, "<u4")

    def read(self, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """(id, ids before it in the file, ids) of the documents wanted, or all; other frames stay compressed."""
        length, frame = self.documents["length"], self.documents["frame"]
        before = np.cumsum(length) - length
        ids, loaded, begin = None, -1, 0
        for i in range(len(length)):
            if wanted is not None and int(self.documents["doc_id"][i]) not in wanted:
                continue
            if frame[i] != loaded:
                loaded = frame[i]
                ids, begin = self.frame(int(loaded)), before[np.searchsorted(frame, loaded)]
            at = before[i] - begin
            yield int(self.documents["doc_id"][i]), int(before[i]), ids[at : at + length[i]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[tuple[str, int, int]]:
    """Encode all texts into files under ``folder`` in ascending ``doc_id`` order, ``end_id`` after each text.

    Returns (file, documents, ids) of every file in order. ``folder`` is a
    path or URI that all executors share. A null text is empty, a null id
    comes first, rows with equal ids are in the order of their texts.
    """
    ordered = text_column(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        name = f"part-{TaskContext.get().partitionId():06d}.tokens.zst"
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(path, recursive=True)

        encoder = PieceEncoder(tokenizer)

        def documents():
            for batch in batches:
                for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                    yield doc, np.append(ids, np.uint32(end_id))

        draft = f"{path}/.{name}-{TaskContext.get().taskAttemptId()}"  # another attempt never sees half a file
        with fs.open_output_stream(draft, compression=None) as out:
            count, total = write_file(out, documents())
        fs.move(draft, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "documents": [count], "ids": [total]})

    written = ordered.mapInArrow(write, "file string, documents long, ids long").collect()  # one row per file
    return sorted((r["file"], r["documents"], r["ids"]) for r in written)


def read_token_files(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """Per document: (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before it."""
    starts = np.cumsum([0, *(n for _, _, n in files)])
    listed = spark.createDataFrame([(f, int(s)) for (f, _, _), s in zip(files, starts)], "file string, start long").repartition(max(1, len(files)))

    def read(batches):
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                fs, path = pyarrow.fs.FileSystem.from_uri(file)
                with fs.open_input_file(path) as stream:
                    rows, size = [], 0
                    for doc, before, ids in TokenFile(stream).read():
                        rows.append((doc, start + before, len(ids), ids.tobytes()))
                        size += len(ids)
                        if size > 1 << 22:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    return with_missing_ids(listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids"])


def token_files_job(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document into token files, then list what the files hold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
