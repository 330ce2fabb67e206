"""Fill-in-the-middle: training texts whose middle comes last.

A text is cut into prefix, middle and suffix at two places that its id
decides, each part gets its mark, and the parts change places. The bytes move
within one buffer: two neighbouring parts trade places by reversing both
together and then each by itself, and the same exchange undoes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import codes

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FOLLOWS = np.zeros(256, bool)  # the second and later bytes of a character
_FOLLOWS[0x80:0xC0] = True


def exchange(buffer: bytearray, begin: int, cut: int, end: int) -> None:
    """Let ``buffer[begin:cut]`` and ``buffer[cut:end]`` trade places, by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((begin, end), (begin, begin + end - cut), (begin + end - cut, end)):
        view[a:b] = view[a:b][::-1].copy()


def infill(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """``text`` cut at two byte offsets, its middle last; the suffix comes first or the prefix."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    middle, suffix = first + 3, second + 6  # where their marks stand now
    exchange(out, middle, suffix, len(out))
    if suffix_first:
        exchange(out, 0, middle, middle + len(out) - suffix)
    return out


def restore(output: bytes, form: str) -> bytes:
    """The text that became ``output``; the form is ``plain``, ``psm`` (prefix first) or ``spm``."""
    if form == "plain":
        return output
    out = bytearray(output)
    if form == "spm":
        exchange(out, 0, out.index(PREFIX), out.index(MIDDLE))
    suffix, middle = out.index(SUFFIX), out.index(MIDDLE)
    exchange(out, suffix, middle, len(out))
    suffix += len(out) - middle
    middle = out.index(MIDDLE)
    for mark in (suffix, middle, 0):
        del out[mark : mark + 3]
    return bytes(out)


def _draws(doc: int | None) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def _rows(column: pa.Array, ids: list[int | None]) -> Iterator[tuple]:
    for row, data, offsets in codes.chunks(column):
        letter = _LETTER[data]
        start = ~_FOLLOWS[data]
        characters = np.concatenate([[0], np.cumsum(start)])
        start[1:] &= ~(letter[1:] & letter[:-1])
        heads = offsets[:-1][offsets[:-1] < len(data)]
        start[heads] = True
        starts = np.append(np.flatnonzero(start), len(data))
        bounds = np.searchsorted(starts[:-1], offsets)
        for i in range(len(offsets) - 1):
            begin, end = int(offsets[i]), int(offsets[i + 1])
            text, n = data[begin:end].tobytes(), int(bounds[i + 1] - bounds[i])
            h1, h2, h3, h4 = _draws(doc := ids[row + i])
            if not text or h3 % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, MIDDLE, SUFFIX)):
                yield doc, n, "plain", None, None, text
                continue
            # The end of the last unit is the start of the next text's first one.
            first, second = (int(starts[bounds[i] + k]) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
            suffix_first = h4 % 100 < SUFFIX_FIRST_PERCENT
            output = infill(text, first - begin, second - begin, suffix_first)
            before, middle = characters[first] - characters[begin], characters[second] - characters[first]
            yield doc, n, "spm" if suffix_first else "psm", int(before), int(middle), bytes(output)


def infill_documents(docs: DataFrame) -> DataFrame:
    """Per document: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts the places where a text may be cut: runs of the letters A-Z
    and a-z, and every other character. Both cuts and the form depend on
    ``doc_id`` alone, so repeated rows get equal results. One text in ten
    stays as it is (``plain``), as do empty texts and those that hold one of
    the marks. A null text is empty, a null id counts as an id of its own, and
    other columns are ignored.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

    def transform(batches):
        for batch in batches:
            rows, size = [], 0
            for row in _rows(batch.column("text"), batch.column("doc_id").to_pylist()):
                rows.append(row)
                size += len(row[-1])
                if size > codes.CHUNK:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(transform, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
    columns[-1] = columns[-1].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restore_documents(infilled: DataFrame) -> DataFrame:
    """``infilled`` with the column ``restored``: the texts, from ``output`` and ``form`` alone."""

    def undo(batches):
        for batch in batches:
            texts = map(str.encode, batch.column("output").to_pylist())
            restored = [restore(text, form).decode() for text, form in zip(texts, batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(restored, pa.string())], [*batch.schema.names, "restored"])

    schema = infilled.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return infilled.mapInArrow(undo, f"{schema},restored:string")


def infilling_job(spark: SparkSession, tables: str) -> DataFrame:
    """Move the middle of every document to its end, and undo it; digests of both texts."""
    done = restore_documents(infill_documents(spark.read.parquet(f"{tables}/documents.parquet")))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
