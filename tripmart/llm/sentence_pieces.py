"""SentencePiece ids of texts and back, for merge-type vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours
that together spell a piece; the pair with the best score is joined first,
the leftmost of equals, and the new piece enters the agenda with its
neighbours. Pieces neither go on into the next word nor mix Latin letters with
other characters, so each distinct run of either is joined once. Every batch
is compared with the ids that the sentencepiece library gives for its whole
texts.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm import codes
from tripmart.llm.tokens import tokenizer_file

SPACE = "▁"
"""How vocabularies write a space."""

KNOWN_WORDS = 400_000
"""A Python process remembers up to twice as many words, about 250 bytes each, and forgets those not met for longest."""

_LATIN = "A-Za-zÀ-ɏḀ-ỿ"
_WORD = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")


class Pieces:
    """The pieces of a model file and their scores.

    The vocabulary must spell unknown characters as bytes, and each piece must
    lie within one word as ``_WORD`` cuts them.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.scores, self.ids = {}, {}
        self.byte_ids = np.zeros(256, np.uint32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.scores[piece], self.ids[piece] = model.get_score(i), i
        if not self.byte_ids.all() or any(len(_WORD.findall(piece)) > 1 for piece in self.ids):
            raise ValueError(f"{path} is not a vocabulary of pieces within words with bytes for the rest")

    def join(self, word: str) -> list[str]:
        """The pieces of one word."""
        parts, score_of, end = list(word), self.scores.get, len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = enumerate(map(add, word, word[1:]))
        agenda = [(-score, left, left + 1, both) for left, both in pairs if (score := score_of(both)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, both = heappop(agenda)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != both:
                continue  # one of them has joined another part since
            parts[left], parts[right] = both, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (score := score_of(wider := both + parts[following])) is not None:
                    heappush(agenda, (-score, left, following, wider))
            if (previous := before[left]) >= 0 and (score := score_of(wider := parts[previous] + both)) is not None:
                heappush(agenda, (-score, previous, left, wider))
        return [part for part in parts if part]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, whose spaces are written as the vocabulary does."""
        found = []
        for part in self.join(word):
            if part in self.ids:
                found.append(self.ids[part])
            else:
                found += self.byte_ids[list(part.encode())].tolist()
        return found


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One vocabulary per model file and Python process."""
    return Pieces(path)


class KnownWords(dict):
    """The ids of words met before, as little-endian unsigned 32-bit integers; others are encoded when asked for."""

    def __init__(self, model: str):
        self.pieces = pieces(model)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = np.array(self.pieces.encode_word(word), "<u4").tobytes()
        if len(word) < 100:  # rarely met again if longer
            if len(self) >= KNOWN_WORDS:
                self.older = self.copy()
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. A text gets a space in front, an empty one stays empty."""
        return b"".join(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else b""


@lru_cache(maxsize=1)
def known_words(model: str) -> KnownWords:
    """What one Python process has learnt, for all its tasks: they share about half of their words."""
    return KnownWords(model)


def encode_documents(docs: DataFrame, model: str, begin: bool = True, end: bool = True) -> DataFrame:
    """Per document: (doc_id, ids), the ids as little-endian unsigned 32-bit integers in one binary value.

    ``begin`` and ``end`` add the model's ids for the begin and end of a text.
    A null text is empty, a null id stays null, repeated rows give repeated
    results, and other columns are ignored. Fails if the sentencepiece
    library gives other ids for a text.
    """

    def encode(batches):
        library, known = SentencePieceProcessor(model_file=model), known_words(model)
        first, last = (np.array([i] * wanted, "<u4").tobytes() for i, wanted in ((library.bos_id(), begin), (library.eos_id(), end)))
        for batch in batches:
            for row, _, offsets in codes.chunks(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                texts = part.column("text").to_pylist()
                ids = [first + known.encode(text) + last for text in texts]
                for doc, mine, checked in zip(part.column("doc_id"), ids, library.encode(texts, add_bos=begin, add_eos=end, num_threads=1)):
                    if mine != np.array(checked, "<u4").tobytes():
                        raise ValueError(f"document {doc}: the sentencepiece library gives other ids")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text``: what the library decodes ``ids`` to."""

    def decode(batches):
        library = SentencePieceProcessor(model_file=model)
        for batch in batches:
            for row, _, offsets in codes.chunks(batch.column("ids"), 4 * codes.CHUNK):
                part = batch.slice(row, len(offsets) - 1)
                texts = [library.decode(np.frombuffer(ids, "<u4").tolist()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, "doc_id long, ids binary, text string")


def sentence_pieces_job(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Encode every document with begin and end ids, and decode the ids; digests of both."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), model), model)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
