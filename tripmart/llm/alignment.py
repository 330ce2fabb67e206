"""Matching the tokens of two tokenizers over the same texts.

Both tokenizers spell a text's bytes, so the places where both end a token cut
their tokens into groups that spell the same bytes. A group's last tokens end
together and are linked. Counting links over the whole corpus tells which
token of one vocabulary usually stands where a token of the other does.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmart.llm import codes
from tripmart.llm.sentence_pieces import SPACE
from tripmart.llm.tokens import tokenizer_file
from tripmart.sources.workspace import new_work_dir

KNOWN_WORDS = 80_000
"""A Python process remembers up to twice as many words, about 450 bytes each, and forgets those not met for longest."""

# Both tokenizers always end a token before a space that follows another character, between a
# letter and a punctuation mark or line break, and between a single line break and a letter.
_WORD_STARTS = re.compile(rf"(?<=[^\s{SPACE}])(?= )|(?<=[A-Za-z])(?=[\n!,.:;?])|(?<=[!,.:;?A-Za-z]\n)(?=[A-Za-z])")


def shared_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Groups of two tokenizations of the same bytes, given where their tokens end.

    Returns how many tokens of ``a`` and of ``b`` lie before each shared end.
    The shared end nearest the middle cuts the tokens in two, and so on with
    both halves; tokens without a shared end between them are one group.
    """
    cuts = []

    def divide(a0: int, a1: int, b0: int, b1: int) -> None:
        """Tokens a0 to a1 and b0 to b1, whose last ones end together."""
        if a1 - a0 > 1 and b1 - b0 > 1:
            last, middle = a1 - 1, (a0 + a1 - 1) // 2
            for step in range(last - middle + 1):
                for i in (middle + step, middle - step - 1):
                    if a0 <= i < last and b[j := bisect_left(b, a[i], b0, b1 - 1)] == a[i]:
                        divide(a0, i + 1, b0, j + 1)
                        divide(i + 1, a1, j + 1, b1)
                        return
        cuts.append((a1, b1))

    if a:
        divide(0, len(a), 0, len(b))
    return cuts


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are and other bytes from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _byte_level(path: str) -> tuple[Tokenizer, dict[int, bytes]]:
    """A tokenizer and the bytes that each of its ids stands for."""
    tokenizer, letters = Tokenizer.from_file(path), _byte_of_letter()
    tokenizer.encode_special_tokens = True  # in a text their names are ordinary text
    return tokenizer, {i: bytes(map(letters.get, token)) for token, i in tokenizer.get_vocab().items() if letters.keys() >= set(token)}


@lru_cache(maxsize=2)
def _sentence_piece(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The same for a model of sentence pieces."""
    model = SentencePieceProcessor(model_file=path)
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return model, [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in pieces]


class KnownWords(dict):
    """(tokens of a, tokens of b, groups, links) of words met before; None where they spell other bytes.

    ``groups`` is text such as ``5,6|7;8|9``. A link is the id in ``a``
    times 2^32 plus the id in ``b``.
    """

    def __init__(self, byte_level: str, sentence_piece: str):
        (self.a, self.spelt_a), (self.b, self.spelt_b) = _byte_level(byte_level), _sentence_piece(sentence_piece)
        self.before = len(self.b.encode("\n"))
        self.older: dict[str, tuple | None] = {}

    def _learn(self, words: list[str]) -> None:
        encoded = self.a.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, edges = encoded.ids, np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)).tolist()
        # The library puts a space before a text; a line break joins nothing.
        found = self.b.encode(["\n" + word for word in words], num_threads=1)
        for word, begin, end, b in zip(words, edges, edges[1:], found):
            self[word] = self._align(word, ids[begin:end], b[self.before :])

    def _align(self, word: str, a: list[int], b: list[int]) -> tuple[int, int, str, bytes] | None:
        spelt_a, spelt_b = [self.spelt_a[i] for i in a], [self.spelt_b[i] for i in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == word.encode():
            return None
        groups, links, i, j = [], array("q"), 0, 0
        for end_a, end_b in shared_ends(list(accumulate(map(len, spelt_a))), list(accumulate(map(len, spelt_b)))):
            one = end_a - i == end_b - j == 1
            groups.append(f"{a[i]}|{b[j]}" if one else f"{','.join(map(str, a[i:end_a]))}|{','.join(map(str, b[j:end_b]))}")
            links.append((a[end_a - 1] << 32) + b[end_b - 1])
            i, j = end_a, end_b
        return len(a), len(b), ";".join(groups), links.tobytes()

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """All words of each text, which gets a space in front, together."""
        split = [_WORD_STARTS.split(" " + text) if text else [] for text in texts]
        if len(self) > KNOWN_WORDS:
            self.older = self.copy()
            self.clear()
        unmet = set().union(*split) - self.keys()
        self.update((word, self.older[word]) for word in unmet & self.older.keys())
        new = unmet - self.keys()
        if new:
            self._learn(list(new))
        out = []
        for found in (list(map(self.__getitem__, words)) for words in split):
            if not found or None in found:
                out.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*found)
                out.append((sum(a), sum(b), ";".join(groups), b"".join(links)))
        for word in new:
            if len(word) > 100:  # rarely met again
                del self[word]
        return out


@lru_cache(maxsize=1)
def known_words(byte_level: str, sentence_piece: str) -> KnownWords:
    """What one Python process has learnt, for all its tasks: they share about half of their words."""
    return KnownWords(byte_level, sentence_piece)


def align_documents(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Per document: (doc_id, n_a, n_b, groups, links) of a byte-level and a sentence-piece tokenizer.

    ``groups`` lists the ids of both between shared ends, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds a number for each group's last two
    ids (``id_a * 2^32 + id_b``). A text that is null or empty, or that a
    tokenizer does not spell byte by byte, has no tokens. A null id stays
    null, repeated rows give repeated results, other columns are ignored.
    """

    def align(batches):
        known = known_words(byte_level, sentence_piece)
        for batch in batches:
            for row, _, offsets in codes.chunks(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                a, b, groups, links = zip(*known.align(part.column("text").to_pylist()))
                edges = np.concatenate([[0], np.cumsum([len(x) // 8 for x in links])])
                links = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()), links],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, count) over all documents.

    Of two tokens that end together one's bytes end with the other's. So there
    are at most as many different links as the tokens of both vocabularies
    have bytes, however large the corpus is.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up how often each link of a document occurs in the
    corpus. ``n_best`` counts links that no other link of their ``b`` token
    exceeds. ``counts`` travels to every task: see :func:`count_links` for its
    bound.
    """
    table = counts.toArrow()
    link, count = (table.column(name).to_numpy() for name in ("link", "count"))
    order = np.argsort(link)
    link, count = link[order], count[order]
    _, token = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(link), np.int64)
    np.maximum.at(highest, token, count)
    shared = aligned.sparkSession.sparkContext.broadcast((link, count, count == highest[token]))
    kept = [name for name in aligned.columns if name != "links"]

    def rate(batches):
        known_words.cache_clear()  # all texts are encoded; leave the memory to this step
        link, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(link, links.flatten().to_numpy())
            edges = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            total, n_best = (np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[edges]) for x in (count, best))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(n_best), pa.array(total)], [*kept, "n_best", "count_sum"])

    schema = aligned.select(*kept).schema.simpleString().removeprefix("struct<").removesuffix(">")
    return aligned.mapInArrow(rate, f"{schema},n_best:long,count_sum:long")


def alignment_job(spark: SparkSession, tables: str, byte_level: str | None = None, sentence_piece: str | None = None) -> DataFrame:
    """Align two tokenizers over all documents and rate every link by its count in the corpus."""
    aligned = align_documents(
        spark.read.parquet(f"{tables}/documents.parquet"),
        byte_level or tokenizer_file("byte_bpe_50k.json"), sentence_piece or tokenizer_file("piece_bpe_32k.model"),
    )
    folder = new_work_dir(spark, "alignment")  # read twice, encoded once
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_links"), digest.alias("groups_sha256"), "links").write.parquet(folder)
    stored = spark.read.parquet(folder)
    return rate_links(stored, count_links(stored)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
