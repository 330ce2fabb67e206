"""Token ids of many texts, each distinct word encoded once.

Tokenizers treat the pieces between white space on their own, and corpora
repeat their words, so a task encodes each distinct piece once and puts texts
together from those ids. The ids are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from tripmart.llm import codes

KNOWN_PIECES = 1_000_000
"""Pieces a task remembers, about 100 bytes each while more are learnt; beyond that it starts afresh."""

LONG_PIECE = 512

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LAST_LATIN = "\u024f"
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0x1C, 0x1D, 0x1E, 0x1F]] = True


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and Python process."""
    return Tokenizer.from_file(path)


class PieceEncoder:
    """Encodes batches of texts with a tokenizer file whose pieces never span a word's end.

    A text that spells one of the tokenizer's added tokens is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalizer, self.splitter = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.drops_space = not self._parts(" ")
        self.gap = "".join(self._parts(" "))
        spelt = {c: self._parts(chr(c)) for c in range(ord(_LAST_LATIN) + 1) if chr(c).isalpha()}
        self.latin = {c: parts[0] for c, parts in spelt.items() if len(parts) == 1}
        self._forget()

    def _forget(self) -> None:
        self.keys = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]  # sorted: all but the latest pieces, and those
        self.numbers = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.ids, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, piece: str) -> list[int]:
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and max(word) <= _LAST_LATIN and self.latin.keys() >= set(map(ord, word)):
            # A run of Latin letters is one part, whose spelling is known letter by letter.
            parts = [word.translate(self.latin) if word is piece or self.drops_space else self.gap + word.translate(self.latin)]
        else:
            parts = self._parts(piece)
        return [token.id for part in parts for token in self.model.tokenize(part)]

    def _parts(self, piece: str) -> list[str]:
        if self.normalizer is not None:
            piece = self.normalizer.normalize_str(piece)
        return [part for part, _ in self.splitter.pre_tokenize_str(piece)]

    def _numbers(self, code: np.ndarray) -> np.ndarray:
        """The number of each known piece, -1 for others."""
        out = np.full(len(code), -1)
        for keys, numbers in zip(self.keys, self.numbers):
            if len(keys):
                at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
                out = np.where(keys[at] == code, numbers[at], out)
        return out

    def _learn(self, code: np.ndarray, pieces: list[str]) -> None:
        found = list(map(self._ids, pieces))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.edges) - 1
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(sizes)])
        target = 1 if len(self.keys[1]) < 100_000 else 0
        keys = np.concatenate([code, self.keys[1], *([] if target else [self.keys[0]])])
        numbers = np.concatenate([first + np.arange(len(code)), self.numbers[1], *([] if target else [self.numbers[0]])])
        order = np.argsort(keys)
        if not target:
            self.keys[1], self.numbers[1] = keys[:0], numbers[:0]
        self.keys[target], self.numbers[target] = keys[order], numbers[order]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: at texts, around white space, and at punctuation after a letter.

        Of several white-space characters in a row the last belongs to the
        word that follows.
        """
        space = codes.WHITE_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTERS[data[:-1]])
        if self.drops_space:
            cut[1:-1] |= space[:-1] & ~space[1:]
        else:
            last = space[:-1] & ~space[1:]
            last[offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))] - 1] = False  # a text's end
            cut[:-2] |= last
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._cuts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        code = codes.span_codes(data, starts)
        ends = np.append(starts[1:], len(data))
        for i in np.flatnonzero(ends - starts >= LONG_PIECE):  # so long, different pieces can be made to share a code
            code[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
        distinct, sample, which = np.unique(code, return_index=True, return_inverse=True)
        if len(self.edges) > KNOWN_PIECES:
            self._forget()
        number = self._numbers(distinct)
        new = np.flatnonzero(number < 0)
        if len(new):
            raw = data.tobytes()
            begin, end = starts[sample[new]].tolist(), ends[sample[new]].tolist()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(begin, end)])
            number = self._numbers(distinct)
        number = number[which]
        begin, size = self.edges[number], self.edges[number + 1] - self.edges[number]
        to = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.arange(to[-1]) + np.repeat(begin - to[:-1], size)]
        return flat, to[bounds]

    def _whole(self, data: np.ndarray) -> bool:
        """Whether a text has added tokens, or white space beyond ASCII, which may join pieces."""
        spelt = codes.LOWER[data].tobytes()
        if any(token in spelt for token in self.added):
            return True
        if self.drops_space:
            return False
        if _WIDE_SPACE[data].any():
            return True
        wide = data >= 0x80
        return bool(wide.any()) and any(c.isspace() and c not in "\t\n\x0b\x0c\r " for c in set(data.tobytes().decode()))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, data, offsets in codes.chunks(column):
            odd = self._whole(data)
            flat, bounds = self._encode_chunk(data, offsets)
            for i in range(len(offsets) - 1):
                if odd and self._whole(text := data[offsets[i] : offsets[i + 1]]):
                    yield np.array(self.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield flat[bounds[i] : bounds[i + 1]]


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
