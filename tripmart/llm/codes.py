"""64-bit codes of words, n-grams and fixed windows, computed in numpy over many texts at once.

A batch of texts is one flat byte array with offsets, as Arrow stores it, so no
text is copied or decoded. Codes depend on content alone: equal words, n-grams
or windows have equal codes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
CHUNK = 1 << 20
"""Texts are handled together up to about this many bytes; a longer text is a chunk of its own."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U))
_BASE = 0x9E3779B97F4A7C15


def _separators(spans: str | bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(spans)] = True
    return table


WHITE_SPACE = _separators(b"\t\n\x0b\x0c\r ")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding about ``size`` bytes together."""
    data, offsets = texts_of(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_codes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A code for each span that begins at ``starts`` and ends where the next begins.

    ``values`` codes single bytes; bytes of value 0 (separators) do not count.
    """
    if not len(starts):
        return np.zeros(0, U)
    begin = int(starts[0])
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data) - begin) - np.repeat(starts - begin, lengths)
    powers = np.full(int(lengths.max()), _BASE, U)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return mix(np.add.reduceat(values[data[begin:]] * powers[place], starts - begin))


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of a chunk, and the index of each text's first word (one more at the end)."""
    inside = ~separator[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = inside[heads]
    starts = np.flatnonzero(start)
    return span_codes(data, starts, np.where(separator, U(0), BYTE_CODES)), np.searchsorted(starts, offsets)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * U(0xD6E8FEB86659FD93) + right
    x ^= x >> U(32)
    x *= U(0xFF51AFD7ED558CCD)
    x ^= x >> U(29)
    return x


def grams(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of every run of ``length`` neighbours, by doubling."""
    if len(codes) < length:
        return np.zeros(0, U)
    out, covered, power, size = None, 0, codes, 1
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(codes) - covered - size + 1
                out = _join(out[:n], power[covered : covered + n])
            covered += size
        if covered == length:
            return out
        power = _join(power[:-size], power[size:])
        size *= 2


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def windows(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of the ``total`` neighbour runs of ``length`` lie within one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))[:total]
    return np.arange(len(ends)) + length <= ends


def anchors(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(gram codes, for every window the place of its least gram).

    The least gram depends on the window's content alone, so equal windows
    have it at the same distance from their start. Neighbouring windows mostly
    share it, which makes these few places stand for all windows.
    """
    if len(codes) < window:
        return np.zeros(0, U), np.zeros(0, np.int64)
    g = grams(codes, gram)
    marked = (g & U(0xFFFFFFFF00000000)) | np.arange(len(g), dtype=U)
    return g, (sliding_min(marked, window - gram + 1) & U(0xFFFFFFFF)).astype(np.int64)
