"""Words of Arrow text columns as 64-bit hashes, computed on the raw UTF-8 bytes.

A word is a maximal run of word bytes. Letters A-Z count as a-z. Hashing works
on whole byte buffers with numpy, so no Python object is made per word. Two
different words share a hash with odds of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; temporary arrays take about 50 times as much.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and a random 64-bit code for each."""

    inside: np.ndarray
    code: np.ndarray

    @classmethod
    def without(cls, separators: set[int]) -> Alphabet:
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        code[65:91] = code[97:123]
        return cls(inside, code)


#: Words are whatever white space separates.
SPACED = Alphabet.without({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = Alphabet.without({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > PIECE_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _TABLES:
        _TABLES[0] = _powers(_BASE, PIECE_BYTES), _powers(_INVERSE, PIECE_BYTES)
    return _TABLES[0]


def text_blocks(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``max_bytes`` of text: first row, end row, bytes, offsets.

    Null counts as empty text. A longer text forms a block of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, in order.

    Returns the hashes, the position in them where each text begins (one entry
    more than texts), and the first and the end byte of each word.
    """
    hashes, starts, ends = [], [], []
    at, n = 0, len(data)
    breaks = np.unique(offsets[(offsets > 0) & (offsets < n)])
    while at < n:
        size = PIECE_BYTES
        while True:
            piece = data[at:at + size]
            inside = alphabet.inside[piece]
            if at + size >= n or not inside[-1]:
                break
            outside = np.flatnonzero(~inside)
            if len(outside):
                piece, inside = piece[:outside[-1]], inside[:outside[-1]]
                if len(piece):
                    break
            size *= 2
        m = len(piece)
        edge = np.zeros(m + 1, bool)
        lo, hi = np.searchsorted(breaks, (at, at + m))
        edge[breaks[lo:hi] - at] = True
        edge[0] = edge[m] = True
        padded = np.zeros(m + 2, bool)
        padded[1:-1] = inside
        begins = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edge[:-1]))
        stops = np.flatnonzero(padded[1:-1] & (~padded[2:] | edge[1:])) + 1
        power, inverse = _tables(m)
        sums = np.zeros(m + 1, np.uint64)
        np.cumsum(alphabet.code[piece] * power[:m], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[begins]) * inverse[begins] + (stops - begins).astype(np.uint64)))
        starts.append(begins + at)
        ends.append(stops + at)
        at += m
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(start, offsets), start, np.concatenate(ends)
