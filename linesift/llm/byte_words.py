"""Words of whole Arrow batches as arrays of UTF-8 bytes.

Splitting, lower-casing and hashing run over all bytes of a block of texts at
once, so no Python code runs per word. Every byte of a character outside ASCII
is 128 or more; classes of such bytes therefore hold whole characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
_WORDS_AT_ONCE = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes of the inclusive ``spans``."""
    table = np.zeros(256, dtype=bool)
    for first, last in spans:
        table[first : last + 1] = True
    return table


#: Digits, letters and everything outside ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that all of them depend on each."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Words:
    """``data`` holds the lower-cased words, each followed by one space.

    Word i fills ``data[cuts[i] : cuts[i + 1] - 1]`` and comes from text
    ``rows[i]``. ``pieces`` rises wherever a text or a break byte ends a piece.
    """

    data: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        lengths = np.diff(self.cuts)
        powers = np.cumprod(np.full(lengths.max(initial=0), _BASE, dtype=np.uint64))
        sums = np.empty(len(self), dtype=np.uint64)
        for first in range(0, len(self), _WORDS_AT_ONCE):  # bytes take up to 30 times their room here
            cuts = self.cuts[first : first + _WORDS_AT_ONCE + 1]
            ends = np.repeat(cuts[1:] - 1, lengths[first : first + _WORDS_AT_ONCE])
            parts = _BYTE_VALUES[self.data[cuts[0] : cuts[-1]]] * powers[ends - np.arange(cuts[0], cuts[-1])]
            sums[first : first + _WORDS_AT_ONCE] = np.add.reduceat(parts, cuts[:-1] - cuts[0])
        return mix(sums)

    def texts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from ``first`` up to, not including, ``last``, joined by one space, for each pair."""
        starts, ends = self.cuts[first], self.cuts[last] - 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        taken = self.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring word hashes; shorter than ``hashes`` by ``n - 1``."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + size]
    return mix(total ^ np.uint64(n))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text starts, the end included."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``size`` bytes each."""
    offsets = _bytes_of(texts)[1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES, break_bytes: np.ndarray | None = None) -> Words:
    """Runs of ``word_bytes`` in ``texts``, with A to Z lower-cased; null texts have none."""
    data, offsets = _bytes_of(texts)
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    pieces = rows if break_bytes is None else rows + np.searchsorted(np.flatnonzero(break_bytes[data]), starts)

    cuts = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    spaced = np.full(cuts[-1], ord(" "), dtype=np.uint8)
    word_places = np.ones(cuts[-1], dtype=bool)
    word_places[cuts[1:] - 1] = False
    spaced[word_places] = _LOWER[data[inside]]
    return Words(spaced, cuts, rows, pieces)
