"""Words and lines of whole text columns as arrays of byte positions.

A Python string per word would cost more than the work on the words, so the
helpers here look at the bytes of an Arrow text column at once.  All
separators are ASCII, hence cutting UTF-8 bytes cuts no character in two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are worked on in slices of this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS: list[np.ndarray] = []


def byte_set(members: bytes) -> np.ndarray:
    """A table telling for each byte whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WORD = ~byte_set(BLANKS)
#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that similar ones end up far apart."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n, SLICE_BYTES) + 1
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, inverse)]
    return _POWERS[0], _POWERS[1]


@dataclass
class Spans:
    """Runs of wanted bytes, such as words, of several texts.

    ``start`` and ``end`` are positions in ``data``; the runs of text ``i``
    are numbers ``first[i]`` to ``first[i + 1] - 1``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The number of the text that each run belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each run's bytes, equal for equal runs."""
        powers, inverse = _powers(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * powers[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text offsets of consecutive texts; null counts as empty.

    Every slice holds at least one text, and more only within ``limit`` bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def spans(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> Spans:
    """Maximal runs of bytes of the table ``wanted``, none across two texts."""
    inside = wanted[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    return Spans(data, start, end, np.searchsorted(start, offsets))


def count_in(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many of ``marks`` (one per byte) are set in each range."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[end] - sums[start]


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows within a text, and where they start."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row_end = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(n) + size <= row_end[:n])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[at + k]
    return mix(total), at


def repeated(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which are later copies."""
    keys = mix(values + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later
