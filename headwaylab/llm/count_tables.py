"""Counts by hash in the cluster's shared folder, memory-mapped by workers.

A table is cut into parts by a rule of its caller.  A part is one file, sorted by
hash.  The upper 14 bits of a hash lead to a short run of rows, the next 32 are
compared, so a missing key is taken for another about once in fifty million
lookups.  Most counts fit a byte; larger ones stand apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from headwaylab.llm.mapped import map_column, write_column

_RUN_BITS = 14
_RUNS = 1 << _RUN_BITS
_LARGE = 255


def _compared(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32 - _RUN_BITS)).astype(np.uint32)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Equally long columns of whole numbers from 0, the first ascending, as compressed bytes."""
    planes, widths = [], []
    for i, column in enumerate(columns):
        values = column.astype(np.uint64)
        values = np.diff(values, prepend=np.uint64(0)) if i == 0 else values
        width = -(-int(values.max(initial=0)).bit_length() // 8)
        planes.append(values.view(np.uint8).reshape(-1, 8).T[:width].tobytes())
        widths.append(width)
    head = np.array([len(columns[0]), len(columns), *widths], np.int64)
    return head.tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    """The columns given to :func:`pack`, as signed numbers."""
    rows, count = np.frombuffer(data, np.int64, 2).tolist()
    widths = np.frombuffer(data, np.int64, count, 16).tolist()
    body = np.frombuffer(pa.decompress(data[16 + 8 * count :], rows * sum(widths), "zstd"), np.uint8)
    out, at = [], 0
    for i, width in enumerate(widths):
        values = np.zeros((rows, 8), np.uint8)
        values[:, :width] = body[at : at + rows * width].reshape(width, rows).T
        at += rows * width
        values = values.view(np.int64).ravel()
        out.append(np.cumsum(values) if i == 0 else values)
    return out


def write_part(folder: str, name: str, part: int, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> None:
    """Write the rows of one part; ``hashes`` must not repeat."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    runs = np.searchsorted(hashes >> np.uint64(64 - _RUN_BITS), np.arange(_RUNS + 1, dtype=np.uint64))
    large, small = [], []
    for column in columns:
        values = column[order].astype(np.int64)
        at = np.flatnonzero(values >= _LARGE)
        large += [at, values[at]]
        small.append(np.minimum(values, _LARGE).astype(np.uint8))
    sizes = np.array([len(hashes), *[len(x) for x in large[::2]]], np.int64)
    keys = _compared(hashes)
    sections = [sizes, *large, runs.astype(np.uint32), keys, *small]
    write_column(folder, name, part, np.concatenate([np.ascontiguousarray(x).view(np.uint8) for x in sections]))


class _Part:
    def __init__(self, data: np.ndarray, columns: int):
        self.at = 0

        def take(count: int, kind: type) -> np.ndarray:
            start, self.at = self.at, self.at + count * np.dtype(kind).itemsize
            return data[start : self.at].view(kind)

        rows, *large = take(1 + columns, np.int64).tolist()
        self.large = [(take(n, np.int64), take(n, np.int64)) for n in large]
        self.runs = take(_RUNS + 1, np.uint32)
        self.keys = take(rows, np.uint32)
        self.small = [take(rows, np.uint8) for _ in range(columns)]

    def find(self, hashes: np.ndarray) -> list[np.ndarray]:
        run = (hashes >> np.uint64(64 - _RUN_BITS)).astype(np.int64)
        key = _compared(hashes)
        low, end = self.runs[run].astype(np.int64), self.runs[run + 1].astype(np.int64)
        high, last = end, len(self.keys) - 1
        while (low < high).any():
            middle = (low + high) >> 1
            right = (low < high) & (self.keys[np.minimum(middle, last)] < key)
            low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
        hit = np.flatnonzero((low < end) & (self.keys[np.minimum(low, last)] == key))
        row, out = low[hit], []
        for small, (at, values) in zip(self.small, self.large):
            found = small[row].astype(np.int64)
            more = np.flatnonzero(found == _LARGE)
            found[more] = values[np.searchsorted(at, row[more])]
            column = np.zeros(len(hashes), np.int64)
            column[hit] = found
            out.append(column)
        return out


@dataclass
class CountTable:
    """The parts written by :func:`write_part` under one name, each with ``columns`` counts."""

    folder: str
    name: str
    columns: int
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def find(self, parts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """One row of counts per column; zeros where a hash is missing or its part is negative."""
        out = np.zeros((self.columns, len(hashes)), np.int64)
        order = np.argsort(parts, kind="stable")
        cuts = np.flatnonzero(np.diff(parts[order], prepend=-1, append=np.iinfo(np.int64).max))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = int(parts[order[i]])
            if part < 0:
                continue
            if part not in self._open:
                try:
                    self._open[part] = _Part(map_column(self.folder, self.name, part, np.uint8), self.columns)
                except FileNotFoundError:  # no rows fell into this part
                    self._open[part] = None
            if self._open[part] is not None:
                out[:, order[i:j]] = self._open[part].find(hashes[order[i:j]])
        return out
