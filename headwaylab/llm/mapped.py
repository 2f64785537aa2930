"""Sorted arrays in the cluster's shared folder, memory-mapped by workers.

A table is cut into parts by key, so that it can be larger than any one task's
memory.  Each column of a part is a plain file of numbers; workers map the files
and touch only the pages that they look up.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from headwaylab.session import shared_dir

#: Rows in one part of a stored table, about.
ROWS_PER_PART = 20_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new folder for one run's files, in the folder that the cluster shares."""
    shared = shared_dir(spark)
    return f"{shared if '://' in shared or shared.startswith('file:') else 'file://' + shared}/{name}/{uuid.uuid4().hex}"


def write_column(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write one column of a part; a repeated attempt replaces it with equal content."""
    where, root = fs.FileSystem.from_uri(folder)
    where.create_dir(root)
    done = f"{root}/{name}-{part}"
    attempt = f"{done}.{uuid.uuid4().hex}"
    with where.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(values))
    where.move(attempt, done)


def map_column(folder: str, name: str, part: int, dtype: type) -> np.ndarray:
    """Map a column; from storage that can't be mapped it is copied to a nameless file first."""
    where, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}-{part}"
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, where.open_input_stream(path) as source:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, dtype, "r")


@dataclass
class SortedTable:
    """A table sorted by the unsigned column ``key``, in parts.

    ``low`` and ``first`` hold each part's smallest possible key and the number
    of rows before it; ``rows`` how many it has.  Parts without rows have no files.
    """

    folder: str
    name: str
    columns: dict[str, type]
    low: np.ndarray
    rows: np.ndarray
    parts: list[int]
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def column(self, part: int, name: str) -> np.ndarray:
        if (part, name) not in self._open:
            dtype = np.uint64 if name == "key" else self.columns[name]
            self._open[part, name] = map_column(self.folder, f"{self.name}-{name}", self.parts[part], dtype)
        return self._open[part, name]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Row number of each of the sorted ``keys``, -1 where it is missing, and its columns (0 there)."""
        place = np.full(len(keys), -1, np.int64)
        found = {c: np.zeros(len(keys), t) for c, t in self.columns.items()}
        before = np.cumsum(self.rows) - self.rows
        cuts = np.append(np.searchsorted(keys, self.low), len(keys))
        for p in np.flatnonzero((np.diff(cuts) > 0) & (self.rows > 0)).tolist():
            own = slice(cuts[p], cuts[p + 1])
            have = self.column(p, "key")
            at = np.minimum(np.searchsorted(have, keys[own]), len(have) - 1)
            hit = have[at] == keys[own]
            place[own] = np.where(hit, at + before[p], -1)
            for c in found:
                found[c][own] = np.where(hit, self.column(p, c)[at], 0)
        return place, found

    def rows_at(self, places: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
        """Columns of the rows numbered by the sorted ``places``."""
        before = np.append(0, np.cumsum(self.rows))
        found = {c: np.zeros(len(places), self.columns[c]) for c in names}
        cuts = np.searchsorted(places, before)
        for p in np.flatnonzero(np.diff(cuts) > 0).tolist():
            own = slice(cuts[p], cuts[p + 1])
            for c in names:
                found[c][own] = self.column(p, c)[places[own] - before[p]]
        return found


def store_sorted(rows: DataFrame, name: str, columns: dict[str, type]) -> SortedTable:
    """Store a table by its non-negative column ``key``, which must not repeat, with some number columns."""
    spark = rows.sparkSession
    folder = new_folder(spark, name)
    rows.select("key", *columns).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = list(batches)
        if sum(b.num_rows for b in table):
            part = TaskContext.get().partitionId()
            kinds = {"key": np.uint64} | columns
            found = {c: np.concatenate([b[c].to_numpy().astype(t) for b in table]) for c, t in kinds.items()}
            for c, values in found.items():
                write_column(folder, f"{name}-{c}", part, values)
            yield pa.RecordBatch.from_pylist([{"part": part, "low": int(found["key"][0]), "rows": len(found["key"])}])

    sorted_rows = rows.repartitionByRange(rows.count() // ROWS_PER_PART + 1, "key").sortWithinPartitions("key")
    done = sorted_rows.mapInArrow(store, "part bigint, low bigint, rows bigint").toPandas().sort_values("low")
    return SortedTable(folder, name, columns, done["low"].to_numpy().astype(np.uint64), done["rows"].to_numpy(np.int64), done["part"].tolist())
