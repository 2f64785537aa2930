"""Find passages of test questions and answers inside training documents.

A model that has read its test set scores too well.  All runs of ten words of
the benchmark go into one Aho-Corasick automaton, which finds every one of them
in a single pass over a document's words; positions are mapped back to the
original text, so that passages can be inspected or cut out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BYTES = bytes(range(256))
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in _BYTES)
ORIGINAL_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

RESULT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
]


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case, without punctuation."""
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items with their words, in blocks of about ``block_words``.

    The items pass through the driver one partition at a time.
    """
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    for row in rows.toLocalIterator():
        words = words_of(row["text"])
        if words:
            block.append((row["item"], words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


class Matcher:
    """An automaton over all windows of some items, on numbered words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.numbers[w] for w in words]
            for i in range(max(1, len(ids) - window + 1)):
                found.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, owners in found.items():
            self.automaton.add_word(ids, (len(ids), owners))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of ``words`` lie in a window, and the items with windows there."""
        steps, items = np.zeros(len(words) + 1, np.int64), set()
        get = self.numbers.get
        for end, (length, owners) in self.automaton.iter(tuple([get(w, 0) for w in words])):
            steps[end + 1 - length] += 1
            steps[end + 1] -= 1
            items |= owners
        return np.flatnonzero(np.cumsum(steps[:-1]) > 0), items


def passages(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that hold runs of hit words."""
    at = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": at[r[0]][0], "end": at[r[-1]][1]} for r in runs if len(r)]


def _scan(block: list, window: int, text: str, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(block, window) if block else None
        for batch in batches:
            columns = {name: [] for name in ("n_words", "n_hit", "items", "passages", "hit_words")}
            for value, items, hit in zip(batch[text], batch["items"], batch["hit_words"]):
                value = value.as_py() or ""
                words = words_of(value)
                owners, known = set(items.as_py() or ()), np.array(hit.as_py() or (), np.int64)
                if matcher:
                    now, more = matcher.find(words)
                    known, owners = np.union1d(known, now), owners | more
                for name, x in zip(columns, (len(words), len(known), sorted(owners), passages(value, known) if len(known) else [], known.tolist())):
                    columns[name].append(x)
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else batch[f.name] for f in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return scan


def mark_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, block_words: int = 300_000) -> DataFrame:
    """Add to each document what it shares with the benchmark ``items`` (item_id, text).

    ``n_words`` and ``n_hit`` count its words and those inside a shared run of
    ``window`` words, ``items`` lists the item ids concerned as text and
    ``passages`` the character ranges in the original text.  An item of fewer
    words is shared if all of it occurs.  Null texts and items without words
    share nothing; a missing item id is listed as ``null``.  Input columns of
    these names are replaced.

    A worker holds the automaton of one block of ``block_words`` words.  A
    larger benchmark takes several blocks, whose scans follow one another in
    the same job and add to the same columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = {f.name for f in RESULT}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    schema = T.StructType([*kept, *RESULT])
    out = docs.select(*[F.col(f"`{f.name}`") for f in kept], *[F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT])
    for block in list(item_blocks(items, block_words)) or [[]]:
        out = out.mapInArrow(_scan(block, window, text, to_arrow_schema(schema)), schema)
    return out.drop("hit_words")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """What every document shares with the benchmark, in words and items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = mark_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "passages",
    )
