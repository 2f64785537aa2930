"""Deal rows over shards by drawing lots down a tree of regions, racks and shards.

At every level a row draws a number for each branch from its key and the
branch's name; heavier branches draw smaller numbers, and the smallest wins.  A
branch therefore gets rows in proportion to its weight.  A changed weight moves
rows only into or out of the branch that it belongs to, and nothing between the
others: the rest of the tree draws the same numbers as before.

No row needs to know of another, so placing rows takes no shuffle.  Numbering
them within their shards takes one, on buckets of a bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, on average.
ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Branch:
    """A shard (no children) or a group of branches; a group weighs what its children weigh."""

    name: int
    weight: float = 1.0
    children: tuple["Branch", ...] = ()

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def shard_tree(shards: int, per_rack: int = 5, racks: int = 4, weights: Sequence[float] | None = None) -> tuple[Branch, ...]:
    """Regions of ``racks`` racks with ``per_rack`` shards each, filled in the order of the shards' numbers.

    ``weights`` gives each shard's share, equal ones by default.  Where the last
    region is full, one more shard opens a region of its own, so that every row
    that moves goes to the new shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    leaves = [Branch(i, 1.0 if weights is None else float(weights[i])) for i in range(shards)]
    if not all(b.weight >= 0 for b in leaves) or not any(b.weight for b in leaves):
        raise ValueError("weights must not be negative, and one at least must be above zero")
    level = leaves
    for size in (per_rack, racks):
        level = [Branch(i // size, children=tuple(level[i : i + size])) for i in range(0, len(level), size)]
    return tuple(level)


def _literal(tree: Sequence[Branch]) -> Column:
    """The tree as an array of structs; branches without weight can't be drawn and are left out."""
    return F.array(*(
        F.struct(F.lit(b.name).alias("name"), F.lit(b.total).alias("weight"), *([_literal(b.children).alias("below")] if b.children else []))
        for b in tree if b.total > 0))


def _draw(key: Column, level: int, branches: Column) -> Column:
    """The branch with the smallest lot; lots are exponentially distributed, the heavier the smaller."""
    def lot(branch: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), branch["name"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / branch["weight"]).alias("lot"), branch.alias("branch"))

    return F.array_min(F.transform(branches, lot))["branch"]


def shard_of(key: Column, tree: Sequence[Branch]) -> Column:
    """The number of the shard that a row with this key belongs to; a null key is a key like others."""
    chosen, level = _draw(key, 0, _literal(tree)), 0
    while tree := tree[0].children:
        level += 1
        chosen = _draw(key, level, chosen["below"])
    return chosen["name"]


def number_rows(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in buckets so that no task holds a group.

    Rows that are equal in ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    taken = set(rows.columns)
    bucket, before, size = (next(n for n in (f"{c}{'_' * i}" for i in range(99)) if n not in taken) for c in ("bucket", "before", "size_of"))
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order, F.lit("bucket")), F.lit(buckets)))
    sizes = dealt.groupBy(group, bucket).agg(F.count("*").alias(size))
    starts = sizes.select(group, bucket, (F.sum(size).over(Window.partitionBy(group).orderBy(bucket)) - F.col(size)).alias(before))
    ranked = dealt.withColumn(name, F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1)
    return ranked.join(starts, [group, bucket]).withColumn(name, F.col(name) + F.col(before)).select(*rows.columns, name)


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    weights: Sequence[float] | None = None) -> DataFrame:
    """Add each document's ``shard``, its ``slot`` there, its ``size`` and its text's checksum.

    The key and the tree alone decide about the shard.  ``size`` is the text's
    UTF-8 bytes and 16 for the row itself; a null text has no bytes and the
    checksum of the empty text.  Repeated rows share a shard and get slots of
    their own.  Input columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot", "size", "text_crc32")]
    content = F.coalesce(F.col(text), F.lit(""))
    out = docs.select(
        *kept, (F.octet_length(content) + 16).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shard_tree(shards, weights=weights)).cast("int").alias("shard"))
    return number_rows(out, "shard", [F.col(key), F.col("text_crc32"), F.col("size")], "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document among 40 shards, and its shard if there were one more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    grown = shard_of(F.col("doc_id"), shard_tree(41)).cast("int")
    return shard_documents(docs, 40).drop("text").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))
