"""Group near-equal documents by fingerprints that differ in few bits.

The 64-bit SimHash of a text sums up its word triples, so texts that share
nearly all triples have fingerprints that differ in few bits.  Pairs within the
allowed distance are found by covering masks: seven masks (for distance 2) are
laid out so that for any two differing bits at least one mask leaves both out.
Fingerprints within the distance therefore agree under some mask, and no pair
is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from headwaylab.llm import words
from headwaylab.llm.graph import connected

SHINGLE = 3
SEED = 42
#: Bit counts are added up for this many shingles at a time.
_CHUNK = 200_000


def fingerprint(text: bytes, seed: int = SEED, size: int = SHINGLE) -> int:
    """The SimHash of a lower-cased text; zero without words.

    A bit is set if it is set in over half the XXH64 values of the text's
    ``size``-word shingles, repeats included; fewer words are one shingle.
    """
    found = text.split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(size, len(ends)) - 1 :]
    hashes = np.array([xxh64_intdigest(joined[i:j], seed) for i, j in zip(starts.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(texts: pa.Array) -> pa.Array:
    # bytes.split() also cuts at no other byte than the six blanks.
    lower = words.LOWER.tobytes()
    found = [fingerprint((t.as_py() or "").encode("utf-8", "replace").translate(lower)) for t in texts]
    return pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())


def covering_masks(distance: int, seed: int = 11) -> list[int]:
    """64-bit masks such that any ``distance`` bits are all left out by one of them.

    Every bit gets a nonzero vector of ``distance + 1`` binary digits; the mask
    of a nonzero vector ``v`` keeps the bits whose vector has an odd product
    with ``v``.  At most ``distance`` vectors never fill the space, so some
    ``v`` is orthogonal to all of them.
    """
    top = 1 << (distance + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (top - 1) + 1).tolist()
    return [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, top)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that join all distinct fingerprints (``print``) within ``distance`` 0 to 2 bits.

    Fingerprints that agree under a mask are candidates.  They are not compared
    pair by pair: two of them are within two bits exactly if flipping at most
    one bit in each gives the same value, so each candidate is sent to the
    values one flip away, and all that meet at a value are linked to the
    smallest.  At most 65 can meet there, however large a bucket is.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2 bits")
    flips = distance > 1
    masks = covering_masks(max(distance, 1))
    tables = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("kept"), F.lit(_signed(~m & (1 << 64) - 1)).alias("free"))
        for i, m in enumerate(masks)
    ])).alias("t")).select("print", "t.*")
    shared = tables.groupBy("mask", "kept").agg(F.min("print").alias("low"), F.max("print").alias("high"))
    shared = shared.where("low <> high").select("mask", "kept")
    # One row per candidate, with the bits in which it may differ from another.
    candidates = tables.join(shared, ["mask", "kept"], "left_semi").groupBy("print").agg(F.bit_or("free").alias("free"))
    one_bit = F.array(*[F.lit(_signed(1 << i)) for i in range(64)])
    free = F.filter(one_bit, lambda bit: F.col("free").bitwiseAND(bit) != 0)
    values = F.concat(F.array("print"), F.transform(free, lambda bit: F.col("print").bitwiseXOR(bit)))
    met = candidates.select("print", F.explode(values).alias("value")).groupBy("value").agg(
        F.min("print").alias("low"), F.collect_set("print").alias("all"))
    links = met.where("size(all) > 1").select("low", "value", F.explode("all").alias("print"))
    if not flips:  # at one bit, one of the two is the value itself
        links = met.where("size(all) > 1 and array_contains(all, value)").select(
            F.col("value").alias("low"), F.explode("all").alias("print"))
    return links.where("low <> print" if distance else "false").select(F.col("low").alias("a"), F.col("print").alias("b")).distinct()


def _grouped(docs: DataFrame, text: str, doc_id: str, distance: int) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text), ``print`` and ``root``, one fingerprint that names the group."""
    prints = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"),
        F.arrow_udf(_fingerprints, "bigint")(F.col(text)).alias("print")).checkpoint()
    distinct = prints.select("print").distinct()
    member = connected(near_links(distinct, distance)).withColumnRenamed("node", "print")
    return prints.join(member, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are in one group if a chain of fingerprints at most ``distance``
    bits apart joins them; the group is named by its smallest id.  Null and
    empty texts have the fingerprint zero and are grouped like others.  Rows
    with a repeated or missing id are grouped too; a missing id names no group.
    """
    grouped = _grouped(docs, text, doc_id, distance)
    named = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    A document without an id stays only if its group has none with an id.
    """
    grouped = _grouped(docs, text, doc_id, distance)
    kept = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "copy")).alias("kept"))
    kept = kept.select(F.struct("kept.doc_id", "kept.copy").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy")).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(spark.read.parquet(f"{tables}/documents.parquet"))
