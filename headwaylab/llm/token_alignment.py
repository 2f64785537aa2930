"""Align two tokenizers: which ids of one stand for which ids of the other.

Documents are first reduced to their different texts, each with its number of
copies, so that no text is encoded twice.  A byte-level and a piece tokenizer
encode each text, and the byte offsets at which both end a token cut the two
sequences into groups.  Tokens that end together are linked; links are counted
over the corpus, a text's links as often as the text occurs.  At last every
document gets the measures of its text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm.mapped import SortedTable, new_folder, store_sorted

#: Characters encoded at a time.
SLICE_CHARS = 500_000
#: Linked tokens compared at a time.
SLICE_LINKS = 1_000_000
#: Texts that make up over one part in this many of all rows are joined apart; there are fewer than this many of them.
HOT_PART = 1_000
_B_BITS = 32
#: Where byte-level vocabularies cut a text before joining bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = ("digest string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
           "linked_a array<int>, linked_b array<int>")
_TYPES = {"groups_sha256": pa.string(), "linked_a": pa.list_(pa.int32()), "linked_b": pa.list_(pa.int32())}
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class TokenizerPair:
    """A byte-level vocabulary (A) and a piece vocabulary that puts a space before a text (B)."""

    byte_level: str
    pieces: bytes
    _open: tuple | None = field(default=None, repr=False)

    @classmethod
    def load(cls, byte_level: str, pieces: str) -> TokenizerPair:
        """Read the vocabulary files of both tokenizers."""
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": None}

    def open(self) -> tuple:
        """Both tokenizers, the bytes of every id of each, and the texts of ids with each separator."""
        if self._open is None:
            model = json.loads(self.byte_level)
            cut = model["pre_tokenizer"] or {}
            if model["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
                raise ValueError("the first vocabulary must be byte-level and take texts as they are")
            alphabet = byte_alphabet()
            ranks = {bytes(alphabet[c] for c in t): i for t, i in model["model"]["vocab"].items() if all(c in alphabet for c in t)}
            for special in model["added_tokens"]:
                ranks.pop(special["content"].encode(), None)
            a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
            a_bytes = [b""] * (max(ranks.values()) + 1)
            for token, i in ranks.items():
                a_bytes[i] = token
            b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
            b_bytes = [b""] * b.get_piece_size()
            for i in range(len(b_bytes)):
                if b.is_byte(i):
                    b_bytes[i] = bytes([int(b.id_to_piece(i)[3:5], 16)])
                elif not b.is_control(i) and not b.is_unknown(i):
                    b_bytes[i] = b.id_to_piece(i).replace("▁", " ").encode()
            size = max(len(a_bytes), len(b_bytes))
            labels = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())
            self._open = a, b, pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()), labels, size
        return self._open

    def align(self, texts: list[str]) -> list[dict]:
        """Groups and links of each text; nothing where the tokens don't spell the text with a space before it."""
        a, b, a_bytes, b_bytes, labels, size = self.open()
        spaced = [" " + t for t in texts]
        a_ids = [np.array(a.encode_ordinary(t), np.int64) for t in spaced]
        b_ids = [np.array(ids, np.int64) for ids in b.encode(texts, num_threads=1)]
        wanted = [t.encode() if t != " " else None for t in spaced]
        good = np.flatnonzero([w == x == y for w, x, y in zip(wanted, _spell(a_bytes, a_ids), _spell(b_bytes, b_ids))])
        out: list[dict] = [{"n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": "", "linked_a": [], "linked_b": []} for _ in texts]
        if not len(good):
            return out
        # The texts that are left spell the same bytes either way, so their tokens can be laid end to end.
        first_a = np.cumsum([0, *(len(a_ids[i]) for i in good)])
        first_b = np.cumsum([0, *(len(b_ids[i]) for i in good)])
        ids_a, ids_b = np.concatenate([a_ids[i] for i in good]), np.concatenate([b_ids[i] for i in good])
        end_a, end_b = (np.cumsum(pc.binary_length(pc.take(x, pa.array(ids))).to_numpy()) for x, ids in ((a_bytes, ids_a), (b_bytes, ids_b)))
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        # Every token's place where the groups are written out, A's tokens of a group before B's.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(ids_a))), np.searchsorted(last_b, np.arange(len(ids_b)))
        label = np.zeros(len(ids_a) + len(ids_b), np.int64)
        ended_a, ended_b = np.isin(np.arange(len(ids_a)), last_a), np.isin(np.arange(len(ids_b)), last_b)
        label[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = ids_a + size * ended_a
        label[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b + 2 * size * ended_b
        written = pc.take(labels, pa.array(label))
        at = np.append(0, np.cumsum(pc.binary_length(written).to_numpy()))[first_a + first_b]
        content = memoryview(written.buffers()[2])
        groups = np.searchsorted(last_a, first_a)
        for n, i in enumerate(good.tolist()):
            own = slice(groups[n], groups[n + 1])
            out[i] = {
                "n_a": len(a_ids[i]), "n_b": len(b_ids[i]), "n_groups": int(groups[n + 1] - groups[n]),
                "groups_sha256": hashlib.sha256(content[at[n] : at[n + 1] - 1]).hexdigest(),
                "linked_a": ids_a[last_a[own]].astype(np.int32), "linked_b": ids_b[last_b[own]].astype(np.int32),
            }
        return out


def _spell(table: pa.Array, ids: list[np.ndarray]) -> Iterator[bytes]:
    """The bytes that each text's ids stand for."""
    joined = pc.take(table, pa.array(np.concatenate(ids)))
    at = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy()))[np.cumsum([0, *map(len, ids)])].tolist()
    data = memoryview(joined.buffers()[2] or b"")
    return (data[i:j].tobytes() for i, j in zip(at, at[1:]))


def align_distinct(docs: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """Align each different text once and store the result in the shared folder.

    One row per text that is neither null nor empty: its SHA-256 ``digest``, the
    number of its ``copies``, the numbers of tokens and groups, the groups'
    digest and the linked ids ``linked_a`` and ``linked_b``, in order.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ends)]
            for part in (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i):
                rows = shared.value.align(part["text"].to_pylist())
                found = {c: pa.array([r[c] for r in rows], _TYPES.get(c, pa.int64())) for c in rows[0]}
                yield pa.RecordBatch.from_pydict({"digest": part["digest"], "copies": part["copies"], **found})

    texts = docs.select(F.col(text).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    folder = new_folder(spark, "aligned")
    texts.select("text", F.sha2("text", 256).alias("digest"), "copies").mapInArrow(align, ALIGNED).write.parquet(folder)
    return spark.read.parquet(folder)


def _pairs(linked_a: pa.Array, linked_b: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts ``i`` to ``j - 1`` at a time: a number for each pair of linked ids, and how many each text has."""
    sizes = pc.list_value_length(linked_a).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_LINKS)) + 1).tolist(), len(sizes)]
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            a, b = (x.slice(i, j - i).flatten().to_numpy() for x in (linked_a, linked_b))
            yield i, j, a.astype(np.int64) << _B_BITS | b, sizes[i:j]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``a``, ``b``, ``n`` and whether that is B's highest (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch["copies"].to_numpy()
            for i, j, pairs, sizes in _pairs(batch["linked_a"], batch["linked_b"]):
                order = np.argsort(pairs, kind="stable")
                keys, first = np.unique(pairs[order], return_index=True)
                n = np.add.reduceat(np.repeat(copies[i:j], sizes)[order], first) if len(keys) else first
                yield pa.RecordBatch.from_arrays([pa.array(keys >> _B_BITS), pa.array(keys & (1 << _B_BITS) - 1), pa.array(n)], ["a", "b", "n"])

    counts = aligned.select("copies", "linked_a", "linked_b").mapInArrow(count, "a bigint, b bigint, n bigint")
    counts = counts.groupBy("a", "b").agg(F.sum("n").alias("n"))
    # No more rows than A has ids meet for one id of B.
    return counts.withColumn("best", F.expr("n = max(n) over (partition by b)"))


def _measure(aligned: DataFrame, links: SortedTable) -> DataFrame:
    """Add how well each text's links agree with the corpus: ``n_links``, ``n_best`` and ``count_sum``."""
    shared = aligned.sparkSession.sparkContext.broadcast(links)

    def measure(linked_a: pa.Array, linked_b: pa.Array) -> pa.Array:
        out = np.zeros((3, len(linked_a)), np.int64)
        for i, j, pairs, sizes in _pairs(linked_a, linked_b):
            keys, at = np.unique(pairs, return_inverse=True)
            found = shared.value.find(keys.astype(np.uint64))[1]
            ends = np.cumsum(sizes)
            for row, values in zip(out[1:], (found["best"], found["n"])):
                row[i:j] = np.diff(np.append(0, np.cumsum(values[at]))[np.append(0, ends)])
            out[0, i:j] = sizes
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_links", "n_best", "count_sum"])

    kind = "struct<n_links:bigint,n_best:bigint,count_sum:bigint>"
    return aligned.withColumn("agreement", F.arrow_udf(measure, kind)("linked_a", "linked_b")).select("*", "agreement.*").drop("agreement")


def align_documents(docs: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """Add the measures of its text to each document.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, ``n_links`` the
    linked tokens, ``n_best`` those links that are the commonest of their B id,
    and ``count_sum`` adds up how often each link's ids are linked in the corpus.
    ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2``.
    Null and empty texts, and those that a tokenizer can't spell, have zeros and
    an empty digest.  Input columns of these names are replaced.
    """
    aligned = align_distinct(docs, pair, text)
    links = count_links(aligned).select(F.expr(f"shiftleft(a, {_B_BITS}) | b").alias("key"), "n", F.col("best").cast("long").alias("best"))
    measured = _measure(aligned, store_sorted(links, "links", {"n": np.int64, "best": np.int64}))
    measured = measured.select("digest", "copies", F.struct(*MEASURES, "groups_sha256").alias("found"))
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    is_hot = F.col("copies") * HOT_PART > total
    hot = measured.where(is_hot).select(F.col("digest").alias("own_key"), F.col("found").alias("hot"))
    rest = measured.where(~is_hot).select(F.col("digest").alias("own_key"), F.col("found").alias("rest"))
    rows = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c not in (*MEASURES, "groups_sha256", text))).alias("row"),
        F.sha2(F.nullif(F.col(text), F.lit("")), 256).alias("own_key"))
    rows = rows.join(F.broadcast(hot), "own_key", "left")
    # Rows that need nothing more are spread, so that they don't meet in one task.
    settled = F.col("own_key").isNull() | F.col("hot").isNotNull()
    rows = rows.withColumn("own_key", F.when(settled, F.xxhash64("row").cast("string")).otherwise(F.col("own_key")))
    found = F.coalesce("hot", "rest")
    return rows.join(rest, "own_key", "left").select(
        "row.*", *(F.coalesce(found[c], F.lit(0)).alias(c) for c in MEASURES), F.coalesce(found["groups_sha256"], F.lit("")).alias("groups_sha256"))


def document_alignments(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary in the folder ``tokenizers`` (or TOKENIZER_DIR) cut every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, pair).select("doc_id", *MEASURES, "groups_sha256")
