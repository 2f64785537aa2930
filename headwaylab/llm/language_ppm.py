"""Tell a text's language by how well each language's statistics compress it.

Prediction by partial matching keeps, for each language, how often every byte
followed the one, two and three bytes before it.  A byte that never followed
the longest known context is coded by an escape and the next shorter context.
The text's language is the one whose frozen statistics give it the shortest code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm import words
from headwaylab.llm.folds import fold

#: Bytes of context: a symbol is looked up after this many others.
DEPTH = 3
#: Letters in lower case; all other ASCII characters say nothing about language and become spaces.
SYMBOL = np.array([c if c >= 128 else c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


def _contexts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each byte, itself and the ``DEPTH`` before it; spaces stand before a text."""
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    return [data] + [np.where(place >= k, np.roll(data, k), 32).astype(np.uint8) for k in range(1, DEPTH + 1)]


def _grams(batches):
    """Counts of each byte with its context, per language and batch."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            codes = []
            for data, at in words.slices(texts):
                now, *before = _contexts(SYMBOL[data], at)
                code = now.astype(np.int64)
                for k, x in enumerate(before, 1):
                    code |= x.astype(np.int64) << 8 * k
                codes.append(code)
            found, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n, pa.int64())], ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[state, symbol]`` holds one number per language.

    ``symbol`` numbers the known bytes from 1, others are 0; ``state`` gives for
    three symbols the row of the longest context of them that was ever seen.
    """

    langs: list[str]
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of every text in every language."""
        size, rows = int(self.symbol.max()) + 1, [np.zeros((0, len(self.langs)))]
        flat = self.bits.reshape(-1, len(self.langs))
        for data, at in words.slices(texts):
            now, *before = _contexts(SYMBOL[data], at)
            context = np.zeros(len(data), np.int64)
            for x in reversed(before):
                context = context * size + self.symbol[x]
            cost = flat[self.state[context] * size + self.symbol[now]]
            total, filled = np.zeros((len(at) - 1, len(self.langs))), np.flatnonzero(np.diff(at))
            if len(filled):
                total[filled] = np.add.reduceat(cost, at[:-1][filled], axis=0, dtype=np.float64)
            rows.append(total)
        return np.concatenate(rows)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Turn counts of four-byte runs per language into code lengths.

    In a context seen ``n`` times with ``q`` different bytes after it, a byte
    seen ``c`` times gets ``c / (n + q)`` and the escape ``q / (n + q)``, which is
    shared out among the other bytes as the next shorter context says.
    """
    langs = sorted(counts)
    known = sorted({int(b) for grams, _ in counts.values() for k in range(DEPTH + 1) for b in np.unique(grams >> 8 * k & 255)})
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    seen = {}
    for lang in langs:
        grams, n = counts[lang]
        parts = [symbol[grams >> 8 * k & 255] for k in range(DEPTH + 1)]
        for depth in range(DEPTH + 1):
            context = np.zeros(len(grams), np.int64)
            for x in reversed(parts[1 : depth + 1]):
                context = context * size + x
            keys, row = np.unique(context, return_inverse=True)
            table = np.zeros((len(keys), size))
            np.add.at(table, (row, parts[0]), n)
            seen[lang, depth] = keys, table

    state, chance = np.zeros(1, np.int64), np.full((1, size, len(langs)), 1 / size)
    for depth in range(DEPTH + 1):
        keys = np.unique(np.concatenate([seen[lang, depth][0] for lang in langs]))
        shorter = chance[state[keys % size ** max(depth - 1, 0)]]
        longer = shorter.copy()
        for i, lang in enumerate(langs):
            own, table = seen[lang, depth]
            row = np.searchsorted(keys, own)
            new, q, n = table == 0, (table > 0).sum(axis=1, keepdims=True), table.sum(axis=1, keepdims=True)
            rest = np.where(new, shorter[row, :, i], 0)
            longer[row, :, i] = np.where(new, q * rest / np.maximum(rest.sum(axis=1, keepdims=True), 1e-300), table) / (n + q)
        state = np.tile(state, size) if depth else state
        state[keys] = len(chance) + np.arange(len(keys))
        chance = np.concatenate([chance, longer])
    return LanguageModel(langs, symbol, state, -np.log2(np.maximum(chance, 1e-12)).astype(np.float32))


def learn_languages(docs: DataFrame, docs_per_lang: int = 1500) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang) with a language; None without any.

    Languages with more documents are learned from about ``docs_per_lang`` of
    them, chosen by a hash of their id.  The driver receives counts of four-byte
    runs only.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_lang / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * 1_000_003)
    grams = chosen.select("lang", "text").mapInArrow(_grams, "lang string, gram bigint, n bigint")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    return build_model({lang: (t["gram"].to_numpy(), t["n"].to_numpy()) for lang, t in table.groupby("lang")})


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chance of that language if all are as likely before.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts without a model.  Between equal code lengths the language first in
    the alphabet wins.  Input columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        spoken = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
        if model.value is None or not len(texts):
            best, score = [None] * len(texts), np.zeros(len(texts))
        else:
            bits = model.value.lengths(texts)
            least = bits.min(axis=1, keepdims=True)
            score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
            best = np.array(model.value.langs, object)[bits.argmin(axis=1)]
            best, score = np.where(spoken, best, None), np.where(spoken, score, 0.0)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    found = docs.withColumn("lang_pred", F.arrow_udf(predict, "struct<lang:string,score:double>")(F.col(text)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.coalesce("lang_pred.lang", F.lit("und")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
