"""Rank documents by quality, learned from which of two documents is better.

A Bradley-Terry model gives every text a worth: the chance that one text is
preferred to another is the logistic function of the difference of their
worths.  The worth is linear in a few measures of the text, so the model is
learned by logistic regression on differences of measures between a good and a
bad labelled text.  The cut between keeping and rejecting is the quantile of
the labelled texts' worths at the share of bad labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm import words
from headwaylab.llm.folds import fold

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
#: Characters whose share of the text is measured, each group for itself.
GROUPS = [_UPPER, _DIGITS, b".", b",", b"!?", b"#*$%&", b"|<>", b"{}[]()/\\=_^~`@+", b"\n", b":;'\"-", bytes(range(128, 256))]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character groups and of repetition, word length, length."""
    rows = [np.zeros((0, len(GROUPS) + 7))]
    groups = [words.byte_set(g) for g in GROUPS]
    for data, at in words.slices(texts):
        w = words.spans(data, at, words.WORD)
        lower = words.spans(words.LOWER[data], at, words.WORD)
        n, row, hashes = np.diff(w.first), w.row(), lower.hashes()
        length = at[1:] - at[:-1]
        per_text = lambda chosen: np.bincount(chosen, minlength=len(n))
        _, later = words.repeated(hashes, row)
        runs, starts = words.windows(hashes, w.first, 5)
        twice, _ = words.repeated(runs, row[starts])
        next_same = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        lines = words.spans(data, at, ~words.byte_set(b"\n"))
        _, line_again = words.repeated(lines.hashes(), lines.row())
        shares = [_share(words.count_in(g[data], at[:-1], at[1:]), length) for g in groups]
        shares += [
            _share(per_text(row[later]), n), _share(per_text(row[starts][twice]), n), _share(per_text(row[:-1][next_same]), n),
            _share(per_text(lines.row()[line_again]), np.diff(lines.first)), _share(per_text(row[w.end - w.start == 1]), n),
        ]
        logs = [np.log(np.array(shares) + 0.003), [np.log(_share(length, n) + 1), np.log(n + 1)]]
        rows.append(np.concatenate(logs).T)
    return np.concatenate(rows)


@dataclass
class Ranking:
    """Weights of the measures, and the worth at which rejecting starts."""

    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    cut: float

    def worth(self, table: np.ndarray) -> np.ndarray:
        return np.clip((table - self.centre) / self.spread, -8, 8) @ self.weights


def fit_pairs(table: np.ndarray, good: np.ndarray, pairs: int, penalty: float = 1.0, seed: int = 7) -> Ranking:
    """Learn a ranking from measures and labels by random good-and-bad pairs.

    Without a text of either kind there is nothing to compare: all texts then
    have the worth 0, which is also the cut, so none is rejected.
    """
    centre = table.mean(axis=0) if len(table) else np.zeros(table.shape[1])
    spread = table.std(axis=0) + 1e-3 if len(table) else np.ones(table.shape[1])
    model = Ranking(np.zeros(table.shape[1]), centre, spread, 0.0)
    n_bad = int((~good).sum())
    if not n_bad or n_bad == len(good):
        return model
    draw = np.random.default_rng(seed)
    x = np.clip((table - centre) / spread, -8, 8)
    x = x[draw.choice(np.flatnonzero(good), pairs)] - x[draw.choice(np.flatnonzero(~good), pairs)]
    for _ in range(25):  # Newton's method on the penalised log-likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (1 - p) - penalty * model.weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    worth = np.sort(model.worth(table))
    model.cut = float(worth[n_bad - 1] + worth[n_bad]) / 2
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, pairs: int = 40_000) -> Ranking:
    """Learn from ``labels`` (doc_id, quality 1 or 0) of ``docs`` (doc_id, text).

    The model is fitted on at most ``max_labels`` labelled documents, chosen by
    a hash of their id; all their measures fit in a few megabytes.  Missing
    labels and ids are left out, a repeated id counts once for each label.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labels)
    )
    measure = F.arrow_udf(lambda texts: pa.array(list(measures(texts)), pa.list_(pa.float64())), "array<double>")
    # At most max_labels rows of two numbers are sent to every executor.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
        .select("quality", measure("text").alias("measures")).toPandas()
    )
    table = np.stack(rows["measures"]) if len(rows) else np.zeros((0, len(GROUPS) + 7))
    order = np.lexsort(table.T)  # the same sample in any order of rows gives the same pairs
    return fit_pairs(table[order], rows["quality"].to_numpy()[order] == 1, pairs)


def score_quality(docs: DataFrame, model: Ranking, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the chance, 0 to 1, that a text is preferred to one at the cut.

    Texts of 0.5 and more are good enough to keep.  Null counts as empty, and
    empty texts are scored by the same measures.  A column ``name`` is replaced.
    """
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(np.clip(model.cut - model.worth(measures(texts)), -500, 500))), pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col(text)))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
