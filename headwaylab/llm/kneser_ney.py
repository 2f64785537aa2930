"""Score texts with a three-word model smoothed after Kneser and Ney.

The chance of a word interpolates between how often it followed the two words
before it, how many different words came before it and the last of them, and how
many different words it has followed at all.  Counts of one, two and more have
discounts of their own at each of the three levels.

Spark counts in three steps: three-word runs, then pairs, then words, each from the
distinct rows of the step before.  The first two are stored as sorted hashes in the
shared folder and memory-mapped by the workers that score.  Runs are cut into parts
by where their middle word falls in the running total of word counts, pairs by
their first word, so a frequent word spreads over many parts, and the number of
parts grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm import words
from headwaylab.llm.count_tables import CountTable, pack, unpack, write_part
from headwaylab.llm.folds import fold
from headwaylab.llm.mapped import SortedTable, new_folder, write_column

#: Stands after the last word of a text, and before its first.
END = np.uint64(0)
CHARS_PER_WORD_PART = 32_000_000
#: Words of the corpus whose runs or pairs share a part.
TOKENS_PER_PART = 500_000
#: Words whose runs are counted in one go before they are sent on.
TOKENS_PER_BLOCK = 2_000_000
#: Summaries of parts are added up in this many tasks.
SUMMARY_PARTS = 64

BLOCKS = "part bigint, rows binary"
_BLOCKS = pa.schema([("part", pa.int64()), ("rows", pa.binary())])
RUNS, PAIRS, WORDS = range(3)
#: What is known of a pair or word as the beginning of longer runs, and what came before it:
#: sum of counts; how many counts are 1, 2 and more; different words before it.
FACTS = 5


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of some texts, each text closed by ``END``, and where each text begins."""
    for data, at in words.slices(texts, 4 * words.SLICE_BYTES):
        found = words.spans(words.LOWER[data], at, words.WORD)
        hashes = np.maximum(found.hashes(), 1)
        yield np.insert(hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def _code(*places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two or three word numbers."""
    total = np.zeros(len(places[0]), np.uint64)
    for x in places:
        total = words.mix(total * np.uint64(3) + x.astype(np.uint64) + np.uint64(1))
    return total


def _share(*places: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 drawn from a hash."""
    return (_code(*places) >> np.uint64(11)) / float(1 << 53)


def _summed(columns: Sequence[np.ndarray], keys: int) -> list[np.ndarray]:
    """Rows with equal ``keys`` first columns made one, the other columns added up; sorted by key."""
    order = np.lexsort(columns[keys - 1 :: -1])
    if not len(order):
        return list(columns)
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns[:keys]:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    return [c[first] for c in columns[:keys]] + [np.add.reduceat(c, first, dtype=np.int64) for c in columns[keys:]]


def _blocks(part: np.ndarray, columns: Sequence[np.ndarray]) -> Iterator[dict]:
    """Rows cut by part number, in their order within each part."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]):
        yield {"part": int(part[i]), "rows": pack([c[i:j] for c in columns])}


def _merged(table: pa.Table, keys: int) -> list[np.ndarray]:
    return _summed([np.concatenate(c) for c in zip(*[unpack(x.as_py()) for x in table["rows"]])], keys)


def _summary(part: int, level: int, counts: np.ndarray) -> dict:
    """How many rows a part has, and how many of their counts are 1, 2, 3 and 4."""
    low = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    return {"part": -1 - part % SUMMARY_PARTS, "rows": pack([np.array([x]) for x in (level, len(counts), *low.tolist())])}


def _facts(keys: Sequence[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Rows of :data:`FACTS` for beginnings with these counts."""
    return [*keys, counts, counts == 1, counts == 2, counts > 2, np.zeros(len(counts), np.int64)]


def _followers(keys: Sequence[np.ndarray], different: np.ndarray) -> list[np.ndarray]:
    """Rows of :data:`FACTS` that only tell how many words came before."""
    return [*keys, *[np.zeros(len(different), np.int64)] * 4, different]


def _together(*rows: list[np.ndarray]) -> list[np.ndarray]:
    return [np.concatenate(c).astype(np.int64) for c in zip(*rows)]


@dataclass
class Places:
    """Numbers of the corpus's words, and the parts that their runs and pairs are kept in."""

    vocabulary: SortedTable
    totals: np.ndarray
    tokens_per_part: int

    def start(self, place: np.ndarray, own: dict[str, np.ndarray]) -> np.ndarray:
        """Words of the corpus before the first of each of these, in order of their numbers."""
        part = np.searchsorted(np.cumsum(self.vocabulary.rows), place, "right")
        return (np.cumsum(self.totals) - self.totals)[np.minimum(part, len(self.totals) - 1)] + own["before"]

    def part(self, place: np.ndarray, share: np.ndarray) -> np.ndarray:
        """The part of runs whose middle word, or pairs whose first word, is numbered ``place``."""
        unique, at = np.unique(place, return_inverse=True)
        own = self.vocabulary.rows_at(unique, ["count", "before"])
        return ((self.start(unique, own)[at] + own["count"][at] * share) // self.tokens_per_part).astype(np.int64)


@dataclass
class Model:
    """Stored counts of runs, pairs and words, with the discounts of each level."""

    places: Places
    runs: CountTable
    pairs: CountTable
    words: CountTable
    words_per_part: int
    tokens: int
    distinct: int
    contexts: int
    discount: list[np.ndarray]
    left_over: float

    def _level(self, level: int, count: np.ndarray, start: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Interpolate: ``start`` holds the facts of the words before, ``shorter`` the chance without the first."""
        discount = self.discount[level]
        kept = np.maximum(count - discount[np.minimum(count, 3)], 0)
        mass = start[1] * discount[1] + start[2] * discount[2] + start[3] * discount[3]
        return np.where(start[0] > 0, (kept + mass * shorter) / np.maximum(start[0], 1), shorter)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 chances of each text."""
        out = {k: [np.zeros(0, t)] for k, t in (("n_tokens", np.int64), ("n_known", np.int64), ("base_score", float), ("score", float))}
        for tokens, first in _tokens(texts):
            unique, token = np.unique(tokens, return_inverse=True)
            place, own = self.places.vocabulary.find(unique)
            known = place >= 0
            base = np.log10((own["count"] + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
            word = self.words.find(np.where(known, place // self.words_per_part, -1), _code(place))
            kept = np.maximum(word[4] - self.discount[WORDS][np.minimum(word[4], 3)], 0)
            alone = kept / max(self.contexts, 1) + self.left_over / (self.distinct + 1)

            begins = first[:-1]
            before = np.append(0, token[:-1])
            before[begins] = np.searchsorted(unique, END)
            # Each different pair and run of the slice is looked up once.
            code, one, pair = np.unique(before * len(unique) + token, return_index=True, return_inverse=True)
            a, b = before[one], token[one]
            start = self.places.start(place, own)

            def part(middle: np.ndarray, share: np.ndarray, all_known: np.ndarray) -> np.ndarray:
                where = (start[middle] + own["count"][middle] * share) // self.places.tokens_per_part
                return np.where(all_known, where, -1).astype(np.int64)

            facts = self.pairs.find(part(a, _share(place[b]), known[a] & known[b]), _code(place[a], place[b]))
            two = self._level(PAIRS, facts[4], word[:, a], alone[b])
            previous = np.append(0, pair[:-1])
            _, one, run = np.unique(previous * len(code) + pair, return_index=True, return_inverse=True)
            u, v, w = a[previous[one]], before[one], token[one]
            all_known = known[u] & known[v] & known[w]
            [seen] = self.runs.find(part(v, _share(place[u], place[w]), all_known), _code(place[u], place[v], place[w]))
            chance = self._level(RUNS, seen, facts[:, previous[one]], two[pair[one]])[run]
            chance[begins] = two[pair[begins]]
            for name, x in (("n_tokens", np.ones(len(tokens))), ("n_known", known[token]), ("base_score", base[token]), ("score", np.log10(chance))):
                out[name].append(np.add.reduceat(x, begins, dtype=out[name][0].dtype))
        return {k: np.concatenate(v) for k, v in out.items()}


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and more, from how many counts are 1 to 4.

    Where a corpus is too small to estimate one, half of what it may be at most is taken.
    """
    y = ones / (ones + 2 * twos) if ones else 0.5
    found = [n - (n + 1) * y * more / here if here else n / 2 for n, here, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    return np.array([0.0] + [d if 0 < d < n else n / 2 for n, d in enumerate(found, 1)])


def _number_words(texts: DataFrame, folder: str, tokens_per_part: int) -> Places:
    """Count and number all words of the corpus, in the order of their hashes."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shift = np.uint64(63 - int(chars // CHARS_PER_WORD_PART).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for t, _ in _tokens(batch["text"])]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                high, low = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
                part = (keys >> shift >> np.uint64(1)).astype(np.int64)
                yield pa.RecordBatch.from_pylist(list(_blocks(part, [high, low, counts])), schema=_BLOCKS)

    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        high, low, counts = _merged(table, 2)
        keys = high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)
        for name, x in (("key", keys), ("count", counts), ("before", np.cumsum(counts) - counts)):
            write_column(folder, f"word-{name}", part, x)
        return pa.table({"part": [part], "rows": [len(keys)], "total": [int(counts.sum())]})

    done = texts.mapInArrow(count, BLOCKS).groupBy("part").applyInArrow(store, "part bigint, rows bigint, total bigint").toPandas().sort_values("part")
    low = done["part"].to_numpy(np.int64).astype(np.uint64) << shift << np.uint64(1)
    table = SortedTable(folder, "word", {"count": np.int64, "before": np.int64}, low, done["rows"].to_numpy(np.int64), done["part"].tolist())
    return Places(table, done["total"].to_numpy(np.int64) if len(done) else np.zeros(1, np.int64), tokens_per_part)


def _run_counter(places: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts three-word runs as (middle, first + 1, last, count); the first word of a text has 0 for its first."""

    def blocks(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        middle, first, last, counts = _summed([np.concatenate(c) for c in zip(*found)], 3)
        share = np.where(first > 0, _share(first - 1, last), _share(last))
        return pa.RecordBatch.from_pylist(list(_blocks(places.part(middle, share), [middle, first, last, counts])), schema=_BLOCKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for tokens, first in _tokens(batch["text"]):
                unique, token = np.unique(tokens, return_inverse=True)
                last = places.vocabulary.find(unique)[0][token]
                middle = np.append(0, last[:-1])
                middle[first[:-1]] = places.vocabulary.find(np.array([END]))[0][0]
                before = np.append(0, middle[:-1]) + 1
                before[first[:-1]] = 0
                found.append([middle, before, last, np.ones(len(last), np.int64)])
                size += len(last)
                if size >= TOKENS_PER_BLOCK:
                    yield blocks(found)
                    found, size = [], 0
        if found:
            yield blocks(found)

    return count


def learn(docs: DataFrame, text: str = "text", tokens_per_part: int = TOKENS_PER_PART) -> Model:
    """Count all words, pairs and three-word runs of ``docs`` into a model in the shared folder.

    Null texts count as empty: they hold the end mark alone.
    """
    folder = new_folder(docs.sparkSession, "word-runs")
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    places = _number_words(texts, folder, tokens_per_part)
    tokens, distinct = int(places.totals.sum()), int(places.vocabulary.rows.sum())
    per_part = -(-max(distinct, 1) // max(1, -(-distinct // tokens_per_part)))

    def store_runs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        middle, first, last, counts = _merged(table, 3)
        inside = first > 0
        # Before the first word of a text stands nothing that could differ: its pair keeps its count.
        ahead = _summed(_followers([middle, last], np.where(inside, 1, counts)), 2)
        middle, first, last, counts = (x[inside] for x in (middle, first - 1, last, counts))
        if len(counts):
            write_part(folder, "runs", part, _code(first, middle, last), [counts])
        begun = _summed(_facts([first, middle], counts), 2)
        del middle, first, last, inside
        pairs = _summed(_together(begun, ahead), 2)
        rows = [*_blocks(places.part(pairs[0], _share(pairs[1])), pairs), _summary(part, RUNS, counts)]
        return pa.Table.from_pylist(rows, schema=_BLOCKS)

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            return pa.Table.from_pylist([{"part": part, "rows": pack(_merged(table, 1))}], schema=_BLOCKS)
        one, two, *facts = _merged(table, 2)
        write_part(folder, "pairs", part, _code(one, two), facts)
        known = _summed(_together(_facts([one], facts[4]), _followers([two], np.ones(len(two), np.int64))), 1)
        return pa.Table.from_pylist([*_blocks(known[0] // per_part, known), _summary(part, PAIRS, facts[4])], schema=_BLOCKS)

    def store_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            return pa.Table.from_pylist([{"part": part, "rows": pack(_merged(table, 1))}], schema=_BLOCKS)
        place, *facts = _merged(table, 1)
        write_part(folder, "words", part, _code(place), facts)
        return pa.Table.from_pylist([_summary(part, WORDS, facts[4])], schema=_BLOCKS)

    stored = texts.mapInArrow(_run_counter(places), BLOCKS)
    for store in (store_runs, store_pairs, store_words):
        stored = stored.groupBy("part").applyInArrow(store, BLOCKS)
    # A few numbers per level from each summary part, and from each part of the words.
    level, *sums = _merged(stored.toArrow(), 1) if tokens else [np.arange(3), *[np.zeros(3, np.int64)] * 5]
    rows, ones, twos, threes, fours = (np.bincount(level, x, 3).astype(np.int64).tolist() for x in sums)
    discount = [discounts(*x) for x in zip(ones, twos, threes, fours)]
    more = rows[WORDS] - ones[WORDS] - twos[WORDS]
    dropped = ones[WORDS] * discount[WORDS][1] + twos[WORDS] * discount[WORDS][2] + more * discount[WORDS][3]
    contexts = rows[PAIRS]
    return Model(
        places, CountTable(folder, "runs", 1), CountTable(folder, "pairs", FACTS), CountTable(folder, "words", FACTS),
        per_part, tokens, distinct, contexts, discount, dropped / contexts if contexts else 1.0,
    )


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add token counts and the model's log10 chance of each text.

    ``n_tokens`` counts its words and the end mark, ``n_known`` those in the
    corpus.  ``score`` is the chance of the whole text; ten to the power of
    ``-score / n_tokens`` is its perplexity.  ``base_score`` is the chance by
    word frequency alone, 0.1 added to each count.  Null counts as empty.  Input
    columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in model.value.score(texts).values()], names)

    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"
    out = docs.withColumn("score", F.arrow_udf(score, kind)(F.col(text)))
    return out.withColumns({n: F.col("score")[n] for n in names})


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = learn(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
