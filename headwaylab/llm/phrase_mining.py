"""Mine collocations: phrases whose words meet more often than chance brings them together.

The counts live in weighted acyclic automata.  Each task sorts the phrases of its
texts and builds an automaton in which every path from the root is a phrase and
its last arc carries the count; states with equal continuations are one.  The
automata are cut by the phrases' first two words, and all cuts of a range are
united by walking them side by side and adding up weights.  The parts of a
candidate are looked up by composing an automaton of wanted parts with the counts.

A phrase can't be frequent unless its shorter parts are.  So before anything is
counted for good, one pass for each length notes hashes of the phrases that may
be frequent, and only those enter the automata.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwaylab.llm import words
from headwaylab.llm.mapped import SortedTable, new_folder, store_sorted

LONGEST = 5
#: A mark that ends a piece of text; no phrase goes across it.
PIECE_END = words.byte_set(b".,;:!?\n\x0b\x0c\r")
WORD = ~(PIECE_END | words.byte_set(b" \t"))
#: Characters of text behind each range of phrases, and words gathered before a task hands on its counts.
CHARS_PER_RANGE = 16_000_000
WORDS_AT_A_TIME = 500_000
ROOT = np.uint64(1)
_TO_32 = np.uint64(32)

#: Set in the code of a word that is counted alone, not as the beginning of a phrase.
ALONE = np.uint64(1 << 63)
_TO_32 = np.uint64(32)

HASHES = "part bigint, keys binary, counts binary"
BLOCKS = "part bigint, kind string, source binary, label binary, weight binary, target binary"
PARTS = "phrase array<bigint>, n bigint, cut int, rest boolean, part array<bigint>, found bigint"


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, words.Spans]]:
    """Codes of words, their languages, whether the next word goes on with the same piece, and where they stand."""
    langs, done = batch["lang"].to_numpy().astype(np.uint64), 0
    for data, at in words.slices(batch["text"], 4 * words.SLICE_BYTES):
        found = words.spans(words.LOWER[data], at, WORD)
        row = found.row()
        joined = np.zeros(len(row), bool)
        if len(row) > 1:
            joined[:-1] = (row[1:] == row[:-1]) & (words.count_in(PIECE_END[found.data], found.end[:-1], found.start[1:]) == 0)
        yield np.maximum(found.hashes() & ~ALONE, 1), langs[done + row], joined, found
        done += len(at) - 1


def _phrase_hashes(codes: np.ndarray, langs: np.ndarray, size: int) -> np.ndarray:
    """A hash of the language and the ``size`` words from each word on; the last few words have none."""
    total = langs[: max(len(codes) - size + 1, 0)]
    for k in range(size):
        total = words.mix(total + codes[k : k + len(total)])
    return total


def _whole(joined: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each word on lie in one piece."""
    breaks = np.append(0, np.cumsum(~joined))
    return breaks[size - 1 : len(joined)] == breaks[: len(joined) - size + 1] if len(joined) >= size else np.zeros(0, bool)


def _may_be_frequent(known: SortedTable, hashes: np.ndarray, wanted: np.ndarray, bits: int) -> np.ndarray:
    """``wanted`` without the phrases that are certainly rare."""
    out = np.zeros(len(hashes), bool)
    keys, at = np.unique(hashes[wanted] >> np.uint64(32 - bits), return_inverse=True)
    out[wanted] = (known.find(keys)[0] >= 0)[at]
    return out


def _gather(emit: Callable[..., pa.RecordBatch]) -> Callable:
    """A task that calls ``emit`` with codes, languages and joints of many words at a time."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for found in (f[:3] for batch in batches for f in _words(batch)):
            some.append(found)
            size += len(found[0])
            if size >= WORDS_AT_A_TIME:
                yield emit(*(np.concatenate(x) for x in zip(*some)))
                some, size = [], 0
        if size:
            yield emit(*(np.concatenate(x) for x in zip(*some)))

    return task


def frequent_hashes(texts: DataFrame, size: int, shorter: SortedTable | None, least: int, bits: int) -> SortedTable:
    """Hashes of all phrases of ``size`` words that occur ``least`` times, and of few others.

    The hashes are short and may fall together, which can only add phrases.
    ``shorter`` holds those of one word less.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(codes: np.ndarray, langs: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
        keep = _whole(joined, size)
        if shared.value is not None and len(keep):
            known = _may_be_frequent(shared.value, _phrase_hashes(codes, langs, size - 1), _whole(joined, size - 1), bits)
            keep &= known[:-1] & known[1:]
        keys, counts = np.unique(_phrase_hashes(codes, langs, size)[keep] >> np.uint64(32 - bits), return_counts=True)
        part = (keys >> _TO_32).astype(np.int64)
        cuts = _cuts(part)
        return pa.RecordBatch.from_arrays([
            pa.array(part[cuts[:-1]]), _binaries(keys.astype(np.uint32), cuts), _binaries(counts.astype(np.uint32), cuts)], ["part", "keys", "counts"])

    def frequent(table: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x, np.uint32) for x in table[c].to_pylist()]) for c in ("keys", "counts"))
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        keys = keys[np.add.reduceat(counts[order], first, dtype=np.int64) >= least]
        return pa.table({"key": keys.astype(np.int64) | table["part"][0].as_py() << 32})

    hashes = texts.mapInArrow(_gather(count), HASHES)
    return store_sorted(hashes.groupBy("part").applyInArrow(frequent, "key bigint"), f"phrases-{size}", {})


def _cuts(part: np.ndarray) -> np.ndarray:
    """Where each value of an ascending array begins, and its end."""
    return np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))


def _binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut into one binary value for each part, without copying them one by one."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = np.ascontiguousarray(cuts * width, np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """All numbers of a binary column."""
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x, dtype) for x in table[column].to_pylist())])


@dataclass
class Automaton:
    """Arcs of a weighted acyclic automaton, sorted by source state and label.

    A state is named by a hash of the arcs that leave it, so that equal states
    have one name in all automata; 0 is the end, ``ROOT`` the start.
    """

    source: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Automaton:
        """All arcs stored in a table; those of the roots side by side, shared states once."""
        parts = [_joined(table, c, t) for c, t in (("source", np.uint64), ("label", np.uint64), ("weight", np.int64), ("target", np.uint64))]
        order = np.lexsort(parts[1::-1])
        source, label, weight, target = (x[order] for x in parts)
        same = np.append(False, (source[1:] == source[:-1]) & (label[1:] == label[:-1])) & (source != ROOT)
        return cls(*(x[~same] for x in (source, label, weight, target)))

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arcs that leave each of ``states``: the place in ``states``, and the arc's number."""
        low, high = np.searchsorted(self.source, states), np.searchsorted(self.source, states, "right")
        owner = np.repeat(np.arange(len(states)), high - low)
        return owner, np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[owner]

    def union(self, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk all roots together, a word at a time, along phrases that reach ``least``.

        Yields for each length the phrases' last words, their summed weights and
        the places of the phrases one word shorter.
        """
        node, state, times = np.zeros(1, np.int64), np.array([ROOT]), np.ones(1, np.int64)
        while len(node):
            owner, arc = self.arcs_of(state)
            # States that several automata share are walked once, with their number.
            above, label, target, n = node[owner], self.label[arc], self.target[arc], times[owner]
            order = np.lexsort((target, label, above))
            above, label, target, n, weight = above[order], label[order], target[order], n[order], (self.weight[arc] * times[owner])[order]
            opens = np.append(True, (above[1:] != above[:-1]) | (label[1:] != label[:-1]))[: len(above)]
            first = np.flatnonzero(opens)
            total = np.add.reduceat(weight, first) if len(first) else np.zeros(0, np.int64)
            kept = total >= least
            yield label[first][kept], total[kept], above[first][kept]
            number = np.where(kept, np.cumsum(kept) - 1, -1)[np.cumsum(opens) - 1]
            on = (number >= 0) & (target != 0)
            number, target, n = number[on], target[on], n[on]
            first = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (target[1:] != target[:-1]))[: len(number)])
            node, state, times = number[first], target[first], np.add.reduceat(n, first) if len(first) else n

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """The weight of each phrase (a row of words, 0 beyond its end) in this united automaton; 0 where it has none."""
        state, weight = np.full(len(phrases), ROOT), np.zeros(len(phrases), np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T:
            alive = alive[column[alive] != 0]
            owner, arc = self.arcs_of(state[alive])
            hit = self.label[arc] == column[alive[owner]]
            weight[alive] = 0
            alive = alive[owner[hit]]
            weight[alive], state[alive] = self.weight[arc[hit]], self.target[arc[hit]]
        return weight


def build(part: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Automata of distinct phrases (rows of words, 0 beyond the end), one for each part, as rows of ``ARCS``.

    All must be sorted by part and words.  Built from the last words on, so that
    a state's name is known before the arcs that lead to it.
    """
    opens, layers = np.append(True, part[1:] != part[:-1]), []
    for column in phrases.T:
        opens = opens | np.append(True, column[1:] != column[:-1])
        layers.append(np.flatnonzero(opens))
    arcs, below = [], (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    for depth in range(phrases.shape[1] - 1, -1, -1):
        first = layers[depth]
        weight, real = np.add.reduceat(counts, first), phrases[first, depth] != 0
        target = np.zeros(len(first), np.uint64)
        target[np.searchsorted(first, below[0], "right") - 1] = below[1]
        first, weight, target = first[real], weight[real], target[real]
        label = phrases[first, depth]
        if depth:
            above = np.searchsorted(layers[depth - 1], first, "right") - 1
            group = np.flatnonzero(np.append(True, above[1:] != above[:-1]))[: len(first)]
            arc = words.mix(words.mix(words.mix(label) + weight.astype(np.uint64)) + target)
            name = np.maximum(np.add.reduceat(arc, group), 2) if len(group) else arc
            below = layers[depth - 1][above[group]], name
            source = np.repeat(name, np.diff(np.append(group, len(first))))
        else:
            source = np.full(len(first), ROOT)
        arcs.append((part[first], source, label, weight, target))
    own, source, label, weight, target = (np.concatenate(x) for x in zip(*arcs))
    order = np.lexsort((label, source, own))
    same = np.append(False, np.all([x[order][1:] == x[order][:-1] for x in (own, source, label)], axis=0))
    order = order[~same]
    cuts = np.append(np.flatnonzero(np.diff(own[order], prepend=-1)), len(order))
    return pa.RecordBatch.from_arrays([
        pa.array(own[order][cuts[:-1]]), pa.array(["arcs"] * (len(cuts) - 1)),
        *(_binaries(x[order], cuts) for x in (source, label, weight, target))], ["part", "kind", "source", "label", "weight", "target"])


def _range_of(phrases: np.ndarray, bits: int) -> np.ndarray:
    """The range of each phrase, by language and first two words: so no frequent word has all its phrases in one."""
    return (words.mix(words.mix(words.mix(phrases[:, 0]) + phrases[:, 1]) + phrases[:, 2]) >> _TO_32 >> np.uint64(32 - bits)).astype(np.int64)


def _distinct(phrases: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Automata of phrases that may repeat, one for each range."""
    part = _range_of(phrases, bits)
    order = np.lexsort((*phrases.T[::-1], part))
    part, phrases = part[order], phrases[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
    return build(part[first], phrases[first], np.add.reduceat(counts[order], first))


def count_parts(texts: DataFrame, known: Sequence[SortedTable], least: int, bits: int) -> DataFrame:
    """Count every phrase of two to ``LONGEST`` words that occurs ``least`` times, and all its parts.

    ``texts`` has ``text`` and the number ``lang``; ``known`` the hashes of
    possibly frequent phrases by length, from two words on.  Two rows for each
    way to cut a ``phrase``, after ``cut`` words: its count ``n``, one ``part``
    (the second where ``rest``) and how often that was ``found``.  Phrases are
    the language's number and five word codes, 0 beyond the end.  One more row
    for each language, without a cut, has the number of its words as ``n``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    width = LONGEST + 1

    def count(codes: np.ndarray, langs: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
        _, first, times = np.unique(words.mix(langs) + codes, return_index=True, return_counts=True)
        alone = np.zeros((len(first), width), np.uint64)
        alone[:, 0], alone[:, 1] = langs[first], codes[first] | ALONE
        names, sizes = np.unique(langs, return_counts=True)
        totals = np.zeros((len(names), width), np.uint64)
        totals[:, 0], totals[:, 1] = names, ALONE
        # The longest phrase from each word on that may be frequent.
        at, windows = np.arange(len(codes)), np.zeros((0, width), np.uint64)
        for size, table in enumerate(shared.value, 2):
            may = np.zeros(len(codes), bool)
            may[: max(len(codes) - size + 1, 0)] = _may_be_frequent(table, _phrase_hashes(codes, langs, size), _whole(joined, size), bits)
            going = may[at]
            at = at[going]
            if size == 2:
                windows = np.zeros((len(at), width), np.uint64)
                windows[:, 0], windows[:, 1], place = langs[at], codes[at], np.arange(len(at))
            else:
                place = place[going]
            windows[place, size] = codes[at + size - 1]
        return _distinct(np.concatenate([totals, alone, windows]), np.concatenate([sizes, times, np.ones(len(windows), np.int64)]), bits)

    def unite(table: pa.Table) -> pa.Table:
        phrases, node, last = np.zeros((1, 0), np.uint64), np.array([ROOT]), int(ROOT)
        arcs, wanted = [], []
        for label, weight, above in Automaton.read(table).union(least):
            phrases = np.column_stack([phrases[above], label])
            own = np.arange(last + 1, last + 1 + len(label), dtype=np.uint64)
            arcs.append((node[above], label, weight, own))
            node, last, size = own, last + len(label), phrases.shape[1] - 1
            padded = np.pad(phrases, ((0, 0), (0, width - 1 - size)))
            for cut in range(1, size):
                for rest, part in ((0, phrases[:, 1 : cut + 1]), (1, phrases[:, cut + 1 :])):
                    lines = np.zeros_like(padded)
                    lines[:, 0], lines[:, 1 : part.shape[1] + 1] = phrases[:, 0], part
                    if part.shape[1] == 1:
                        lines[:, 1] |= ALONE
                    wanted.append((lines, padded, np.column_stack([weight, np.full(len(weight), cut), np.full(len(weight), rest)])))
        one = np.array([0, sum(len(a[0]) for a in arcs)])
        batches = [pa.RecordBatch.from_arrays([
            pa.array([table["part"][0].as_py()]), pa.array(["arcs"]), *(_binaries(np.concatenate(x), one) for x in zip(*arcs))], _NAMES)] if arcs else []
        if wanted:
            lines, padded, facts = (np.concatenate(x) for x in zip(*wanted))
            part = _range_of(lines, bits)
            order = np.argsort(part, kind="stable")
            cuts = _cuts(part[order])
            none = pa.array([b""] * (len(cuts) - 1), pa.binary())
            batches.append(pa.RecordBatch.from_arrays([
                pa.array(part[order][cuts[:-1]]), pa.array(["wanted"] * (len(cuts) - 1)),
                *(_binaries(x[order], cuts) for x in (lines, padded, facts)), none], _NAMES))
        return pa.Table.from_batches(batches, _SCHEMA)

    def look_up(table: pa.Table) -> pa.Table:
        is_arcs = pc.equal(table["kind"], "arcs")
        counts, wanted = Automaton.read(table.filter(is_arcs)), table.filter(pc.invert(is_arcs))
        lines, phrases = (_joined(wanted, c, np.uint64).reshape(-1, width) for c in ("source", "label"))
        n, cut, rest = _joined(wanted, "weight", np.int64).reshape(-1, 3).T
        langs = counts.label[counts.source == ROOT]
        totals = np.zeros((len(langs), width), np.uint64)
        totals[:, 0], totals[:, 1] = langs, ALONE
        words_of = counts.compose(totals)
        totals, words_of = totals[words_of > 0], words_of[words_of > 0]
        columns = [np.concatenate(x) for x in (
            (phrases, totals), (n, words_of), (cut, 0 * words_of), (rest, 0 * words_of), (lines, totals), (counts.compose(lines), words_of))]
        return pa.table({
            "phrase": _lists(columns[0]), "n": columns[1], "cut": columns[2].astype(np.int32), "rest": columns[3].astype(bool),
            "part": _lists(columns[4]), "found": columns[5]})

    counted = texts.mapInArrow(_gather(count), BLOCKS).groupBy("part").applyInArrow(unite, BLOCKS)
    return counted.groupBy("part").applyInArrow(look_up, PARTS)


_NAMES = [c.split()[0] for c in BLOCKS.split(", ")]
_SCHEMA = pa.schema([("part", pa.int64()), ("kind", pa.string()), *((c, pa.binary()) for c in _NAMES[2:])])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.view(np.int64).ravel())


def word_names(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """The text (``word``) of each word code in the column ``key`` of ``codes``."""
    shared = texts.sparkSession.sparkContext.broadcast(store_sorted(codes.distinct(), "named-words", {}))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for codes, _, _, found in (f for batch in batches for f in _words(batch)):
            keys, first = np.unique(codes, return_index=True)
            known = shared.value.find(keys)[0] >= 0
            new = [(k, i) for k, i in zip(keys[known].tolist(), first[known].tolist()) if k not in seen]
            seen.update(k for k, _ in new)
            if new:
                yield pa.RecordBatch.from_pydict({
                    "key": [k for k, _ in new], "word": [found.data[found.start[i] : found.end[i]].tobytes().decode() for _, i in new]})

    return texts.mapInArrow(name, "key bigint, word string").dropDuplicates(["key"])


def _score(n: Column, words_in_all: Column, first: Column, rest: Column) -> Column:
    """``1000 * n * words / (first * rest)``, rounded down; in whole numbers of 38 digits."""
    wide = "decimal(38,0)"
    over = (n.cast(wide) * words_in_all.cast("decimal(20,0)")).cast(wide) * F.lit(1000).cast("decimal(5,0)")
    return F.call_function("div", over.cast(wide), (first.cast("decimal(19,0)") * rest.cast("decimal(19,0)")).cast(wide))


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 100, absorbed: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Candidates are the phrases of two to five words within a piece of text that
    occur ``least`` times (``a``).  A candidate's score is that of its weakest
    cut in two, whose parts occur ``l`` and ``r`` times among the language's
    ``n`` words.  A candidate goes if a longer one holds it ``absorbed`` percent
    of the time.  A-Z count as a-z.  Null texts are empty; a missing language is
    ``und``.  Repeated rows count as often as they stand.
    """
    spark = docs.sparkSession
    names = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    number = F.shiftrightunsigned(F.xxhash64("lang"), 1) + 1
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang")).select("text", number.alias("lang"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = (chars // CHARS_PER_RANGE).bit_length()
    known: list[SortedTable] = []
    for size in range(2, LONGEST + 1):
        known.append(frequent_hashes(texts, size, known[-1] if known else None, least, bits))
    folder = new_folder(spark, "phrases")
    count_parts(texts, known, least, bits).write.parquet(folder)
    parts = spark.read.parquet(folder)

    totals = parts.where("cut = 0").select(F.col("phrase")[0].alias("code"), F.col("n").alias("words")).join(
        names.distinct().select("lang", number.alias("code")), "code")
    held = parts.where("cut > 0").where(F.col("n") * 100 >= F.col("found") * absorbed).select(F.col("part").alias("phrase")).distinct()
    cuts = parts.where("cut > 0").groupBy("phrase", "n", "cut").agg(
        F.max(F.when(~F.col("rest"), F.col("found"))).alias("l"), F.max(F.when(F.col("rest"), F.col("found"))).alias("r"))
    scored = cuts.withColumn("code", F.col("phrase")[0]).join(F.broadcast(totals), "code")
    scored = scored.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("words").alias("n")).agg(
        F.min(F.struct(_score(F.col("n"), F.col("words"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest"))
    scored = scored.join(held, "phrase", "left_anti").select("lang", "phrase", "a", "n", "weakest.score", "weakest.l", "weakest.r")
    # All that tie with the last place stay until their words are known.
    by_score = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("rank") <= top).drop("rank")
    chosen = new_folder(spark, "phrases")
    best.write.parquet(chosen)
    best = spark.read.parquet(chosen)
    places = best.select("lang", "phrase", F.posexplode(F.slice("phrase", 2, LONGEST)).alias("place", "key")).where("key <> 0")
    spelt = places.join(word_names(texts, places.select("key")), "key").groupBy("lang", "phrase").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("text"))
    ranked = best.join(spelt, ["lang", "phrase"]).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "text")))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The first 2,000 collocations of every language in the documents."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
