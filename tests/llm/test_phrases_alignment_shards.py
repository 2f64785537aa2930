"""Phrase mining, tokenizer alignment and sharding against plain versions.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headwaylab.llm import phrase_mining, sharding, token_alignment

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
ODD = [
    (1, None, "en"), (2, "", None), (3, " \n\t ", "en"), (4, "One, two. One two!", None), (4, "One, two. One two!", None),
    (None, "No id here", "fr"), (5, "é" * 3000 + " ß " * 4000, "de"), (6, "naïve  Ünïcode\r\nhere 你好 🎉 \x00 <|endoftext|> <s>", "xx"),
    (7, "▁ a mark that stands for a space", "en"), (8, "word word　x", "en"),
]


def documents(spark, rows=ODD):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return df.withColumns({c: F.lit("own") for c in ("key", "row", "digest", "copies", "bucket", "before", "n", "phrase")})


def plain_phrases(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, counts in f.items():
        some = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        held = {p[i:j] for p, a in some.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in some.items():
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored += [(-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]])] if p not in held else []
        out |= {(lang, i, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("words_at_a_time", [50, 500_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, words_at_a_time):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(["New", "york", "City", "of", "a", "é", "b,"], [5, 5, 4, 3, 3, 1, 1], k=draw.randrange(40))), draw.choice(["en", None, "de"]))
            for i in range(80)] + [(100 + i, "the very same line, again the very same line", "en") for i in range(9)]
    monkeypatch.setattr(phrase_mining, "WORDS_AT_A_TIME", words_at_a_time)
    monkeypatch.setattr(phrase_mining, "CHARS_PER_RANGE", 700)
    for top in (7, 2000):
        found = phrase_mining.mine_phrases(documents(spark, rows + ODD), top=top, least=5)
        assert {tuple(r) for r in found.collect()} == plain_phrases(rows + ODD, 5, top)
    assert phrase_mining.mine_phrases(documents(spark, ODD[:0])).count() == 0


def test_equal_continuations_share_states_and_union_adds_weights():
    import numpy as np
    import pyarrow as pa

    phrases = np.array([[1, 5, 6], [2, 5, 6], [3, 5, 0]], np.uint64)
    one = phrase_mining.build(np.zeros(3, np.int64), phrases, np.array([2, 2, 1]))
    table = phrase_mining.Automaton.read(pa.Table.from_batches([one]))
    assert len(table.source) == 3 + 2 + 1  # the first two phrases go on through the same states
    both = phrase_mining.Automaton.read(pa.Table.from_batches([one, one]))
    assert [(label.tolist(), weight.tolist()) for label, weight, _ in both.union(3)][:3] == [([1, 2], [4, 4]), ([5, 5], [4, 4]), ([6, 6], [4, 4])]
    assert table.compose(np.array([[2, 5, 6], [3, 5, 0], [3, 5, 6], [9, 0, 0]], np.uint64)).tolist() == [2, 1, 0, 0]


def plain_alignment(text, a, b, alphabet):
    """Numbers of tokens, groups and links of one text by walking both token sequences."""
    if not text:
        return None
    one, two = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    first = [bytes(alphabet[c] for c in t) for t in one.tokens]
    second = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
    if b"".join(first) != (" " + text).encode() or b"".join(second) != (" " + text).encode():
        return None
    groups, x, y, i, j, start = [], 0, 0, 0, 0, (0, 0)
    while i < len(first) or j < len(second):
        if x <= y:
            x, i = x + len(first[i]), i + 1
        else:
            y, j = y + len(second[j]), j + 1
        if x == y:
            groups.append((one.ids[start[0] : i], two[start[1] : j]))
            start = i, j
    return len(first), len(second), groups


def test_alignment_equals_a_walk_over_each_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    draw = random.Random(2)
    rows = ODD + [(20 + i, "".join(draw.choices("ab thé 's\n\t日🎉.12", k=60)), None) for i in range(30)] + [(90 + i, "copied text", None) for i in range(40)]
    plain = [(i, plain_alignment(t, a, b, token_alignment.byte_alphabet())) for i, t, _ in rows]
    counts = Counter((x[-1], y[-1]) for _, p in plain if p for x, y in p[2])
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    expected = []
    for i, p in plain:
        links = [(x[-1], y[-1]) for x, y in p[2]] if p else []
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in p[2]) if p else ""
        expected.append((i, *(p[:2] if p else (0, 0)), len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                         sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if p else ""))
    pair = token_alignment.TokenizerPair.load(*paths)
    out = token_alignment.align_documents(documents(spark, rows), pair)
    assert out.where("row = 'own' and digest = 'own' and copies = 'own'").count() == len(rows)
    found = [tuple(r) for r in out.select("doc_id", *token_alignment.MEASURES, "groups_sha256").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert token_alignment.align_documents(documents(spark, ODD[:0]), pair).count() == 0


def test_shards_follow_weights_and_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 300)
    docs = documents(spark, [(i, "é" * (i % 5), None) for i in range(6000)] + ODD)
    out = sharding.shard_documents(docs, 10, weights=[1] * 9 + [11]).collect()
    sizes = Counter(r["shard"] for r in out)
    assert abs(sizes[9] / len(out) - 11 / 20) < 0.03 and all(abs(sizes[i] / len(out) - 1 / 20) < 0.015 for i in range(9))
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(size))
    for r in out:
        data = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["bucket"]) == (len(data) + 16, zlib.crc32(data), "own")
    assert sharding.shard_documents(documents(spark, ODD[:0]), 3).count() == 0


def test_changed_weights_move_rows_only_where_they_must(spark):
    keys = spark.range(20_000)
    weights = [1.0] * 40
    tree = sharding.shard_tree(40, weights=weights)
    heavier = sharding.shard_tree(40, weights=[3.0, *weights[1:]])
    moved = keys.select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), sharding.shard_tree(41)).alias("grown"),
        sharding.shard_of(F.col("id"), heavier).alias("new"))
    assert {r[0] for r in moved.where("old <> grown").select("grown").distinct().collect()} == {40}
    # The heavier shard's region (0 to 19) only gains, and nothing moves between racks or shards outside it.
    assert moved.where("old <> new and new >= 20").count() == 0
    assert moved.where("old <> new and old < 20 and new >= 5").count() == 0
    with pytest.raises(ValueError):
        sharding.shard_tree(2, weights=[0, 0])
