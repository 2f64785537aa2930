"""The text operators against plain versions of the same rules, on small odd tables.

All texts are made up for these tests.
"""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from headwaylab.llm import (
    benchmark_overlap, kneser_ney, language_ppm, licences, line_quality, main_text,
    piece_encoding, quality_ranking, repeated_lines, simhash,
)
from headwaylab.llm.graph import connected
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "One."), (4, "One."), (None, "No id here."), (5, "é" * 3000 + " ß " * 4000),
    (6, "Same line again.\n" * 60), (7, "A b c d e f a b c d e f"), (8, "naïve  Ünïcode text\r\nhere 你好 🎉"),
    (9, "word### word### | a | b | $$$"), (9, "another text with the same id"),
]


def documents(spark, rows=ODD):
    """The rows with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns({c: F.lit("own") for c in ("row", "doc", "copy", "key", "print", "part", "line")})


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_every_operator_takes_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(4, 1), (9, 0), (None, 1), (6, None)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, None), (None, "a b"), (2, "")], "item_id bigint, text string")
    known = licences.known_licences(spark)
    vocabulary = piece_encoding.load_vocabulary()
    for docs in (documents(spark), documents(spark, ODD[:0])):
        ranking = quality_ranking.learn_quality(docs, labels)
        langs = language_ppm.learn_languages(docs.withColumn("lang", F.lit("xx")))
        results = [
            quality_ranking.score_quality(docs, ranking), repeated_lines.delete_repeated_passages(docs),
            kneser_ney.score_texts(docs, kneser_ney.learn(docs)), benchmark_overlap.mark_benchmark(docs, items),
            language_ppm.predict_language(docs, langs), piece_encoding.encode_pieces(docs, vocabulary),
            licences.find_licences(docs, known), line_quality.text_counts(line_quality.clean_lines(docs)),
            main_text.extract_main_text(docs.withColumn("url", F.lit(None).cast("string")), html="text"),
        ]
        for result in results:
            assert result.where("row = 'own' and copy = 'own'").count() == docs.count()
            assert len(set(result.columns)) == len(result.columns)
        assert simhash.near_groups(docs).count() == docs.count()
        assert simhash.one_per_group(docs).count() <= docs.count()


def test_counts_of_words_symbols_and_repeats(spark):
    for r in line_quality.text_counts(documents(spark)).collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["n_repeat_words"] == len(covered)


def test_line_cleaning_removes_menus_and_keeps_prose(spark):
    prose = "It rained all day, and the road was closed until the evening.\nNobody minded much."
    rows = [(1, prose), (2, "Home | News | Sport | Shop\n" + prose), (3, "Home | News | Sport | Shop\nAccept cookies")]
    out = {r["doc_id"]: r for r in line_quality.clean_lines(documents(spark, rows)).collect()}
    assert out[1]["text"] == out[2]["text"] == prose and out[1]["kept"] and out[2]["kept"]
    assert out[3]["text"] == "" and not out[3]["kept"]


def plain_print(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints(spark):
    expected = sorted(f"{plain_print(t):016x}" for _, t in ODD)
    assert sorted(r["fingerprint"] for r in simhash.near_groups(documents(spark)).collect()) == expected


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_links_lose_no_pair(spark, distance):
    draw = random.Random(distance)
    prints = set()
    for _ in range(25):
        base = draw.getrandbits(64)
        for _ in range(15):
            x = base
            for _ in range(draw.choice([0, 1, 2, 3])):
                x ^= 1 << draw.randrange(64)
            prints.add(x - (1 << 64) if x >> 63 else x)
    root = {x: x for x in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    got = {r["node"]: r["root"] for r in connected(simhash.near_links(spark.createDataFrame([(x,) for x in prints], "print bigint"), distance)).collect()}
    assert {x: got.get(x, x) for x in prints} == {x: top(x) for x in prints}


def test_long_chain_is_one_group(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected(chain).collect()} == {0}


def plain_deletion(rows, least):
    lines = [[(n, x.strip(" ")) for n, x in enumerate(t.split("\n")) if x.strip(" ")] for _, t in rows]
    gone = defaultdict(set)
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for e in range(d + 1):
                for j in range(i if e == d else len(lines[e])):
                    k = size = 0
                    while i + k < len(own) and j + k < len(lines[e]) and own[i + k][1] == lines[e][j + k][1]:
                        size += len(own[i + k][1].split())
                        k += 1
                    if size >= least:
                        gone[d].update(n for n, _ in own[i : i + k])
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[d]) for d, (i, t) in enumerate(rows)}


@pytest.mark.parametrize("least", [1, 5, 9])
def test_later_copies_of_passages_go(spark, least):
    draw = random.Random(least)
    lines = ["a b", "c", "d e f", "g h", "i", "", "  ", "j k l m"]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(14)))) for i in range(14)]
    rows += [(20, rows[3][1]), (21, f"{rows[4][1]}\nx\n{rows[5][1]}")]
    out = repeated_lines.delete_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), min_words=least)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == plain_deletion(rows, least)


def test_benchmark_windows(spark):
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Short item"), (3, "three four five six seven eight nine ten eleven twelve")]
    rows = [(1, "x ONE, two three-four five six seven eight nine ten y"), (2, "a short item. Short. item"), (3, "one two three"), (4, None),
            (5, "one two three four five six seven eight nine ten eleven twelve")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (1, 1000):
        out = benchmark_overlap.mark_benchmark(documents(spark, rows), items, block_words=block)
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in out.collect()}
        assert got == {1: (12, 10, ["1"]), 2: (5, 4, ["2"]), 3: (3, 0, []), 4: (0, 0, []), 5: (12, 12, ["1", "3"])}
    passage = out.where("doc_id = 1").first()["passages"][0]
    assert rows[0][1][passage["start"] : passage["end"]] == "ONE, two three-four five six seven eight nine ten"


def plain_chances(texts):
    """The chance of a word after two others by the same formulas, counted with dictionaries."""
    texts = [[None, *WORD.findall((t or "").translate(LOWER)), None] for t in texts]
    runs = Counter(tuple(t[i : i + 3]) for t in texts for i in range(len(t) - 2))
    pairs = Counter(r[1:] for r in runs) + Counter(tuple(t[:2]) for t in texts)
    words = Counter(p[1] for p in pairs)
    levels = []
    for counts in (words, pairs, runs):
        below, after = kneser_ney.discounts(*[sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)]), defaultdict(list)
        for key, n in counts.items():
            after[key[:-1] if isinstance(key, tuple) else ()].append(n)
        levels.append((counts, below, after))

    def chance(*run):
        counts, below, after = levels[len(run) - 1]
        shorter = chance(*run[1:]) if len(run) > 1 else 1 / (len(words) + 1)
        seen = after.get(run[:-1])
        if not seen:
            return shorter
        n = counts[run if len(run) > 1 else run[0]]
        return (max(n - below[min(n, 3)], 0) + sum(below[min(c, 3)] for c in seen) * shorter) / sum(seen)

    return chance, words


@pytest.mark.parametrize("per_part", [2_000_000, 50])
def test_language_model_equals_a_plain_one(spark, per_part):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("The cat sat on the mat a dog ran far".split(), k=rng.randrange(12))) for _ in range(60)]
    texts += [None, "", "one", "the the the the the", "the cat sat " * 300, texts[0], texts[0]]
    chance, words = plain_chances(texts)
    for run in (("the", "cat"), (None,), ("never", "seen"), (None, "one")):
        assert sum(chance(*run, w) for w in [*words, "unseen"]) == pytest.approx(1)
    model = kneser_ney.learn(documents(spark, list(enumerate(texts))), tokens_per_part=per_part)
    tries = [*texts, "unseen words here", "dog unseen the cat", "far far away on the mat", "One"]
    for r in kneser_ney.score_texts(documents(spark, list(enumerate(tries))), model).collect():
        words = [None, *WORD.findall((r["text"] or "").translate(LOWER)), None]
        expected = sum(np.log10(chance(*words[max(i - 2, 0) : i + 1])) for i in range(1, len(words)))
        assert r["score"] == pytest.approx(expected, rel=1e-9), r["text"]
        assert r["n_tokens"] == len(words) - 1


def test_language_model_without_texts_to_learn_from(spark):
    model = kneser_ney.learn(documents(spark, ODD[:0]))
    [row] = kneser_ney.score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row["n_tokens"], row["n_known"]) == (3, 0) and np.isfinite(row["score"])


def test_language_code_lengths_are_chances():
    grams = np.array([int.from_bytes(x, "little") for x in (b"abcd", b"bcda", b"cdab")])
    model = language_ppm.build_model({"x": (grams, np.array([3, 2, 1])), "y": (grams[:1], np.array([4]))})
    assert np.allclose(np.exp2(-model.bits.astype(float)).sum(axis=1), 1, atol=1e-4)


def test_languages_and_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    langs = language_ppm.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = quality_ranking.quality_scores(spark, folder).where("held_out")
    scores = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scores.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_pieces_equal_the_library_and_decode_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.load_vocabulary(path)
    draw = random.Random(1)
    parts = ["a", "b", " ", "  ", "the", "ing", "你", "é", "\n", "=", "--", "🎉", " " * 19]
    texts = [t or "" for _, t in ODD] + ["".join(draw.choice(parts) for _ in range(60)) for _ in range(400)]
    coded = vocabulary.encode(texts)
    assert [x.tolist() for x in coded] == library.encode(texts)
    assert [vocabulary.decode(x) for x in coded] == texts
    out = piece_encoding.decode_pieces(piece_encoding.encode_pieces(documents(spark), vocabulary), vocabulary, text="back")
    assert all(r["back"] == (r["text"] or "") and r["restored"] for r in out.collect())


def test_main_text_by_markup_and_by_site(spark):
    page = ("<html><title>t</title><nav>Home</nav><div class=ad>Buy &lt;now&gt;</div><article><h1>Title</h1><p>One &amp;\n two<br>three<p>Four "
            "<script>x('</p>')</script><div class='comments'>Nice!</div></article><footer>f</footer>")
    site = [(i, f"http://s.example/{i}", f"<div class=top>News Sport</div><div class=b>Story {i}<p>{'more ' * i}</p></div>") for i in range(6)]
    rows = [(10, "http://a.example/", page), (11, None, None), *site]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in out.collect()}
    assert got[10] == ("Title\n\nOne & two three\n\nFour", 28) and got[11] == ("", 0)
    assert [got[i][0].startswith(f"Story {i}") for i in range(6)] == [True] * 6


@pytest.mark.parametrize("wrapper", [
    "div class='content-sidebar-wrap'", "div class='has-sidebar'", "div class='no-sidebar'", "div class='elementor-widget'", "form id=all", "div class=widget"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_of_wrappers_do_not_remove_the_text(wrapper, element):
    page = (f"<body><{wrapper}><div class='site-footer'>Imprint</div><{element}><h1>Title</h1><p>The whole story.</p>"
            f"<div class='post-comments'>Nice, and much longer than the story!</div></{element}></{wrapper.split()[0]}><nav>Home</nav>")
    assert [text for *_, text in main_text.page_blocks(page)] == ["Title", "The whole story."]


def test_text_after_an_empty_icon_stays():
    page = "<p>One <svg class='i' />two</p><svg><path d=''/><text>no</text></svg><p>Three</p>"
    assert [text for *_, text in main_text.page_blocks(page)] == ["One two", "Three"]


def test_boxes_repeated_inside_articles_go_and_repeated_articles_stay(spark):
    page = "<article><h1>Story {0}</h1><p>{1}</p><div class=box>Read our free letter</div><p>End {0}</p></article><div class=ad>Ad {2}</div>"
    rows = [(i, f"http://s.example/{i}", page.format(i, "more " * i, i)) for i in range(1, 7)]
    rows += [(10 + i, f"http://t.example/{i}", page.format("one", "same text", i)) for i in range(6)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert got[3] == "Story 3\n\nmore more more\n\nEnd 3"
    assert {got[10 + i] for i in range(6)} == {"Story one\n\nsame text\n\nRead our free letter\n\nEnd one"}


@pytest.mark.parametrize("n_pages, n_alike", [(4, 2), (30, 10)])
def test_near_copies_of_a_page_do_not_cost_a_site_its_articles(spark, n_pages, n_alike):
    page = "<div class=date>Day {0}</div><div class=body><p>{1}</p></div><div class=box>Read our free letter</div>"
    texts = ["The same long story on several pages." if i < n_alike else f"Story number {i} is on one page only." for i in range(n_pages)]
    rows = [(i, f"http://s.example/{i}", page.format(i, text)) for i, text in enumerate(texts)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r["page_id"]: r["text"] for r in out.collect()} == {i: f"Day {i}\n\n{text}" for i, text in enumerate(texts)}


def test_licences_in_other_spelling(spark):
    texts = ["RELEASED under the M.I.T. Licence", "Copyright (c) 2020 Someone\nreleased under the MIT licence", "Prose.\nReleased under the MIT License.", "MIT"]
    out = licences.find_licences(documents(spark, list(enumerate(texts))), licences.known_licences(spark, {"MIT": ["Released under the MIT License."]}))
    assert found(out, "doc_id", "whole_licence", "n_notices") == [(0, None, 0), (1, "MIT", 1), (2, None, 1), (3, None, 0)]


def test_whole_licence_files_with_other_owners_and_line_breaks(spark):
    texts, rows = licences.licence_texts(), []
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "MPL-2.0"):
        for width in (50, 64, 79, 10_000):
            paragraphs = [textwrap.fill(p, width) for p in re.split(r"\n\s*\n", texts[name][0].replace("the copyright holder nor", "Some Firm nor"))]
            rows.append((f"{name} {width}", "Copyright (c) 2031 Someone Else\nAll rights reserved.\n\n" + "\n\n".join(paragraphs)))
    rows.append(("MIT titled", "The MIT License (MIT)\n\nCopyright © 2031 Someone Else\n\n" + texts["MIT"][0]))
    out = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark))
    assert {r["doc_id"]: r["whole_licence"] for r in out.collect()} == {i: i.split()[0] for i, _ in rows}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text), (2, text + " end"), (2, text + " end"), (None, text), (7, "something else entirely here"), (None, "alone without an id")]
    out = simhash.one_per_group(documents(spark, rows))
    groups = simhash.near_groups(documents(spark, rows))
    assert groups.where("doc_id = 3").first()["component_id"] == 2
    assert found(out, "doc_id") == [(2,), (7,), (None,)]


@pytest.mark.parametrize("tag, closed", [("<img alt=it's src=x>", ""), ('<a href="x"">', "</a>"), ('<b title="a > b">', "</b>"), ("<i title='>' x=\">\">", "</i>")])
def test_stray_quotes_in_tags_cost_no_text(tag, closed):
    pages = pa.array([f"<article><p>One {tag}two{closed} isn't lost</p><p>It's all there</p></article>"])
    found = [m.group() for m in main_text.TOKEN.finditer(pages[0].as_py()) if not m.group().startswith("<")]
    assert "".join(found) == "One two isn't lostIt's all there"


def test_unclosed_tags_with_many_values_take_no_time():
    page = "<a " + "x=\"1\" y='2' " * 5000
    assert sum(len(m.group()) for m in main_text.TOKEN.finditer(page)) == len(page)


@pytest.mark.parametrize("blank", ["", "\r", "\t", " \x0b\x0c\r"])
def test_line_ends_and_tabs_count_as_no_words(spark, blank):
    """Two shared passages, of 48 and of 52 words, with blanks around every line."""
    short, long = ([f"{kind} {i} w w" for i in range(n)] for kind, n in (("short", 12), ("long", 13)))
    rows = [(i, "\n".join(blank + x + blank for x in [f"own {i}", *short, f"mid {i}", *long])) for i in (1, 2)]
    out = {r["doc_id"]: r["text"] for r in repeated_lines.delete_repeated_passages(documents(spark, rows)).collect()}
    assert out[1] == rows[0][1]
    assert [x.strip() for x in out[2].split("\n") if x.strip()] == ["own 2", *short, "mid 2"]


def test_numbers_and_signs_are_no_language(spark):
    docs = documents(spark, [(1, "½ 100"), (2, "² 3 ① 4"), (3, "été"), (4, "12 a")])
    model = language_ppm.learn_languages(documents(spark, [(9, "l'été à la mer")]).withColumn("lang", F.lit("fr")))
    assert found(language_ppm.predict_language(docs, model), "doc_id", "lang_pred") == [(1, "und"), (2, "und"), (3, "fr"), (4, "fr")]
