"""Clean documents line by line, then reject those that lose too much text.

Web text mixes prose with menus, tables of links and notices.  Judging whole
documents by such lines throws good prose away, so each line is judged first
and failing lines are removed; a document is rejected only if too large a part
of its words went with them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm import words

#: Marks that end a sentence, before any closing quotes or brackets.
SENTENCE_END = re.compile(r"[.!?:;…。！？।؟][\"'”’»)\]]*\s*$")
#: Separators between the links of a menu or the cells of a table.
SEPARATORS = re.compile(r"\s[|>»·•]\s")
#: Phrases of notices and page furniture in otherwise short lines.
FURNITURE = re.compile(
    r"(?i)\b(?:cookies? (?:policy|settings)|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|"
    r"all rights reserved|enable javascript|sign in|log ?in|sign up|subscribe|share this|read more|click here|"
    r"skip to content|back to top|next page|previous page|lorem ipsum)\b"
)
SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~=_@]|!!|\?\?")
FURNITURE_WORDS = 25
MAX_SYMBOLS_PER_WORD = 0.3
REPEAT_WINDOW = 5

LINES = "struct<text:string,n_words:bigint,n_removed_words:bigint,n_removed_lines:bigint>"
COUNTS = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
          "n_repeat_words:bigint>")


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with ``n_words`` words is not running text."""
    if len(SYMBOLS.findall(line)) > MAX_SYMBOLS_PER_WORD * n_words:
        return True
    if len(SEPARATORS.findall(line)) * 4 > n_words:
        return True
    if n_words <= FURNITURE_WORDS and FURNITURE.search(line):
        return True
    # A heading or a cut sentence is short; a long line without an end is a list of links or terms.
    return not SENTENCE_END.search(line) and n_words > FURNITURE_WORDS and "," not in line


def _clean(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        kept, total, lost, lines = [], 0, 0, 0
        for line in (text.as_py() or "").split("\n"):
            n = len(line.split())
            total += n
            if n and line_fails(line, n):
                lost, lines = lost + n, lines + 1
            else:
                kept.append(line)
        out.append({"text": "\n".join(kept), "n_words": total, "n_removed_words": lost, "n_removed_lines": lines})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()),
                                    ("n_removed_words", pa.int64()), ("n_removed_lines", pa.int64())]))


def _count(texts: pa.Array) -> pa.Array:
    found: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    symbol, not_newline = words.byte_set(b"#*$%&|<>"), ~words.byte_set(b"\n")
    for data, at in words.slices(texts):
        w = words.spans(data, at, words.WORD)
        in_word = words.WORD[data] & ((data & 0xC0) != 0x80)
        lines = words.spans(data, at, not_newline)
        has_word = words.count_in(words.WORD[data], lines.start, lines.end) > 0
        _, later = words.repeated(lines.hashes()[has_word], lines.row()[has_word])
        hashes, starts = words.windows(w.hashes(), w.first, REPEAT_WINDOW)
        twice, _ = words.repeated(hashes, w.row()[starts])
        steps = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(steps, starts[twice], 1)
        np.add.at(steps, starts[twice] + REPEAT_WINDOW, -1)
        covered = np.cumsum(steps)[:-1] > 0
        found["n_words"].append(np.diff(w.first))
        found["word_chars"].append(words.count_in(in_word, at[:-1], at[1:]))
        found["n_symbols"].append(words.count_in(symbol[data], at[:-1], at[1:]))
        found["n_dup_lines"].append(np.bincount(lines.row()[has_word][later], minlength=len(at) - 1))
        found["n_repeat_words"].append(words.count_in(covered, w.first[:-1], w.first[1:]))
    columns = [pa.array(np.concatenate(v) if v else [], pa.int64()) for v in found.values()]
    return pa.StructArray.from_arrays(columns, list(found))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Remove lines that are not running text and judge each document by its loss.

    ``text`` is replaced by the lines that pass; new columns say how many words
    there were (``n_words``), how many words and lines went
    (``n_removed_words``, ``n_removed_lines``) and whether the document stays
    (``kept``): it has a word and lost at most ``max_lost`` of its words.  Input
    columns of these names are replaced.  A null text counts as empty; it comes
    back empty and is not kept.  Repeated rows are judged alike, each for itself.
    """
    clean = F.arrow_udf(_clean, LINES)
    out = docs.withColumn(text, clean(F.col(text)))
    parts = ["n_words", "n_removed_words", "n_removed_lines"]
    out = out.withColumns({c: F.col(text)[c] for c in parts}).withColumn(text, F.col(text)["text"])
    return out.withColumn("kept", (F.col("n_words") > 0) & (F.col("n_removed_words") <= max_lost * F.col("n_words")))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add plain counts of each text: words, letters in words, symbols and repetition.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text, ``n_repeat_words`` the words inside 5-word windows that the text holds
    twice or more.  Null counts as empty.  Input columns of these names are replaced.
    """
    counts = F.arrow_udf(_count, COUNTS)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    out = docs.withColumn("text_counts", counts(F.col(text)))
    return out.withColumns({c: F.col("text_counts")[c] for c in names}).drop("text_counts")


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document.

    A document fails outright with under 10 words or with over a fifth of its
    words in repeated windows; the others are kept if line cleaning leaves enough.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    judged = clean_lines(docs.withColumn("whole", F.col("text"))).select("doc_id", "whole", "kept", "n_removed_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_counts(judged, "whole").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "n_removed_words",
    )
