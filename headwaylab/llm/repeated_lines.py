"""Delete later copies of passages that documents share line by line.

Every document is a sequence of lines.  The suffix array of all these sequences
puts equal passages next to each other; it is built by prefix doubling: lines
are ranked first, then runs of two, four and more lines, each by the ranks of
their halves.  Suffixes that share a prefix form an interval of the array, and
the ranks of the prefix's two overlapping power-of-two runs name that interval.
Of each interval of passages with enough words, the first in document order
stays and the others are deleted.

A passage with ``min_words`` words or more is made up of shortest runs that
reach that number, each beginning or ending at one of its lines.  So only these
runs are looked up, and doubling ends at the longest of them, however long the
documents are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwaylab.operators.common import number_rows

_DOC = ["doc", "copy"]
#: What separates words, line ends of other systems included.
BLANKS = " \t\n\x0b\x0c\r"


def _lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """One row per line that has a word: its number among them (``seq``) and among all (``line_no``)."""
    numbered = F.transform(F.split(F.col(text), "\n"), lambda x, i: F.struct(i.alias("no"), F.btrim(x, F.lit(BLANKS)).alias("line")))
    filled = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("copy"),
                         F.posexplode(F.filter(numbered, lambda x: x["line"] != "")).alias("seq", "x"))
    return filled.select(*_DOC, "seq", F.col("x.no").alias("line_no"), F.xxhash64("x.line").alias("line"),
                         F.size(F.split("x.line", r"\s+")).alias("words"))


def _shared_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur elsewhere too, where enough of them follow one another."""
    place = F.struct(*_DOC, "seq")
    shared = lines.groupBy("line").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    found = lines.join(shared.select("line"), "line", "left_semi").distinct()
    found = found.withColumn("stretch", F.col("seq") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("seq")))
    whole = Window.partitionBy(*_DOC, "stretch")
    return found.withColumn("total", F.sum("words").over(whole)).where(F.col("total") >= min_words).drop("total")


def _rank(places: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the rank, in sorted order, of ``keys`` among all that occur twice or more; else null."""
    twice = places.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(F.count("*").alias("n"))
    ranks = number_rows(twice.where("n > 1").select(*keys), [F.col(k) for k in keys], name)
    return places.join(ranks, keys, "left")


def later_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Lines inside a later copy of a passage: ``doc``, ``copy`` (hash of the text) and ``line_no`` from 0."""
    stretch = Window.partitionBy(*_DOC, "stretch").orderBy("seq")
    places = _shared_stretches(_lines(docs, text, doc_id), min_words)
    places = places.withColumn("after", F.sum("words").over(stretch)).withColumn("before", F.col("after") - F.col("words"))
    # The shortest run with enough words that begins at a line, and the one that ends there.
    ahead = Window.partitionBy(*_DOC, "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*_DOC, "stretch").orderBy("after").rangeBetween(1 - min_words, 0)
    places = places.withColumns({
        "from_here": F.when(F.max("after").over(ahead) - F.col("before") >= min_words, F.count("*").over(ahead)),
        "to_here": F.when(F.col("after") - F.min("before").over(behind) >= min_words, F.count("*").over(behind)),
    })
    places = _rank(places, ["line"], "rank0").checkpoint()
    longest = places.agg(F.max(F.greatest("from_here", "to_here"))).first()[0] or 1
    levels = int(longest).bit_length()
    for k in range(1, levels):
        half = places.withColumn("next", F.lead(f"rank{k - 1}", 1 << (k - 1)).over(stretch))
        places = _rank(half, [f"rank{k - 1}", "next"], f"rank{k}").drop("next").checkpoint()

    # A run of n lines is named by its first and last 2**k lines, with 2**k the largest power within n.
    heads = F.array(*[F.col(f"rank{k}") for k in range(levels)])
    tails = F.array(*[F.lag(f"rank{k}", (1 << k) - 1).over(stretch) for k in range(levels)])
    places = places.select(*_DOC, "stretch", "seq", "line_no", "before", "after", "from_here", "to_here", heads.alias("heads"), tails.alias("tails"))
    level = lambda n: F.floor(F.log2(n)).cast("int")
    pick = lambda ranks, n: F.get(ranks, level(F.col(n)))
    runs = places.select(
        *_DOC, "stretch", "seq", "line_no",
        F.struct(F.col("seq").alias("start"), F.col("from_here").alias("n"), pick(F.col("heads"), "from_here").alias("head"),
                 pick(F.last("tails").over(ahead), "from_here").alias("tail")).alias("first"),
        F.struct((F.col("seq") - F.col("to_here") + 1).alias("start"), F.col("to_here").alias("n"),
                 pick(F.first("heads").over(behind), "to_here").alias("head"), pick(F.col("tails"), "to_here").alias("tail")).alias("last"),
    )
    runs = runs.select(*_DOC, F.explode(F.array("first", "last")).alias("r")).select(*_DOC, "r.*")
    runs = runs.where("n is not null and head is not null and tail is not null").distinct().checkpoint()
    place = F.struct(*_DOC, "start")
    kept = runs.groupBy("n", "head", "tail").agg(F.min(place).alias("original"))
    later = runs.join(kept, ["n", "head", "tail"]).where(place != F.col("original"))
    later = later.groupBy(*_DOC, "start").agg((F.col("start") + F.max("n")).alias("end"))

    # A line is covered if a deleted run that begins at or before it ends after it.
    at = places.select(*_DOC, "seq", "line_no").withColumn("end", F.lit(None).cast("long"))
    marks = at.unionByName(later.select(*_DOC, F.col("start").alias("seq"), F.lit(None).cast("int").alias("line_no"), "end"))
    so_far = Window.partitionBy(*_DOC).orderBy("seq")
    covered = marks.withColumn("reach", F.max("end").over(so_far))
    return covered.where("line_no is not null and reach > seq").select(*_DOC, "line_no")


def delete_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of passages of ``min_words`` words or more.

    A passage is a run of whole lines; lines without words between them don't
    matter.  Its first copy, by document id and place, stays.  All rows and
    columns come back; a document that only repeats others keeps an empty text.
    Null texts stay null.  Rows with equal id and text are one document, changed
    alike; a missing id counts as an id before all others.
    """
    cut = later_copies(docs, text, doc_id, min_words).groupBy(*_DOC).agg(F.collect_list("line_no").alias("cut"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_of"), F.xxhash64(text).alias("copy_of"))
    joined = rows.join(cut, F.col("doc_of").eqNullSafe(F.col("doc")) & (F.col("copy_of") == F.col("copy")), "left")
    lines = F.split(F.col("row")[text], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
    short = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    changed = F.when(F.col("cut").isNull(), F.col("row")[text]).otherwise(short)
    return joined.select(F.col("row").withField(f"`{text}`", changed).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, passages that an earlier document has already shown deleted."""
    return delete_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
