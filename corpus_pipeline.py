"""From raw documents to encoded training text, in five stages.

Every stage takes ``(spark, docs, tables)``, with ``tables`` the folder of the
tables that it needs besides the documents, and returns the documents that it
leaves.  The result of each is written before the next begins, so a stop costs
one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.llm.benchmark_overlap import mark_benchmark
from headwaylab.llm.folds import fold
from headwaylab.llm.piece_encoding import encode_pieces, load_vocabulary
from headwaylab.llm.quality_ranking import learn_quality, score_quality
from headwaylab.llm.repeated_lines import delete_repeated_passages
from headwaylab.llm.simhash import one_per_group
from headwaylab.session import shared_dir


#: Benchmark items of fewer words, such as one-word answers, say nothing about where a text comes from.
LEAST_ITEM_WORDS = 10
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, all other columns packed into one, so that none clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("own_columns"))


def _whole(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`_apart` packed, in their order."""
    return docs.select(*(c if c in ("doc_id", "text") else F.col("own_columns")[c].alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality is above the cut learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold(F.col("doc_id"), 3) != 1)
    model = learn_quality(docs, labels)
    return _whole(score_quality(_apart(docs), model, name="quality_score").where("quality_score >= 0.5"), docs.columns)


def delete_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without any text go."""
    short = delete_repeated_passages(_apart(docs).withColumn("whole_chars", F.length("text")))
    changed = F.length("text") < F.col("whole_chars")
    short = short.where(~F.coalesce(changed & (F.trim("text") == ""), F.lit(False)))
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("own_columns.n_chars"))
    return _whole(short.withColumn("own_columns", F.col("own_columns").withField("n_chars", n_chars)), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no ten words with the benchmark; shorter items cost no document."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    items = items.where(F.size(F.regexp_extract_all("text", F.lit(ITEM_WORD), F.lit(0))) >= LEAST_ITEM_WORDS)
    return _whole(mark_benchmark(_apart(docs), items).where("n_hit = 0"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All remaining documents with their piece ids."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", delete_repeats),
    ("near dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages on the documents in ``tables``; stages but the last are stored in the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, tables)
