"""The corpus pipeline keeps clean documents and does what each stage is for."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_follow_one_another(spark):
    tables = data_dir("sf0.001")
    out = corpus_pipeline.run(spark, tables).cache()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < out.count() < docs.count()
    assert out.columns == [*docs.columns, "pieces", "restored"]
    assert out.where("not restored or n_chars <> length(text)").count() == 0
    assert out.select("doc_id").distinct().count() == out.count()


def test_stages_take_empty_tables(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_clashing_columns_odd_rows_and_short_benchmark_items(spark, tmp_path):
    """Nulls, repeats and own columns go through all stages; an item of one word costs no document."""
    tables = data_dir("sf0.001")
    names = ("quality_score", "whole_chars", "n_words", "n_hit", "items", "passages", "hit_words", "own", "key")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60)
    docs = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    docs = docs.withColumns({n: F.lit("mine") for n in names})
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("1", "the"), ("2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert out.where(" or ".join(f"{n} <> 'mine'" for n in names)).count() == 0
        if name == "benchmark decontamination":
            assert out.count() == docs.count()
