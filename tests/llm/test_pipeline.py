"""The corpus pipeline on the smallest tables and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").cache()
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small).cache()
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert out.count() == out.select("doc_id").distinct().count() <= docs.count()
        docs = out
    assert 0 < docs.count() < before
    assert docs.where(F.col("text").rlike("@mail[0-9]")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.where(F.octet_length("piece") != F.col("length")).count() == 0


def test_odd_rows(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    twice = docs.unionAll(docs.limit(40))
    for name in ("spans", "_id", "_key", "_lines", "verdict_id", "Verdict_Key", "boilerplate", "class_id", "piece"):
        twice = twice.withColumn(name, F.lit(1))
    out = twice
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, out, odd)
    assert out.count() > 0


def test_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
