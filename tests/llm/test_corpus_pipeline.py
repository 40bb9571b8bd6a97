"""The corpus stages as a whole: each hands on documents, and its decisions hold to the end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_narrows_the_documents(spark, data_dir, scratch, name):
    folder = f"{data_dir}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs
    for number, (stage, apply) in enumerate(corpus_pipeline.STAGES[:-1]):
        apply(spark, kept, folder).write.parquet(f"{scratch}/{number}")
        out = spark.read.parquet(f"{scratch}/{number}")
        assert out.columns == columns, stage
        assert out.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty(), stage
        assert out.count() > 0.3 * docs.count(), stage
        kept = out
    # One of each group of exact copies is left.
    assert kept.where("length(text) > 100").groupBy("text").count().where("count > 1").isEmpty()
    # The last stage packs every document that is left.
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    held = packed.select(F.explode("pieces.doc_id").alias("doc_id")).distinct()
    assert held.exceptAll(kept.select("doc_id").distinct()).isEmpty() and held.count() == kept.select("doc_id").distinct().count()
    whole = corpus_pipeline.run(spark, folder)
    assert whole.columns == packed.columns and whole.count() > 0
