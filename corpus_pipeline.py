"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierforecast.llm.near_duplicates import drop_near_duplicates
from hierforecast.llm.packing import pack_stage
from hierforecast.llm.positional_index import drop_contaminated
from hierforecast.llm.secrets import remove_secrets
from hierforecast.llm.toxicity import drop_toxic
from hierforecast.session import fresh_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(out := f"{path}/{number}-{name}")
        docs = spark.read.parquet(out)
    return docs
