"""Prepare a corpus for training: from documents to packed sequences of token ids.

Each stage takes what the one before it kept. ``run`` writes every stage's result
to shared storage and reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm import benchmark_leaks, near_duplicates, packing, personal_data, quality
from dockflow.llm.common import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` does not reject."""
    model = quality.fit_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_apart_from_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of one length; a row is a piece of a document."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", keep_apart_from_benchmark),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
