"""A training corpus from raw documents, in stages that are written one after another.

Toxic documents go first, then those that fail the quality rules, then all but one
of each group of near duplicates; what is left is packed into training sequences.
Every stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
it kept and ``root`` the folder of raw tables, and returns whole documents; the
last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import harmonic_packing, jaccard_join, quality_rules, queries, toxicity
from shoplens.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass; it learns from three quarters of the labelled ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.train(docs, labels, ~queries.held_out(4, 2)))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return harmonic_packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents``; each stage's result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
