"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and gets what the one before it kept. All but the last
return the columns of ``documents``. Nulls, empty texts, repeated rows and empty tables pass through
every stage as its operator describes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import byte_bpe, exact_dedup, mixing, near_text, toxicity
from cadenza.llm.queries import RANKS
from cadenza.llm.staging import read_input, staged


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.7, learnt from all labels."""
    labels = read_input(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, labels)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_text.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mixed_sources(docs, repeats=2.0).drop("_pass", "_place")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = byte_bpe.encode(spark, F.coalesce("text", F.lit("")), ranks).alias("ids")
    return docs.select("doc_id", "source", ids).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mixture", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage before the next reads it."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
