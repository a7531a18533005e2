"""Runnable jobs over the ``documents``, ``embeddings`` and ``labels`` tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (byte_bpe, exact_dedup, licenses, mixing, near_text, near_vectors, packing, phrases, pii, quality, runs,
                         secrets, toxicity)
from cadenza.llm.staging import read_input
from cadenza.session import new_run_dir

RANKS = "byte_bpe_multi_50k.tiktoken"


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts for each base kind, a digest of the base spans and all spans as text."""
    kept = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *[_count(kind) for kind in base], F.sha2(_listed(kept), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_report(pii.with_personal_data(docs).select("doc_id", "spans"), ("email", "ip", "card", "phone"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions, through a ledger that starts empty."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, new_run_dir(spark, "blob-ledger"), ["doc_id"])
    return _span_report(found, ("assign", "access", "hex"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    found = exact_dedup.exact_copies(read_input(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of texts that share at least 85 % of their three-word shingles."""
    found = near_text.near_copies(read_input(spark, tables_dir, "documents"), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others have a cosine of 0.95 or more with it, and its group."""
    found = near_vectors.near_vectors(read_input(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture in which small sources occur up to twice as often, with their places."""
    mixed = mixing.mixed_sources(read_input(spark, tables_dir, "documents").select("doc_id", "source", "text"), repeats=2.0)
    return mixed.select("doc_id", "source", F.col("_pass").cast("int").alias("pass"), F.col("_place").alias("place"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, with their coverage of the known wording."""
    found = licenses.with_licenses(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _labels(spark: SparkSession, tables_dir: str, name: str, held_out: Column) -> DataFrame:
    """``(id, label)`` to learn from."""
    return read_input(spark, tables_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col(name).alias("label"))


def _judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return (scores.withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), *more))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, with the labelled examples that say so."""
    held_out = _held_out(3, 1)
    scores = toxicity.toxicity_scores(read_input(spark, tables_dir, "documents"), _labels(spark, tables_dir, "toxic", held_out))
    return _judged(scores, held_out, "evidence")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    held_out = _held_out(4, 2)
    scores = quality.quality_scores(read_input(spark, tables_dir, "documents"), _labels(spark, tables_dir, "quality", held_out))
    return _judged(scores, held_out)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as BPE tokens and back: token count and digests of the ids and the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_input(spark, tables_dir, "documents")
    ids = docs.select("doc_id", byte_bpe.encode(spark, F.coalesce("text", F.lit("")), ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def word_runs(docs: DataFrame) -> DataFrame:
    """For every document, how many periodic runs its words have, the most repetitive one, and digests of
    all runs and of the text without their repeats."""
    found = runs.with_runs(docs.select("doc_id", "text"))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", "runs", "kept", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_input(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of up to 1024: the place and a checksum of every piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.token_pieces(read_input(spark, tables_dir, "documents"), vocabulary)
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
