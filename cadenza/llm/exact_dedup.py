"""Exact duplicates of texts, found by combining in three stages so that no group of copies meets in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(keyed: DataFrame, salts: int) -> DataFrame:
    """``(digest, text, keep_id, group_size)``, one row per distinct text."""
    salted = (
        keyed.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "salt", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return (
        salted.repartition("digest").groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32,
                 digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Copies are first merged within their input partition, then per salted digest, then per digest;
    every stage groups by the whole text as well as its digest. A group of copies that holds a
    third of all rows thus sends one row per partition to each salt, and one row per salt onwards.
    Only when two different texts share a digest are members matched by text too; otherwise the
    digest names the text and the text stays out of the last join.

    A null text counts as empty. The largest id stays; a null id is smaller than any other. Rows
    that repeat both id and text are all marked kept (``drop_exact_copies`` returns one of them).
    An empty table gives an empty result.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.withColumn("digest", digest(F.col("text")))
    per_digest = staged(
        _merged(keyed, salts).groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")),
        "exact-copies")
    found = keyed.select("id", "digest").join(per_digest.where("texts = 1"), "digest")
    shared = per_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = keyed.join(shared, "digest", "left_semi")
        winners = _merged(clashing, salts)
        found = found.drop("texts").unionByName(
            clashing.join(winners, ["digest", "text"]).select("digest", "id", "keep_id", "group_size"))
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The rows that ``exact_copies`` keeps, by the same three stages; here the other columns travel with
    the text, so no join looks the rows up again.
    """
    others = [c for c in docs.columns if c != text_col]
    text, name = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    row = F.struct(text.isNull().alias("no_text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
    keyed = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.struct(name.isNotNull().alias("known"), name.alias("id")).alias("place"),
                        row.alias("row"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")).withColumn("digest", _sha256(F.col("text")))
    last = [F.max_by("row", "place").alias("row"), F.max("place").alias("place")]
    kept = keyed.groupBy("digest", "salt", "text").agg(*last).repartition("digest").groupBy("digest", "text").agg(*last)
    return kept.select(*[F.when(~F.col("row.no_text"), F.col("text")).alias(c) if c == text_col else F.col("row.others").getField(c).alias(c)
                         for c in docs.columns])
