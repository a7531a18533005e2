"""Headerless CSV loaders of the catalog and rating files, with malformed rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import EPOCH_RANGE

_CATALOG = "mid long, name string, intro string, tag string, pic string, _corrupt_record string"
_RATINGS_RAW = "uid long, mid long, score double, epoch long, _corrupt_record string"


def load_catalog_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(music, rejects)`` from a headerless five-column CSV; quoted fields may hold commas."""
    raw = spark.read.schema(_CATALOG).option("mode", "PERMISSIVE").option("escape", '"').csv(path)
    raw = raw.persist()
    good = raw.filter(F.col("_corrupt_record").isNull() & F.col("mid").isNotNull()).drop("_corrupt_record")
    bad = raw.filter(F.col("_corrupt_record").isNotNull() | F.col("mid").isNull()).select(
        F.coalesce("_corrupt_record", F.lit("")).alias("line"))
    return good, bad


def load_ratings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(ratings, rejects)`` from headerless ``uid,mid,score,epoch_seconds`` rows; a bad number
    or a time outside years 1 to 9999 sends its row to the rejects instead of failing the job."""
    raw = spark.read.schema(_RATINGS_RAW).option("mode", "PERMISSIVE").csv(path).persist()
    ok = F.col("_corrupt_record").isNull() & F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("score").isNotNull()
    ok &= F.coalesce(F.col("epoch").between(*EPOCH_RANGE), F.lit(True))
    good = raw.filter(ok).select("uid", "mid", "score", F.timestamp_seconds("epoch").alias("ts"))
    bad = raw.filter(~ok).select(F.coalesce("_corrupt_record", F.concat_ws(",", "uid", "mid", "score", "epoch")).alias("line"))
    return good, bad
