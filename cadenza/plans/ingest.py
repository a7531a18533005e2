"""Ingest jobs: typed loads of the catalog and ratings, keyed layouts and the search feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir
from cadenza.sources.publish import publish, publish_keyed, read_published
from cadenza.sources.tables import read_table


def search_feed(music: DataFrame) -> DataFrame:
    """``(id, doc)``: one JSON object per song with keys mid, name, intro, tag, pic; nulls kept."""
    doc = F.to_json(F.struct("mid", "name", "intro", "tag", "pic"), {"ignoreNullFields": "false"})
    return music.select(F.col("mid").alias("id"), doc.alias("doc"))


def search_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the catalog's search feed whole: one document per song id."""
    out = out_dir or new_run_dir(spark, "search")
    publish(search_feed(read_table(spark, base_dir, "music")), out, "search_documents")
    return read_published(spark, out, "search_documents")


def catalog_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog with its declared schema, publish it laid out by ``mid`` and build the feed."""
    out = out_dir or new_run_dir(spark, "catalog")
    music = read_table(spark, base_dir, "music")
    publish_keyed(music, out, "music", ["mid"])
    catalog = read_published(spark, out, "music")
    publish(search_feed(catalog), out, "search_documents")
    return catalog.select("mid", "name", "intro", "tag", "pic")


CATALOG_INGEST_SQL = "SELECT mid, name, intro, tag, pic FROM music"


def ratings_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ratings, set aside rows without a time, and publish the rest by user and by song.

    Two copies are laid out, one range-partitioned and sorted by ``uid`` and one by ``mid``, so
    both per-user and per-song reads skip all but the matching row groups.
    """
    out = out_dir or new_run_dir(spark, "ratings")
    ratings = read_table(spark, base_dir, "ratings")
    publish(ratings.filter(F.col("ts").isNull()), out, "rating_rejects")
    accepted = ratings.filter(F.col("ts").isNotNull())
    publish_keyed(accepted, out, "ratings_by_user", ["uid", "ts"])
    published = read_published(spark, out, "ratings_by_user")
    publish_keyed(published, out, "ratings_by_song", ["mid", "ts"])
    return published.select("uid", "mid", "score", "ts")


RATINGS_INGEST_SQL = "SELECT uid, mid, score, ts FROM ratings WHERE ts IS NOT NULL"
