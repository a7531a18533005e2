"""Popularity statistics and charts over rating facts.

Every aggregate here is a partial + final hash aggregate, so a song holding a third of all
ratings costs one partial row per input partition, not one hot task. Per-group top-k uses
``row_number() <= k``, which Spark plans with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import month_key
from cadenza.functions.ordering import page, with_global_position

# The thirteen catalog genres charted by the statistics job.
GENRES = [
    "Pop_Rock", "Electronic", "Country", "RnB", "Latin", "Jazz", "International",
    "Vocal", "Rap", "New-Age", "Folk", "Reggae", "Blues",
]


def rating_counts(ratings: DataFrame) -> DataFrame:
    """All-time ratings per song: ``(mid, count)``; repeats all count."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings per song and calendar month: ``(mid, yearmonth, count)``; a null time gives a null month."""
    return (
        ratings.select("mid", month_key("ts", tz).alias("yearmonth"))
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score per song with no minimum count: ``(mid, avg)``."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def catalog_with_scores(music: DataFrame, avgs: DataFrame) -> DataFrame:
    """Catalog rows with their average score; unrated songs drop out (inner join on ``mid``)."""
    return music.join(avgs, "mid", "inner")


def genre_members(music: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``(genre, mid)`` for every genre whose lower-cased name is a substring of the lower-cased tag.

    A fixed list is matched with an array ``filter`` and ``explode`` on each catalog row: no
    join and no broadcast, and the work is a single pass over the catalog.
    """
    names = F.array(*[F.lit(g) for g in genres])
    tag = F.lower(F.col("tag"))
    hits = F.filter(names, lambda g: F.coalesce(tag.contains(F.lower(g)), F.lit(False)))
    return music.select(F.explode(hits).alias("genre"), "mid", *[c for c in music.columns if c != "mid"])


def top_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by ``order``, numbered from 1 (ties must be broken by ``order``)."""
    keys = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def genre_top(music: DataFrame, ratings: DataFrame, genres: list[str] = GENRES, k: int = 10) -> DataFrame:
    """Top ``k`` catalog songs per genre by average score, ties by ``mid``: ``(genre, rank, mid, avg)``."""
    scored = catalog_with_scores(music.select("mid", "tag"), average_scores(ratings))
    members = genre_members(scored, genres).select("genre", "mid", "avg")
    return top_per_group(members, "genre", [F.desc("avg"), F.asc("mid")], k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "mid", "avg"
    )


def recent_chart(monthly: DataFrame) -> DataFrame:
    """Monthly counts ordered newest month first, then most rated, nulls last, then ``mid``."""
    order = [F.desc_nulls_last("yearmonth"), F.desc_nulls_last("count"), F.asc("mid")]
    return with_global_position(monthly, order).select("position", "mid", "yearmonth", "count")


def all_time_chart(counts: DataFrame) -> DataFrame:
    """All-time counts ordered most rated first, then ``mid``."""
    order = [F.desc_nulls_last("count"), F.asc("mid")]
    return with_global_position(counts, order).select("position", "mid", "count")


def enrich_chart(chart: DataFrame, music: DataFrame, fields: list[str] = ("name", "intro", "tag", "pic")) -> DataFrame:
    """Attach catalog fields to chart rows; rows whose song is not in the catalog drop."""
    return chart.join(music.select("mid", *fields), "mid", "inner")


def combined_chart(recent: DataFrame, all_time: DataFrame) -> DataFrame:
    """The recent section followed by the all-time section (which has no month)."""
    return (
        recent.withColumn("section", F.lit("monthly")).withColumn("_s", F.lit(0))
        .unionByName(all_time.withColumn("section", F.lit("all_time")).withColumn("_s", F.lit(1)),
                     allowMissingColumns=True)
    )


def song_page(song: DataFrame, number: int, size: int = 15) -> DataFrame:
    """One 1-based page of the site song list in id order."""
    return page(song.select("id", "name"), [F.asc("id")], number, size).select("position", "id", "name")
