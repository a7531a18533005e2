"""Popularity jobs: rating statistics, genre charts and the site's chart screens.

Each job takes the folder holding the input tables and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over views named like the tables; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import with_global_position
from cadenza.operators import charts
from cadenza.session import new_run_dir
from cadenza.sources.publish import publish, read_published
from cadenza.sources.tables import read_table

_GENRE_LIST = "[" + ", ".join(f"'{g}'" for g in charts.GENRES) + "]"
_MONTH = "CAST(year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC') AS INT)"


def rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time rating count per song."""
    return charts.rating_counts(read_table(spark, base_dir, "ratings"))


RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"


def monthly_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating count per song and UTC calendar month."""
    return charts.monthly_counts(read_table(spark, base_dir, "ratings")).select("mid", "yearmonth", "count")


MONTHLY_RATING_COUNTS_SQL = f"SELECT mid, {_MONTH} AS yearmonth, count(*) AS count FROM ratings GROUP BY ALL"


def average_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per song."""
    return charts.average_scores(read_table(spark, base_dir, "ratings"))


AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid"


def catalog_with_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows of rated songs with their average score."""
    music = read_table(spark, base_dir, "music")
    return charts.catalog_with_scores(music, charts.average_scores(read_table(spark, base_dir, "ratings"))).select(
        "mid", "name", "intro", "tag", "pic", "avg")


CATALOG_WITH_SCORES_SQL = """
SELECT m.mid, m.name, m.intro, m.tag, m.pic, a.avg
FROM music m JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a USING (mid)
"""


def genre_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog songs per fixed genre by case-insensitive substring match on the tag."""
    return charts.genre_members(read_table(spark, base_dir, "music").select("mid", "tag")).select("genre", "mid")


GENRE_MEMBERS_SQL = f"""
SELECT g.genre, m.mid FROM music m JOIN (SELECT unnest({_GENRE_LIST}) AS genre) g
  ON contains(lower(m.tag), lower(g.genre))
"""


def genre_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 catalog songs per genre by average score."""
    return charts.genre_top(read_table(spark, base_dir, "music"), read_table(spark, base_dir, "ratings"))


GENRE_TOP10_SQL = f"""
WITH a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid),
m AS (SELECT g.genre, music.mid, a.avg FROM music JOIN a USING (mid)
      JOIN (SELECT unnest({_GENRE_LIST}) AS genre) g ON contains(lower(music.tag), lower(g.genre))),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg DESC, mid) AS rank FROM m)
SELECT genre, CAST(rank AS INT) AS rank, mid, avg FROM r WHERE rank <= 10
"""


def recent_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts as the recent chart: newest month, then most rated first."""
    return charts.recent_chart(charts.monthly_counts(read_table(spark, base_dir, "ratings")))


RECENT_CHART_SQL = f"""
WITH c AS (SELECT mid, {_MONTH} AS yearmonth, count(*) AS count FROM ratings GROUP BY ALL)
SELECT row_number() OVER (ORDER BY yearmonth DESC NULLS LAST, count DESC NULLS LAST, mid) AS position,
       mid, yearmonth, count FROM c
"""


def all_time_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs by all-time rating count, most rated first."""
    return charts.all_time_chart(charts.rating_counts(read_table(spark, base_dir, "ratings")))


ALL_TIME_CHART_SQL = """
WITH c AS (SELECT mid, count(*) AS count FROM ratings GROUP BY mid)
SELECT row_number() OVER (ORDER BY count DESC, mid) AS position, mid, count FROM c
"""


def chart_with_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-time chart of catalog songs with name, intro, tag and picture."""
    counts = charts.rating_counts(read_table(spark, base_dir, "ratings"))
    joined = charts.enrich_chart(counts, read_table(spark, base_dir, "music"))
    ranked = with_global_position(joined, [F.desc("count"), F.asc("mid")])
    return ranked.select("position", "mid", "count", "name", "intro", "tag", "pic")


CHART_WITH_CATALOG_SQL = """
WITH c AS (SELECT mid, count(*) AS count FROM ratings GROUP BY mid)
SELECT row_number() OVER (ORDER BY c.count DESC, c.mid) AS position, c.mid, c.count, m.name, m.intro, m.tag, m.pic
FROM c JOIN music m USING (mid)
"""


def song_page(spark: SparkSession, base_dir: str, number: int = 3, size: int = 15) -> DataFrame:
    """Page ``number`` (1-based) of the site song list, 15 songs per page, in id order."""
    return charts.song_page(read_table(spark, base_dir, "song"), number, size)


SONG_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY id) AS position, id, name FROM song)
WHERE position BETWEEN 31 AND 45
"""


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and distinct songs that have at least one rating."""
    ratings = read_table(spark, base_dir, "ratings")
    users = ratings.select(F.lit("user").alias("kind"), F.col("uid").alias("id")).distinct()
    songs = ratings.select(F.lit("song").alias("kind"), F.col("mid").alias("id")).distinct()
    return users.unionByName(songs)


ACTIVE_USERS_SQL = """
SELECT DISTINCT 'user' AS kind, uid AS id FROM ratings
UNION ALL SELECT DISTINCT 'song' AS kind, mid AS id FROM ratings
"""


def monthly_top_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 songs per UTC month by rating count."""
    ratings = read_table(spark, base_dir, "ratings").filter(F.col("ts").isNotNull())
    monthly = charts.monthly_counts(ratings)
    top = charts.top_per_group(monthly, "yearmonth", [F.desc("count"), F.asc("mid")], 10)
    return top.select("yearmonth", F.col("rank").cast("int").alias("rank"), "mid", "count")


MONTHLY_TOP_SONGS_SQL = f"""
WITH c AS (SELECT {_MONTH} AS yearmonth, mid, count(*) AS count FROM ratings WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS rank FROM c)
SELECT yearmonth, CAST(rank AS INT) AS rank, mid, count FROM r WHERE rank <= 10
"""


def popularity_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh every rating statistic and return the genre top-10 table.

    Writes four tables under ``out_dir``, each replaced whole: all-time counts, monthly counts,
    average scores and the genre top 10. The top 10 is built from the published averages, so
    the ratings are aggregated once per statistic.
    """
    out = out_dir or new_run_dir(spark, "popularity")
    ratings = read_table(spark, base_dir, "ratings").select("uid", "mid", "score", "ts")
    music = read_table(spark, base_dir, "music")
    publish(charts.rating_counts(ratings), out, "rating_counts")
    publish(charts.monthly_counts(ratings), out, "monthly_rating_counts")
    publish(charts.average_scores(ratings), out, "average_scores")
    avgs = read_published(spark, out, "average_scores")
    scored = charts.catalog_with_scores(music.select("mid", "tag"), avgs)
    members = charts.genre_members(scored).select("genre", "mid", "avg")
    top = charts.top_per_group(members, "genre", [F.desc("avg"), F.asc("mid")], 10).select(
        "genre", F.col("rank").cast("int").alias("rank"), "mid", "avg")
    publish(top, out, "genre_top10")
    return read_published(spark, out, "genre_top10")


POPULARITY_STATISTICS_SQL = GENRE_TOP10_SQL


def genre_chart_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre top-10 rows with catalog fields, for the genre chart screens."""
    music = read_table(spark, base_dir, "music")
    top = charts.genre_top(music, read_table(spark, base_dir, "ratings"))
    return charts.enrich_chart(top, music).select(
        "genre", "rank", "mid", "avg", "name", "intro", "tag", "pic")


GENRE_CHART_PAGES_SQL = f"""
WITH t AS ({GENRE_TOP10_SQL})
SELECT t.genre, t.rank, t.mid, t.avg, m.name, m.intro, m.tag, m.pic FROM t JOIN music m USING (mid)
"""


def home_chart(spark: SparkSession, base_dir: str, rows: int = 10) -> DataFrame:
    """First ``rows`` of the home chart: monthly rows first, then all-time rows, with catalog fields.

    Each section is cut to its own top ``rows`` before the union, so only a handful of rows per
    partition ever reach the final sort.
    """
    ratings = read_table(spark, base_dir, "ratings")
    music = read_table(spark, base_dir, "music").select("mid", "name", "pic")
    monthly = charts.monthly_counts(ratings).join(music, "mid")
    m_order = [F.desc_nulls_last("yearmonth"), F.desc_nulls_last("count"), F.asc("mid")]
    recent = monthly.orderBy(*m_order).limit(rows)
    counts = charts.rating_counts(ratings).join(music, "mid")
    a_order = [F.desc("count"), F.asc("mid")]
    all_time = counts.orderBy(*a_order).limit(rows)
    both = charts.combined_chart(recent, all_time)
    order = [F.asc("_s"), F.desc_nulls_last("yearmonth"), F.desc_nulls_last("count"), F.asc("mid")]
    top = both.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "section", "mid", F.col("yearmonth").cast("int").alias("yearmonth"), "count", "name", "pic")


HOME_CHART_SQL = f"""
WITH mo AS (SELECT mid, {_MONTH} AS yearmonth, count(*) AS count FROM ratings GROUP BY ALL),
al AS (SELECT mid, count(*) AS count FROM ratings GROUP BY mid),
u AS (SELECT 0 AS s, 'monthly' AS section, mid, yearmonth, count FROM mo
      UNION ALL SELECT 1, 'all_time', mid, NULL, count FROM al),
j AS (SELECT u.*, m.name, m.pic FROM u JOIN music m USING (mid)),
r AS (SELECT *, row_number() OVER (ORDER BY s, yearmonth DESC NULLS LAST, count DESC NULLS LAST, mid) AS position FROM j)
SELECT CAST(position AS INT) AS position, section, mid, CAST(yearmonth AS INT) AS yearmonth, count, name, pic
FROM r WHERE position <= 10
"""
