"""Site jobs: catalog pages, searches, lyrics, playlist views, lookups and the admin dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import site
from cadenza.session import new_run_dir
from cadenza.sources.publish import publish, read_published
from cadenza.sources.tables import read_table

_MARK = site.LYRIC_MARK
_KEYWORDS = "[" + ", ".join(f"'{k}'" for k in site.STYLE_KEYWORDS) + "]"


def playlist_entry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and distinct songs per playlist, 0 for empty playlists."""
    entries = read_table(spark, base_dir, "list_song").groupBy("song_list_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("song_id").alias("distinct_songs"))
    lists = read_table(spark, base_dir, "song_list").select("id")
    return lists.join(entries.withColumnRenamed("song_list_id", "id"), "id", "left").select(
        "id", F.coalesce("entries", F.lit(0).cast("long")).alias("entries"),
        F.coalesce("distinct_songs", F.lit(0).cast("long")).alias("distinct_songs"))


PLAYLIST_ENTRY_COUNTS_SQL = """
SELECT l.id, count(e.id) AS entries, count(DISTINCT e.song_id) AS distinct_songs
FROM song_list l LEFT JOIN list_song e ON e.song_list_id = l.id GROUP BY l.id
"""


def song_name_search(spark: SparkSession, base_dir: str, term: str = "ka") -> DataFrame:
    """Songs whose name contains ``term`` ignoring case."""
    return site.search_ci(read_table(spark, base_dir, "song").select("id", "name"), ["name"], term)


SONG_NAME_SEARCH_SQL = "SELECT id, name FROM song WHERE contains(lower(name), lower('ka'))"


def playlist_style_search(spark: SparkSession, base_dir: str, term: str = "欧美") -> DataFrame:
    """Playlists whose title or style contains ``term`` ignoring case."""
    lists = read_table(spark, base_dir, "song_list").select("id", "title", "style")
    return site.search_ci(lists, ["title", "style"], term)


PLAYLIST_STYLE_SEARCH_SQL = """
SELECT id, title, style FROM song_list
WHERE coalesce(contains(lower(title), lower('欧美')), false) OR coalesce(contains(lower(style), lower('欧美')), false)
"""


def admin_contains_filter(spark: SparkSession, base_dir: str, word: str = "ka") -> DataFrame:
    """Users whose username contains ``word`` exactly as typed."""
    return site.filter_contains(read_table(spark, base_dir, "consumer").select("id", "username"), "username", word)


ADMIN_CONTAINS_FILTER_SQL = "SELECT id, username FROM consumer WHERE contains(username, 'ka')"


def catalog_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist and title of every site song."""
    return site.catalog_names(read_table(spark, base_dir, "song"))


CATALOG_NAMES_SQL = """
SELECT id, string_split(name, '-')[1] AS artist, string_split(name, '-')[2] AS title FROM song
"""


def report_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """User rows with sex as a word and dates as text."""
    return site.report_columns(read_table(spark, base_dir, "consumer"))


REPORT_COLUMNS_SQL = """
SELECT id,
  CASE sex WHEN 0 THEN 'female' WHEN 1 THEN 'male' WHEN 2 THEN 'group' WHEN 3 THEN 'unknown' END AS sex_label,
  coalesce(strftime(birth AT TIME ZONE 'UTC', '%Y-%m-%d'), '') AS birth_text,
  strftime(create_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_text
FROM consumer
"""


def lyric_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed lyric rows of every site song."""
    return site.lyric_lines(read_table(spark, base_dir, "song"))


LYRIC_LINES_SQL = rf"""
WITH s AS (SELECT id AS song_id, lyric FROM song WHERE lyric IS NOT NULL),
plain AS (SELECT song_id, 0 AS line_no, 0 AS mark_no, 0.0::DOUBLE AS sec, lyric AS text
          FROM s WHERE NOT regexp_matches(lyric, '{site.BRACKETED}')),
lines AS (SELECT song_id, unnest(string_split(lyric, chr(10))) AS line,
                 unnest(range(len(string_split(lyric, chr(10))))) AS line_no
          FROM s WHERE regexp_matches(lyric, '{site.BRACKETED}')),
marks AS (SELECT song_id, line_no, regexp_replace(line, '{_MARK}', '', 'g') AS text,
                 unnest(regexp_extract_all(line, '{_MARK}')) AS mark,
                 unnest(range(len(regexp_extract_all(line, '{_MARK}')))) AS mark_no
          FROM lines WHERE regexp_matches(line, '{_MARK}')),
timed AS (SELECT song_id, line_no, mark_no,
                 CAST(substr(mark, 2, 2) AS DOUBLE) * 60
                 + CAST(regexp_extract(regexp_extract(mark, '^\[\d{{2}}:([^:\]]*)', 1), '^\d+(\.\d*)?', 0) AS DOUBLE) AS sec,
                 text
          FROM marks WHERE text <> ''),
u AS (SELECT * FROM plain UNION ALL SELECT * FROM timed)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sec, line_no, mark_no) - 1 AS INT) AS idx,
       sec, text FROM u
"""


def plain_lyrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lyrics of every site song with time marks stripped."""
    return site.plain_lyrics(read_table(spark, base_dir, "song"))


PLAIN_LYRICS_SQL = f"""
SELECT id, CASE WHEN lyric IS NULL THEN NULL
  WHEN NOT regexp_matches(lyric, '{site.BRACKETED}') THEN [lyric]
  ELSE list_transform(list_filter(string_split(lyric, chr(10)), lambda l: regexp_matches(l, '{_MARK}')),
                      lambda l: regexp_replace(l, '{_MARK}', '', 'g')) END AS lines
FROM song
"""


def playlist_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs of each playlist with their names."""
    return site.playlist_songs(read_table(spark, base_dir, "list_song"), read_table(spark, base_dir, "song"))


PLAYLIST_SONGS_SQL = """
SELECT e.id, e.song_list_id, e.song_id, s.name FROM list_song e JOIN song s ON s.id = e.song_id
"""


def playlist_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer mean user score per playlist."""
    return site.playlist_scores(read_table(spark, base_dir, "song_list"), read_table(spark, base_dir, "rank_list"))


PLAYLIST_SCORES_SQL = """
SELECT l.id, coalesce(sum(r.score) // count(r.id), 0) AS score
FROM song_list l LEFT JOIN rank_list r ON r.song_list_id = l.id GROUP BY l.id
"""


def rating_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own and average playlist score for every rated (user, playlist) pair."""
    return site.rating_lookup(read_table(spark, base_dir, "rank_list"), read_table(spark, base_dir, "consumer"),
                              read_table(spark, base_dir, "song_list"))


RATING_LOOKUP_SQL = """
WITH a AS (SELECT song_list_id, sum(score) // count(*) AS avg FROM rank_list GROUP BY song_list_id),
o AS (SELECT consumer_id, song_list_id, arg_min(score, id) AS own FROM rank_list GROUP BY ALL)
SELECT o.consumer_id, o.song_list_id, o.own, a.avg FROM o JOIN a USING (song_list_id)
WHERE o.consumer_id IN (SELECT id FROM consumer) AND o.song_list_id IN (SELECT id FROM song_list)
"""


def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of users, songs and playlists."""
    return site.count_rows({
        "users": read_table(spark, base_dir, "consumer").select("id"),
        "songs": read_table(spark, base_dir, "song").select("id"),
        "playlists": read_table(spark, base_dir, "song_list").select("id"),
    })


ENTITY_TOTALS_SQL = """
SELECT 'users' AS entity, count(*) AS n FROM consumer
UNION ALL SELECT 'songs', count(*) FROM song
UNION ALL SELECT 'playlists', count(*) FROM song_list
"""


def sex_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female (code 0) and male (code 1) user counts."""
    return site.sex_distribution(read_table(spark, base_dir, "consumer").select("sex"))


SEX_DISTRIBUTION_SQL = """
SELECT 'female' AS sex, count(*) FILTER (WHERE sex = 0) AS n FROM consumer
UNION ALL SELECT 'male', count(*) FILTER (WHERE sex = 1) FROM consumer
"""


def style_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists per style keyword."""
    return site.keyword_histogram(read_table(spark, base_dir, "song_list").select("style"), "style",
                                  site.STYLE_KEYWORDS)


STYLE_HISTOGRAM_SQL = f"""
SELECT k.keyword, count(l.id) AS n
FROM (SELECT unnest({_KEYWORDS}) AS keyword) k LEFT JOIN song_list l ON contains(l.style, k.keyword)
GROUP BY k.keyword
"""


def admin_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard panels: entity totals, user sex split and playlists per style keyword."""
    totals = entity_totals(spark, base_dir).select(F.lit("totals").alias("panel"), F.col("entity").alias("bucket"), "n")
    sexes = sex_distribution(spark, base_dir).select(F.lit("user_sex").alias("panel"), F.col("sex").alias("bucket"), "n")
    styles = style_histogram(spark, base_dir).select(F.lit("style").alias("panel"), F.col("keyword").alias("bucket"), "n")
    return totals.unionByName(sexes).unionByName(styles)


ADMIN_DASHBOARD_SQL = f"""
SELECT 'totals' AS panel, entity AS bucket, n FROM ({ENTITY_TOTALS_SQL})
UNION ALL SELECT 'user_sex', sex, n FROM ({SEX_DISTRIBUTION_SQL})
UNION ALL SELECT 'style', keyword, n FROM ({STYLE_HISTOGRAM_SQL})
"""


def user_profile_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise user profiles, write them and the flagged rows, and return the cleaned profiles."""
    out = out_dir or new_run_dir(spark, "profiles")
    cleaned = site.clean_profiles(read_table(spark, base_dir, "consumer"))
    publish(cleaned, out, "consumer_clean")
    result = read_published(spark, out, "consumer_clean")
    publish(result.filter(F.size("errors") > 0), out, "consumer_errors")
    return result


USER_PROFILE_CLEANUP_SQL = rf"""
WITH c AS (SELECT id, sex, birth,
  regexp_replace(username, '{site.EDGE_SPACE}', '', 'g') AS username,
  nullif(regexp_replace(phone_num, '{site.EDGE_SPACE}', '', 'g'), '') AS phone_num,
  nullif(regexp_replace(email, '{site.EDGE_SPACE}', '', 'g'), '') AS email FROM consumer)
SELECT id, username, phone_num, email,
  list_filter([CASE WHEN length(username) < 3 THEN 'username' END,
               CASE WHEN sex IS NULL THEN 'sex' END,
               CASE WHEN birth IS NULL THEN 'birth' END,
               CASE WHEN email IS NOT NULL AND NOT regexp_matches(email, '{site.EMAIL_PATTERN}') THEN 'email' END],
              lambda x: x IS NOT NULL) AS errors
FROM c
"""


def favourite_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The songs that each user has saved, with their details, for the personal page."""
    return site.favourite_songs(read_table(spark, base_dir, "collect"), read_table(spark, base_dir, "song"))


FAVOURITE_SONGS_SQL = """
SELECT c.id, c.user_id, c.song_id, s.name, s.introduction, s.pic, s.lyric, s.url FROM collect c JOIN song s ON s.id = c.song_id
"""


def comments_with_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with their authors, for the comment sections."""
    return site.comments_with_authors(read_table(spark, base_dir, "comment"), read_table(spark, base_dir, "consumer"))


COMMENTS_WITH_AUTHORS_SQL = """
SELECT c.id, user_id, username, avator, type, song_id, song_list_id, content, c.create_time, up
FROM comment c LEFT JOIN consumer u ON u.id = c.user_id
"""


def apply_likes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """New likes added to the comments' like counts, as a new snapshot of the comments."""
    out = out_dir or new_run_dir(spark, "apply-likes")
    publish(site.apply_likes(read_table(spark, base_dir, "comment"), read_table(spark, base_dir, "likes")), out, "comment")
    return read_published(spark, out, "comment")


APPLY_LIKES_SQL = """
SELECT id, user_id, song_id, song_list_id, content, create_time, type, up + (SELECT count(*) FROM likes l WHERE l.comment_id = c.id) AS up
FROM comment c
"""

# Every reference between the tables and the id that it must point at.
REFERENCES = {
    "ratings.uid": "consumer.id", "rank_list.consumer_id": "consumer.id", "collect.user_id": "consumer.id",
    "comment.user_id": "consumer.id", "likes.user_id": "consumer.id", "ratings.mid": "music.mid", "music.mid": "song.id",
    "list_song.song_id": "song.id", "collect.song_id": "song.id", "comment.song_id": "song.id",
    "list_song.song_list_id": "song_list.id", "rank_list.song_list_id": "song_list.id",
    "collect.song_list_id": "song_list.id", "comment.song_list_id": "song_list.id", "likes.comment_id": "comment.id",
}


def dangling_references(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """References that point at no row, counted; the values themselves go to a quarantine table."""
    out = out_dir or new_run_dir(spark, "dangling")
    tables = {name: read_table(spark, base_dir, name) for name in {r.split(".")[0] for pair in REFERENCES.items() for r in pair}}
    publish(site.dangling_rows(tables, REFERENCES), out, "quarantine", partition_by=["reference"])
    return site.dangling_counts(tables, REFERENCES, read_published(spark, out, "quarantine"))


DANGLING_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{source}' AS reference, count(v) AS total, count(v) FILTER (lost) AS dangling, count(DISTINCT v) FILTER (lost) AS missing_ids
FROM (SELECT {source.split('.')[1]} AS v, v NOT IN (SELECT {target.split('.')[1]} FROM {target.split('.')[0]}) AS lost FROM {source.split('.')[0]})
""" for source, target in REFERENCES.items())
