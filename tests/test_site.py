from __future__ import annotations

import pytest

from cadenza.operators import maintenance, site
from cadenza.plans import site as S
from harness import assert_same

CASES = [
    (S.playlist_entry_counts, S.PLAYLIST_ENTRY_COUNTS_SQL),
    (S.song_name_search, S.SONG_NAME_SEARCH_SQL),
    (S.playlist_style_search, S.PLAYLIST_STYLE_SEARCH_SQL),
    (S.admin_contains_filter, S.ADMIN_CONTAINS_FILTER_SQL),
    (S.catalog_names, S.CATALOG_NAMES_SQL),
    (S.report_columns, S.REPORT_COLUMNS_SQL),
    (S.lyric_lines, S.LYRIC_LINES_SQL),
    (S.plain_lyrics, S.PLAIN_LYRICS_SQL),
    (S.playlist_songs, S.PLAYLIST_SONGS_SQL),
    (S.playlist_scores, S.PLAYLIST_SCORES_SQL),
    (S.rating_lookup, S.RATING_LOOKUP_SQL),
    (S.entity_totals, S.ENTITY_TOTALS_SQL),
    (S.sex_distribution, S.SEX_DISTRIBUTION_SQL),
    (S.style_histogram, S.STYLE_HISTOGRAM_SQL),
    (S.admin_dashboard, S.ADMIN_DASHBOARD_SQL),
    (S.user_profile_cleanup, S.USER_PROFILE_CLEANUP_SQL),
    (S.favourite_songs, S.FAVOURITE_SONGS_SQL),
    (S.comments_with_authors, S.COMMENTS_WITH_AUTHORS_SQL),
    (S.apply_likes, S.APPLY_LIKES_SQL),
    (S.dangling_references, S.DANGLING_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_lyric_marks(spark):
    song = spark.createDataFrame(
        [(1, "[00:10.50][00:01.00]la\n[ti:x]\nfree line\n[00:07:50]b\n[01:02.25]\n"), (2, "no marks"), (3, None)],
        "id long, lyric string")
    got = sorted((r.song_id, r.idx, r.sec, r.text) for r in site.lyric_lines(song).collect())
    assert got == [(1, 0, 1.0, "la"), (1, 1, 7.0, "b"), (1, 2, 10.5, "la"), (2, 0, 0.0, "no marks")]


def test_lyric_as_of(spark):
    song = spark.createDataFrame([(1, "[00:05.00]a\n[00:05.00]b\n[00:20.00]c")], "id long, lyric string")
    lines = site.lyric_lines(song)
    pos = spark.createDataFrame([(1, 0.0), (1, 5.0), (1, 19.9), (1, 20.0)], "song_id long, position double")
    got = sorted((r.position, r.text) for r in site.lyric_at(pos, lines).collect())
    assert got == [(0.0, None), (5.0, "b"), (19.9, "b"), (20.0, "c")]


def test_playlist_integer_mean(spark):
    lists = spark.createDataFrame([(1,), (2,)], "id long")
    ranks = spark.createDataFrame([(1, 1, 10, 7), (2, 1, 11, 4)], "id long, song_list_id long, consumer_id long, score long")
    got = sorted((r.id, r.score) for r in site.playlist_scores(lists, ranks).collect())
    assert got == [(1, 5), (2, 0)]


def test_resolve_short_and_missing_requests(spark):
    song = spark.createDataFrame([(5, "Ab-Cd"), (3, "xab-q"), (9, "zz")], "id long, name string")
    req = spark.createDataFrame([("AB",), ("b-c",), ("nothing",), ("z",)], "request string")
    got = dict((r.request, r.song_id) for r in site.resolve_songs(req, song).collect())
    assert got == {"AB": 3, "b-c": 5, "nothing": None, "z": 9}


def test_routes_ratings_likes_and_user_tags(spark):
    ev = spark.createDataFrame([(1, 0, 10, 20), (2, 1, 11, 21)], "id long, type int, song_id long, song_list_id long")
    got = sorted(tuple(r) for r in site.route_targets(ev).collect())
    assert got == [(1, 0, 10, None), (2, 1, None, 21)]
    import datetime as dt
    ratings = spark.createDataFrame([(1, 5, 8.0, dt.datetime(2024, 1, 2)), (1, 5, 4.0, dt.datetime(2024, 1, 1)),
                                     (2, 5, 6.0, dt.datetime(2024, 1, 3))], "uid long, mid long, score double, ts timestamp")
    pairs = spark.createDataFrame([(1, 5), (3, 5), (1, 9)], "uid long, mid long")
    got = sorted(tuple(r) for r in site.song_rating_lookup(pairs, ratings).collect())
    assert got == [(1, 5, 6.0, 4.0), (1, 9, 0.0, None), (3, 5, 6.0, None)]
    comment = spark.createDataFrame([(1, 2), (2, None)], "id long, up long")
    likes = spark.createDataFrame([(1,), (1,), (3,)], "comment_id long")
    assert sorted(tuple(r) for r in site.apply_likes(comment, likes).collect()) == [(1, 4), (2, 0)]
    music = spark.createDataFrame([(5, "a"), (6, "b")], "mid long, name string")
    tags = spark.createDataFrame([(5, "rock"), (5, "pop"), (5, "rock")], "mid long, tag string")
    assert sorted(tuple(r) for r in site.catalog_with_user_tags(music, tags).collect()) == [(5, "a", "pop|rock"), (6, "b", None)]


def test_an_empty_request_matches_every_name(spark):
    song = spark.createDataFrame([(4, "b"), (2, "A"), (1, None)], "id long, name string")
    requests = spark.createDataFrame([("",), ("B",), ("x",)], "request string")
    assert {r.request: r.song_id for r in site.resolve_songs(requests, song).collect()} == {"": 2, "B": 4, "x": None}


def test_submitted_comments_are_stored_with_defaults_and_their_own_target(spark):
    schema = "id long, song_id long, song_list_id long, content string, type int, up long"
    # Comments made up for the test.
    table = spark.createDataFrame([(7, 1, None, " old ", 0, 3)], schema)
    new = spark.createDataFrame([(1, 5, 5, " \x01a b\t", 0, None), (2, 5, 5, " ", 1, 4), (3, 5, 5, None, 2, None)], schema)
    got = maintenance.add_rows(table, site.submitted_comments(new), "id", ["id"], {"up": 0})
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == [
        (7, 1, None, " old ", 0, 3), (8, 5, None, "a b", 0, 0), (9, None, 5, "", 1, 4), (10, None, None, None, 2, 0)]
