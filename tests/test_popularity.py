from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.functions.columns import month_key
from cadenza.functions.ordering import with_global_position
from cadenza.operators import charts
from cadenza.plans import popularity as P
from harness import assert_same

CASES = [
    (P.rating_counts, P.RATING_COUNTS_SQL),
    (P.monthly_rating_counts, P.MONTHLY_RATING_COUNTS_SQL),
    (P.average_scores, P.AVERAGE_SCORES_SQL),
    (P.catalog_with_scores, P.CATALOG_WITH_SCORES_SQL),
    (P.genre_members, P.GENRE_MEMBERS_SQL),
    (P.genre_top10, P.GENRE_TOP10_SQL),
    (P.recent_chart, P.RECENT_CHART_SQL),
    (P.all_time_chart, P.ALL_TIME_CHART_SQL),
    (P.chart_with_catalog, P.CHART_WITH_CATALOG_SQL),
    (P.song_page, P.SONG_PAGE_SQL),
    (P.active_users, P.ACTIVE_USERS_SQL),
    (P.monthly_top_songs, P.MONTHLY_TOP_SONGS_SQL),
    (P.popularity_statistics, P.POPULARITY_STATISTICS_SQL),
    (P.genre_chart_pages, P.GENRE_CHART_PAGES_SQL),
    (P.home_chart, P.HOME_CHART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_month_key_in_zones(spark):
    # Epoch second 1664561006 is 2022-09-30 18:03:26 UTC, already October in Shanghai.
    df = spark.createDataFrame([(1664561006,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    row = df.select(month_key("ts").alias("utc"), month_key("ts", "Asia/Shanghai").alias("sh")).first()
    assert (row.utc, row.sh) == (202209, 202210)


def test_genre_substring_is_case_blind(spark):
    music = spark.createDataFrame(
        [(1, "TRAP|jazz"), (2, None), (3, ""), (4, "pop_rock | new-age")], "mid long, tag string")
    got = {(r.genre, r.mid) for r in charts.genre_members(music).collect()}
    assert got == {("Rap", 1), ("Jazz", 1), ("Pop_Rock", 4), ("New-Age", 4)}


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = with_global_position(df, [F.desc("k")], partitions=7).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 1001))
    assert [r.k for r in out] == list(range(999, -1, -1))


def test_month_of_null_time_is_null(spark):
    df = spark.createDataFrame([(1, 2, 4.0, None), (1, 2, 6.0, dt.datetime(2022, 9, 1))],
                               "uid long, mid long, score double, ts timestamp")
    got = {(r.mid, r.yearmonth, r["count"]) for r in charts.monthly_counts(df).collect()}
    assert got == {(2, None, 1), (2, 202209, 1)}


def test_hot_song_is_pre_aggregated(spark):
    # One song holds a third of the rows; counts must be exact and aggregated before the shuffle.
    rows = spark.range(0, 3000).select(
        (F.col("id") % 50).alias("uid"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 200 + 100).cast("long").alias("mid"),
        F.lit(8.0).alias("score"), F.lit(None).cast("timestamp").alias("ts")).repartition(6)
    counts = charts.rating_counts(rows)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2 and "Exchange" in plan
    got = {r.mid: r["count"] for r in counts.collect()}
    assert got[7] == 1000 and sum(got.values()) == 3000
