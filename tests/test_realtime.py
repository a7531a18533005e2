from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadenza.plans import realtime as R
from cadenza.sources.tables import read_table
from cadenza.streaming import ratings as rs
from harness import assert_same, rows_of_spark

CASES = [
    (R.log_rating_parse, R.LOG_RATING_PARSE_SQL),
    (R.rating_stream_counts, R.RATING_STREAM_COUNTS_SQL),
    (R.latest_event_per_user, R.LATEST_EVENT_PER_USER_SQL),
    (R.recent_ratings_per_user, R.RECENT_RATINGS_PER_USER_SQL),
    (R.rating_log_forwarding, R.RATING_LOG_FORWARDING_SQL),
    (R.rating_log_replay, R.RATING_LOG_REPLAY_SQL),
    (R.enrich_stream_recs, R.ENRICH_STREAM_RECS_SQL),
    (R.unrated_stream_recs, R.UNRATED_STREAM_RECS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def _split_log(spark, base_dir):
    """Cut the log into two files in a fresh folder; returns the folder and the two parts."""
    lines = read_table(spark, base_dir, "rating_log").withColumn("_h", F.xxhash64("value") % 2)
    folder = tempfile.mkdtemp(prefix="cadenza-log-")
    first, second = lines.filter("_h = 0").drop("_h"), lines.filter("_h != 0").drop("_h")
    return folder, first, second


@pytest.mark.parametrize("job", [R.rating_stream_counts, R.latest_event_per_user, R.recent_ratings_per_user,
                                 R.rating_log_forwarding])
def test_restart_equals_batch(spark, small_dir, job):
    folder, first, second = _split_log(spark, small_dir)
    out = tempfile.mkdtemp(prefix="cadenza-out-")
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    job(spark, small_dir, out_dir=out, log_path=folder + "/*")
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    after_restart = job(spark, small_dir, out_dir=out, log_path=folder + "/*")
    whole = job(spark, small_dir)
    assert rows_of_spark(after_restart) == rows_of_spark(whole)


def test_rescore_formula(spark):
    # Candidate 100 against four recent ratings and itself; song 4 isn't similar to it.
    cands = spark.createDataFrame([(1, 9, 100)], "uid long, mid long, candidate long")
    recent = spark.createDataFrame([(1, 1, 8.0), (1, 2, 6.0), (1, 3, 2.0), (1, 4, 10.0), (1, 100, 10.0)], "uid long, mid long, score double")
    members = spark.createDataFrame([(i, i, 1) for i in (1, 2, 3, 4, 100)], "mid long, sig long, place int")
    similar = spark.createDataFrame([(100, 1, 0.9, 1), (100, 2, 0.7, 1), (100, 3, 0.8, 1), (100, 100, 1.0, 1)], "sig long, other_sig long, sim double, size long")
    row = rs.rescore(cands, recent, members, similar).first()
    assert row.score == pytest.approx(13.0 / 3 + math.log10(2), abs=1e-6)


def test_empty_list_replaces_old_one(spark):
    out = tempfile.mkdtemp(prefix="cadenza-upsert-")
    table = os.path.join(out, "lists")
    rs.upsert_snapshot(spark.createDataFrame([(1, 1, 5, 1.0), (2, 1, 6, 1.0)], "uid long, rank int, mid long, score double"),
                       table, ["uid"], 0)
    rs.upsert_snapshot(spark.createDataFrame([(1, None, None, None)], "uid long, rank int, mid long, score double"),
                       table, ["uid"], 1)
    rs.upsert_snapshot(spark.createDataFrame([(1, None, None, None)], "uid long, rank int, mid long, score double"),
                       table, ["uid"], 1)
    got = rs.read_snapshot(spark, table, "uid long, rank int, mid long, score double").filter("mid is not null")
    assert [(r.uid, r.mid) for r in got.collect()] == [(2, 6)]


def test_realtime_lists_are_ranked(spark, small_dir):
    lists = R.realtime_recommendations(spark, small_dir, files_per_trigger=1)
    rows = lists.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.uid, []).append((r.rank, r.score))
    for items in by_user.values():
        scores = [s for _, s in sorted(items)]
        assert scores == sorted(scores, reverse=True)


def test_realtime_lists_do_not_depend_on_batches(spark, small_dir):
    folder, first, second = _split_log(spark, small_dir)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    two_batches = R.user_list_upsert(spark, small_dir, log_path=folder + "/*/*.parquet", files_per_trigger=1)
    one_batch = R.user_list_upsert(spark, small_dir)
    assert rows_of_spark(two_batches) == rows_of_spark(one_batch)


def test_continuous_trigger_processes_new_files(spark, small_dir):
    folder, first, second = _split_log(spark, small_dir)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    out = tempfile.mkdtemp(prefix="cadenza-cont-")
    payloads = rs.extract_payloads(rs.read_log_stream(spark, folder + "/*/*.parquet"))
    q = rs.run_continuously(rs.forward_payloads(payloads, "parquet", {"path": out + "/feed"}), out + "/ck", "1 second")
    q.processAllAvailable()
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(out + "/feed").count()
    want = rs.extract_payloads(read_table(spark, small_dir, "rating_log")).count()
    assert got == want


def test_times_outside_the_calendar_are_rejected(spark):
    # Made-up payloads: seconds, then the same time in microseconds.
    rows = spark.createDataFrame([("1|2|8|1700000000",), ("1|2|8|1700000000000000",)], "payload string")
    assert sorted((len(r.payload), r.valid, r.ts is None) for r in rs.parse_payloads(rows).collect()) == [(16, True, False), (22, False, True)]


def test_a_single_file_in_any_file_system_is_streamed(spark, small_dir):
    counts = R.rating_stream_counts(spark, small_dir, log_path=f"file://{small_dir}/rating_log.parquet")
    assert rows_of_spark(counts) == rows_of_spark(R.rating_stream_counts(spark, small_dir))
