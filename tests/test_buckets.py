"""Bucketed tables, and look-ups of unseen songs against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F
from cadenza.sources import buckets

SCHEMA = "uid long, mid long"


def _files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(os.path.join(table, "data")) for name in names if name.endswith(".parquet")}


def test_a_change_keeps_other_rows_and_files_and_a_replay_changes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="cadenza-buckets-"), "t")
    assert buckets.read(spark, table, SCHEMA).count() == 0
    buckets.upsert(spark.range(200).select(F.col("id").alias("uid"), F.lit(1).cast("long").alias("mid")), table, ["uid"], 0)
    before = _files(table)
    change = spark.createDataFrame([(7, 2), (7, 3), (1000, 4)], SCHEMA)
    buckets.upsert(change, table, ["uid"], 1)
    added = _files(table) - before
    assert before < _files(table) and 1 <= len(added) <= 2
    buckets.upsert(spark.createDataFrame([(7, 99)], SCHEMA), table, ["uid"], 1)
    assert _files(table) == before | added
    want = {(i, 1) for i in range(200) if i != 7} | {(7, 2), (7, 3), (1000, 4)}
    assert {tuple(r) for r in buckets.read(spark, table, SCHEMA).collect()} == want
    assert buckets.read(spark, table, SCHEMA, below=1).count() == 200
    part = {tuple(r) for r in buckets.read(spark, table, SCHEMA, like=change, bucket_by=["uid"]).collect()}
    assert {(7, 2), (7, 3), (1000, 4)} <= part < want
