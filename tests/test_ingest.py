from __future__ import annotations

import json
import os
import tempfile

import pytest

from cadenza.plans import ingest as I
from cadenza.sources.files import load_catalog_csv, load_ratings_csv
from cadenza.sources.tables import read_table
from harness import assert_same

CASES = [(I.catalog_ingest, I.CATALOG_INGEST_SQL), (I.ratings_ingest, I.RATINGS_INGEST_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_search_documents_round_trip(spark, data_dir):
    docs = {r.id: json.loads(r.doc) for r in I.search_documents(spark, data_dir).collect()}
    music = {r.mid: r.asDict() for r in read_table(spark, data_dir, "music").collect()}
    assert docs == music


def test_csv_loaders_set_bad_rows_aside(spark):
    folder = tempfile.mkdtemp(prefix="cadenza-csv-")
    with open(os.path.join(folder, "music.csv"), "w", encoding="utf-8") as f:
        f.write('1,A-b,"x, y",Pop_Rock|Jazz,/p.jpg\n2,C-d,,Rap,\nthree,E,,,\n')
    with open(os.path.join(folder, "ratings.csv"), "w", encoding="utf-8") as f:
        f.write("1,2,8,1664561006\n1,x,8,1664561006\n2,3,7.5,1\n")
    music, bad = load_catalog_csv(spark, os.path.join(folder, "music.csv"))
    assert sorted((r.mid, r.intro, r.tag) for r in music.collect()) == [(1, "x, y", "Pop_Rock|Jazz"), (2, None, "Rap")]
    assert bad.count() == 1
    ratings, bad = load_ratings_csv(spark, os.path.join(folder, "ratings.csv"))
    assert sorted((r.uid, r.mid, r.score) for r in ratings.collect()) == [(1, 2, 8.0), (2, 3, 7.5)]
    assert bad.count() == 1
