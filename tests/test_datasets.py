from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.operators import corpus as C
from cadenza.operators import datasets as D
from cadenza.plans import datasets as P
from cadenza.sources.tables import read_table
from harness import assert_same

CASES = [(P.attach_labels, P.ATTACH_LABELS_SQL), (P.multi_hot_labels, P.MULTI_HOT_LABELS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_folds_balanced_within_strata(spark, data_dir):
    folds = P.stratified_folds(spark, data_dir)
    per = folds.groupBy("stratum", "fold").count().groupBy("stratum").agg(
        F.max("count").alias("hi"), F.min("count").alias("lo"), F.count("fold").alias("k"), F.sum("count").alias("n"))
    for r in per.collect():
        lo = r.lo if r.k == 5 else 0
        assert r.hi - lo <= 1 or r.n < 5 and r.hi == 1
    assert sorted(folds.collect()) == sorted(P.stratified_folds(spark, data_dir).collect())


def test_fold_datasets_layout(spark):
    samples = spark.createDataFrame([(p, d, 10 * p + d) for p in range(5) for d in range(4)],
                                    "piece_id long, draw int, window long")
    folds = spark.createDataFrame([(p, p % 5) for p in range(5)], "piece_id long, fold int")
    rows = D.fold_datasets(samples, folds).collect()
    test0 = [r for r in rows if r.fold == 0 and r.split == "test"]
    train0 = [r for r in rows if r.fold == 0 and r.split == "train"]
    assert len(test0) == 1 and test0[0].draw == 0 and len(train0) == 16


def test_fit_length_and_masking(spark):
    df = spark.createDataFrame([(1, 0, [0] * 8 + list(range(4, 12)) + [2] * 8)], "piece_id long, window long, ids array<int>")
    assert len(df.select(D.fit_length("ids", 30).alias("x")).first().x) == 30
    assert df.select(D.fit_length("ids", 5).alias("x")).first().x == [0] * 5
    out = D.mask_tokens(df, strategies=("element",), p=1.0, p_random=0.0, p_keep=0.0).first()
    assert out.source == [D.MASK_ID] * 24 and out.target == df.first().ids
    kept = D.mask_tokens(df, strategies=("compound",), p=0.0).first()
    assert kept.source == df.first().ids and kept.target == [1] * 24
    drawn = D.mask_tokens(df, strategies=("element",), p=1.0, p_random=1.0, p_keep=0.0).first()
    assert all(0 <= x <= D.MASK_ID for x in drawn.source) and len(set(drawn.source[:8])) > 1 and drawn.target == df.first().ids


def test_phrase_pair_expansion(spark):
    steps = 128
    cells = [0] * 1024

    def put(phrase, feature, step, value):
        cells[(4 * phrase + feature) * steps + step] = value

    # Phrase 0: a C (chord 1) in octave 5 at level 5, on at step 0 and held through step 2.
    for s, state in ((0, 3), (1, 2), (2, 2)):
        put(0, 0, s, 1), put(0, 1, s, 5), put(0, 2, s, 5), put(0, 3, s, state)
    # Phrase 1: chord 13 (every pitch class) on at step 4 for one step, level 0 (loudest).
    put(1, 0, 4, 13), put(1, 1, 4, 2), put(1, 2, 4, 0), put(1, 3, 4, 3)
    rows = spark.createDataFrame([(7, cells, 1)], "line_no long, cells array<int>, label int")
    chords = spark.createDataFrame([(1, [0]), (13, None)], "chord_id int, classes array<int>")
    nxt = D.phrase_pair_notes(rows, chords, "next").collect()
    lead = [r for r in nxt if r.pitch == 48]
    assert len(lead) == 1 and (lead[0].bar, lead[0].pos, lead[0].duration, lead[0].velocity) == (0, 0, 6, 53 // 4)
    second = sorted(r.pitch for r in nxt if r.pitch != 48)
    assert second == list(range(12, 24))
    assert {(r.pos, r.program, r.velocity) for r in nxt if r.pitch != 48} == {((3 + 4) * 2, 80, 127 // 4)}
    acc = D.phrase_pair_notes(rows, chords, "acc").collect()
    assert {(r.pos, r.program) for r in acc if r.pitch != 48} == {(8, 0)}


def test_line_pairs_are_disjoint(spark):
    rows = spark.createDataFrame([(i, [0], i % 2) for i in range(40)], "line_no long, cells array<int>, label int")
    out = D.sample_line_pairs(rows, 5).collect()
    train = {r.line_no // 2 for r in out if r.split == "train"}
    test = {r.line_no // 2 for r in out if r.split == "test"}
    assert len(train) == 5 and len(test) == 5 and not train & test and len(out) == 20


def test_event_sequences_spread_a_long_piece_and_keep_all_notes(spark):
    notes = spark.range(3000).selectExpr(
        "7L as piece_id", "id as idx", "cast(id div 5 as int) as bar", "cast(id % 5 as int) as pos", "0 as program",
        "cast(id % 100 as int) as pitch", "1 as duration", "2 as velocity", "9 as meter", "35 as tempo")
    offs = C.field_offsets()
    for style in ("CP", "REMI"):
        rows = D.event_sequences(C.note_windows(notes, size=100, overlap=1), style).collect()
        assert max(len(r.ids) for r in rows) <= 16 + 100 * 4 * 8
        pitches, bars = [], []
        for r in sorted(rows, key=lambda r: (r.window, r.part)):
            assert r.ids[:8] == [C.BOS] * 8 and r.ids[-8:] == [C.EOS] * 8
            pitches += [x - offs[3] for x in r.ids[8:-8] if offs[3] <= x < offs[4]]
            bars += [x - offs[0] + r.part * C.BAR_MAX for x in r.ids[8:-8] if offs[0] <= x < offs[1]]
        assert pitches == [i % 100 for i in range(3000)]
        assert sorted(set(bars)) == list(range(600))


def test_phrase_pairs_give_notes_of_every_line_with_a_known_chord(spark, small_dir):
    lines = read_table(spark, small_dir, "phrase_pairs").collect()
    started = {r.line_no for r in lines for phrase in (0, 1) for step in range(128)
               if r.cells[phrase * 512 + step] in {c.chord_id for c in r.chords} and (r.cells[phrase * 512 + 384 + step] == 3 or step == 0 and r.cells[phrase * 512 + 384] == 2)}
    assert {r.line_no for r in P.phrase_pair_notes(spark, small_dir).select("line_no").distinct().collect()} == started
    pairs = P.sample_line_pairs(spark, small_dir).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in pairs} == {"train": 20, "test": 20}


def test_fold_sets_are_counted(spark, small_dir):
    folds = {}
    for r in P.stratified_folds(spark, small_dir).collect():
        folds[r.fold] = folds.get(r.fold, 0) + 1
    counts = {(r.fold, r.split): r.n for r in P.fold_datasets(spark, small_dir).collect()}
    assert counts and all(n <= folds[fold] for (fold, split), n in counts.items() if split == "test")
    tested = sum(n for (_, split), n in counts.items() if split == "test")
    assert all(counts[fold, "train"] == 4 * (tested - counts.get((fold, "test"), 0)) for fold, split in counts if split == "train")


def test_each_token_hashes_its_draw_once(spark):
    seqs = spark.createDataFrame([(1, 0, list(range(32)))], "piece_id long, window int, ids array<int>")
    plan = D.mask_tokens(seqs, strategies=("element", "bar"))._jdf.queryExecution().optimizedPlan().toString()
    # The strategy, the draw and the random id.
    assert plan.count("md5(") == 3
