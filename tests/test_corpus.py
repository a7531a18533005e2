from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions import encoding as enc
from cadenza.operators import corpus as C
from cadenza.plans import corpus as P
from cadenza.sources.tables import SCHEMAS
from harness import assert_same

CASES = [
    (P.validate_pieces, P.VALIDATE_PIECES_SQL),
    (P.quantise_notes, P.QUANTISE_NOTES_SQL),
    (P.tempo_codes, P.TEMPO_CODES_SQL),
    (P.meter_codes, P.METER_CODES_SQL),
    (P.assign_bars, P.ASSIGN_BARS_SQL),
    (P.onset_perplexity, P.ONSET_PERPLEXITY_SQL),
    (P.dedup_pieces, P.DEDUP_PIECES_SQL),
    (P.corpus_split, P.CORPUS_SPLIT_SQL),
    (P.filter_meter, P.FILTER_METER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_codes(spark):
    df = spark.createDataFrame([(0,)], "x int")
    durs = [0, 15, 16, 17, 18, 47, 48, 4079, 5000]
    got = df.select(*[enc.duration_code(F.lit(d)).alias(f"d{i}") for i, d in enumerate(durs)]).first()
    assert list(got) == [0, 15, 16, 16, 17, 31, 32, 127, 127]
    tempos = df.select(*[enc.tempo_code(F.lit(b)).alias(f"t{b}") for b in (10.0, 120.0, 300.0)]).first()
    assert list(tempos) == [0, 35, 48]
    meters = [(4, 4), (3, 4), (6, 8), (12, 4), (4, 128), (4, 3), (0, 4)]
    got = df.select(*[enc.meter_code(F.lit(n), F.lit(d)).alias(f"m{i}") for i, (n, d) in enumerate(meters)]).first()
    assert list(got) == [9, 8, 19, 11, 127, None, None]
    grid = df.select(*[enc.grid(F.lit(t), F.lit(480)).alias(f"g{t}") for t in (15, 45, 75)]).first()
    assert list(grid) == [0, 2, 2]


def test_bars_follow_meter_at_bar_lines(spark):
    pieces = spark.createDataFrame(
        [(1, "a.mid", 16, [(0, 4, 4), (32, 3, 4)], [])],
        "piece_id long, path string, ticks_per_beat int, meters array<struct<tick:long,num:int,den:int>>, "
        "tempos array<struct<tick:long,bpm:double>>")
    notes = spark.createDataFrame([(1, 0, False, t, t + 4, 60, 64) for t in (40, 64, 112)],
                                  "piece_id long, program int, is_drum boolean, start_tick long, end_tick long, "
                                  "pitch int, velocity int")
    got = sorted((r.onset, r.bar, r.pos) for r in C.assign_bars(notes, pieces).collect())
    assert got == [(40, 0, 40), (64, 1, 0), (112, 2, 0)]
    enc_rows, _ = C.encode_corpus(pieces, notes)
    assert sorted((r.bar, r.pos, r.meter) for r in enc_rows.collect()) == [(0, 40, 8), (1, 0, 8), (2, 0, 8)]


def test_perplexity_of_even_onsets(spark):
    pieces = spark.createDataFrame([(1, "a.mid", 16, [], [])],
                                   "piece_id long, path string, ticks_per_beat int, "
                                   "meters array<struct<tick:long,num:int,den:int>>, tempos array<struct<tick:long,bpm:double>>")
    notes = spark.createDataFrame([(1, 0, False, t, t + 1, 60, 64) for t in (0, 8, 16, 24)],
                                  "piece_id long, program int, is_drum boolean, start_tick long, end_tick long, "
                                  "pitch int, velocity int")
    assert C.onset_perplexity(notes, pieces).first().perplexity == pytest.approx(2.0)


def test_token_round_trip_and_ids(spark):
    enc_df = spark.createDataFrame([(1, 0, 0, 5, 0, 60, 3, 20, 9, 35)],
                                   "piece_id long, idx int, bar int, pos int, program int, pitch int, duration int, "
                                   "velocity int, meter int, tempo int").withColumn("window", F.lit(0))
    seqs = C.token_sequences(enc_df)
    text = seqs.first().text
    assert len(text.split(" ")) == 23
    ids = C.token_ids(seqs).first().ids
    assert len(ids) == 24 and ids[8] == 4 and ids[9] == 260 + 5
    back = C.sequences_to_notes(seqs).first()
    assert back.fields == [0, 5, 0, 60, 3, 20, 9, 35] and back.error is None
    assert C.field_offsets() == [4, 260, 388, 517, 773, 901, 933, 1187]
    assert C.vocabulary(spark).agg(F.max("id")).first()[0] == 1235


def test_split_counts_are_exact(spark, small_dir):
    from cadenza.sources.tables import read_table
    pieces = read_table(spark, small_dir, "pieces")
    n = pieces.filter(enc.is_midi_path("path")).count()
    got = {r.split: r["count"] for r in C.split_corpus(pieces).groupBy("split").count().collect()}
    assert got.get("train", 0) == 98 * n // 100
    assert got.get("train", 0) + got.get("valid", 0) == 99 * n // 100



def test_defaults_hold_before_a_late_first_change(spark):
    pieces = spark.createDataFrame([(1, "a.mid", 480, [(4800, 3, 4)], [(4800, 90.0)])], SCHEMAS["pieces"])
    notes = spark.createDataFrame([(1, 0), (1, 200)], "piece_id long, onset int")
    assert [r.is44 for r in C.meter_at_onsets(notes, pieces).orderBy("onset").collect()] == [True, False]
    assert C.tempo_at_onsets(notes, pieces).where("tempo is null").count() == 0


def _corpus(spark, pieces, notes):
    """Pieces of 16 ticks a beat with meters, and notes as ``(piece, start tick)``."""
    return (spark.createDataFrame([(i, f"{i}.mid", 16, meters, [(40, 60.0)]) for i, meters in pieces], SCHEMAS["pieces"]),
            spark.createDataFrame([(i, 0, False, t, t + 4, 60, 64) for i, t in notes], SCHEMAS["notes"]))


def test_reduced_meters_set_bars_and_unsupported_ones_between_notes_fail(spark):
    pieces, notes = _corpus(spark, [(1, [(0, 12, 4)]), (2, [(10, 4, 3), (20, 4, 4)]), (3, [(10, 4, 3), (10, 4, 4)]), (4, [(50, 4, 3)])],
                            [(1, 0), (1, 150), (1, 200), (2, 0), (2, 30), (3, 0), (3, 30), (4, 0), (4, 49)])
    encoded, status = C.encode_corpus(pieces, notes)
    # 12/4 counts as 6/4, 96 steps a bar.
    assert sorted((r.bar, r.pos, r.meter, r.tempo) for r in encoded.where("piece_id = 1").collect()) == [(0, 0, 11, 35), (1, 54, 11, 23), (2, 8, 11, 23)]
    assert {r.piece_id: r.status for r in status.collect()} == {1: "ok", 2: "unsupported_meter", 3: "ok", 4: "ok"}
    text = {r.piece_id: r.text for r in C.piece_tokens(encoded, size=2, bar_max=1).collect()}
    assert text[1] == "<s> " * 8 + "<0-0> <1-0> <2-0> <3-60> <4-4> <5-16> <6-11> <7-35>" + " </s>" * 7 and set(text) == {1, 3, 4}


def test_codes_fit_their_fields_and_decoding_gives_the_same_notes(spark, small_dir, tmp_path):
    C.encode_corpus(*P._inputs(spark, small_dir))[0].write.parquet(str(tmp_path / "a"))
    encoded = spark.read.parquet(str(tmp_path / "a"))
    for name, size in zip(enc.FIELDS[1:], enc.FIELD_SIZES[1:]):
        assert encoded.where((F.col(name) < 0) | (F.col(name) >= size)).count() == 0, name
    kinds = {r.kind: r["count"] for r in P.decode_corpus(spark, small_dir).groupBy("kind").count().collect()}
    assert kinds["note"] == encoded.count() and kinds["meter"] and kinds["tempo"]


def test_report_and_copies_by_hand(spark, tmp_path):
    # Piece 1 fails, so its twin 2 is no copy; 3 is one of 2.
    pieces, notes = _corpus(spark, [(1, [(0, 4, 3)]), (2, []), (3, []), (4, [(-1, 4, 4)]), (5, [])], [(i, t) for i in (1, 2, 3, 4) for t in (0, 16, 40)])
    pieces = pieces.unionByName(pieces.where("piece_id = 5").withColumn("piece_id", F.lit(6).cast("long")).withColumn("path", F.lit("6.txt")))
    pieces.write.parquet(str(tmp_path / "pieces.parquet"))
    notes.write.parquet(str(tmp_path / "notes.parquet"))
    report = {r.metric: r.value for r in P.corpus_report(spark, str(tmp_path)).collect()}
    assert report == {"files": 6, "files_ok": 1, "files_unsupported_meter": 1, "files_duplicate": 1, "files_bad_meter": 1, "files_no_notes": 1,
                      "files_not_midi": 1, "success_rate": 0.5, "success_rate_all": 0.2}
    assert {r.piece_id for r in P.training_sequences(spark, str(tmp_path)).collect()} == {2}
