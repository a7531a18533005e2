"""Corpus jobs: validation, note encoding, deduplication, splits and training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import corpus as C
from cadenza.session import new_run_dir
from cadenza.sources.publish import publish, read_published
from cadenza.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "pieces"), read_table(spark, base_dir, "notes")


def _grid(col: str) -> str:
    return f"CAST(round_even(CAST({col} AS DOUBLE) * 16 / ticks_per_beat, 0) AS BIGINT)"


_ONSETS = f"""SELECT n.*, p.ticks_per_beat, {_grid('n.start_tick')} AS onset, {_grid('n.end_tick')} AS g_end
  FROM notes n JOIN pieces p USING (piece_id) WHERE p.ticks_per_beat > 0 AND n.start_tick >= 0"""

_METER_ROWS = """SELECT piece_id, ticks_per_beat, unnest(meters) AS x, unnest(range(len(meters))) AS seq
  FROM pieces WHERE ticks_per_beat > 0"""


def validate_pieces(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every archive member before encoding, written as a report."""
    out = out_dir or new_run_dir(spark, "validation")
    publish(C.validate_pieces(*_inputs(spark, base_dir)), out, "piece_status")
    return read_published(spark, out, "piece_status")


VALIDATE_PIECES_SQL = r"""
WITH n AS (SELECT piece_id, count(*) AS n_notes,
             bool_or(start_tick < 0 OR start_tick >= 2147483648 OR end_tick < 0 OR end_tick >= 2147483648
                     OR end_tick < start_tick) AS bad_time FROM notes GROUP BY piece_id)
SELECT p.piece_id,
  CASE WHEN NOT regexp_matches(lower(p.path), '\.midi?$') THEN 'not_midi'
       WHEN p.ticks_per_beat IS NULL OR p.ticks_per_beat <= 0 THEN 'bad_header'
       WHEN coalesce(n.bad_time, false) THEN 'bad_time'
       WHEN coalesce(list_bool_or(list_transform(p.meters, lambda m: m.num <= 0 OR m.den <= 0 OR m.tick < 0
                                                 OR m.tick >= 2147483648)), false) THEN 'bad_meter'
       WHEN coalesce(n.n_notes, 0) = 0 THEN 'no_notes' ELSE 'ok' END AS status,
  coalesce(n.n_notes, 0) AS n_notes
FROM pieces p LEFT JOIN n USING (piece_id)
"""


def quantise_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notes quantised to 16 steps per beat with coded duration, velocity, program and pitch."""
    pieces, notes = _inputs(spark, base_dir)
    return C.quantise_notes(notes, pieces)


QUANTISE_NOTES_SQL = f"""
WITH d AS (SELECT *, g_end - onset AS d, CAST(floor(log2((g_end - onset) // 16 + 1)) AS BIGINT) AS i
           FROM ({_ONSETS}) WHERE end_tick >= start_tick AND onset < 65536)
SELECT piece_id, CAST(onset AS INT) AS onset, CASE WHEN is_drum THEN 128 ELSE program END AS program,
  CASE WHEN is_drum THEN pitch + 128 ELSE pitch END AS pitch,
  CAST(CASE WHEN d >= 4080 THEN 127 ELSE 16 * i + (d - 16 * ((1 << i) - 1)) // (1 << i) END AS INT) AS duration,
  CAST(velocity // 4 AS INT) AS velocity
FROM d
"""


def tempo_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tempo changes coded on the 49-step scale at their grid position."""
    return C.tempo_codes(read_table(spark, base_dir, "pieces"))


TEMPO_CODES_SQL = f"""
SELECT piece_id, CAST(seq AS INT) AS seq, {_grid('t.tick')} AS pos,
  CAST(round_even(12 * log2(least(greatest(t.bpm, 16.0), 256.0) / 16.0), 0) AS INT) AS code
FROM (SELECT piece_id, ticks_per_beat, unnest(tempos) AS t, unnest(range(len(tempos))) AS seq
      FROM pieces WHERE ticks_per_beat > 0)
"""


def meter_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-signature changes coded as meter codes, null when unsupported."""
    return C.meter_codes(read_table(spark, base_dir, "pieces")).select("piece_id", "seq", "pos", "code")


METER_CODES_SQL = f"""
WITH RECURSIVE m AS ({_METER_ROWS}),
r(piece_id, seq, pos, num0, den0, num, den) AS (
  SELECT piece_id, seq, {_grid('x.tick')}, x.num, x.den, x.num, x.den FROM m
  UNION ALL
  SELECT piece_id, seq, pos, num0, den0,
    CASE WHEN den > 64 AND num % 2 = 0 AND den % 2 = 0 THEN num // 2
         ELSE num // (SELECT min(f) FROM range(2, num + 1) t(f) WHERE num % f = 0) END,
    CASE WHEN den > 64 AND num % 2 = 0 AND den % 2 = 0 THEN den // 2 ELSE den END
  FROM r WHERE (den > 64 AND num % 2 = 0 AND den % 2 = 0) OR (num > 2 * den AND num > 1)),
f AS (SELECT piece_id, seq, pos, num0, den0, min(den) AS den, min(num) AS num FROM r GROUP BY ALL)
SELECT piece_id, CAST(seq AS INT) AS seq, pos,
  CAST(CASE WHEN den IN (1, 2, 4, 8, 16, 32, 64) AND num > 0 AND num0 > 0 AND den0 > 0
            THEN 2 * (den - 1) + num - 1 END AS INT) AS code
FROM f
"""


def assign_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar index and position in bar of every kept note onset."""
    pieces, notes = _inputs(spark, base_dir)
    return C.assign_bars(notes, pieces)


ASSIGN_BARS_SQL = f"""
WITH RECURSIVE ch AS (SELECT piece_id, {_grid('x.tick')} AS pos, seq,
                             CAST(floor(CAST(x.num AS DOUBLE) * 64 / x.den) AS BIGINT) AS len FROM ({_METER_ROWS})),
o AS (SELECT piece_id, row_number() OVER (PARTITION BY piece_id ORDER BY pos, seq) AS rn, pos, len FROM ch),
s(piece_id, rn, line, bar, len) AS (
  SELECT piece_id, 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(64 AS BIGINT) FROM pieces WHERE ticks_per_beat > 0
  UNION ALL
  SELECT s.piece_id, o.rn,
    s.line + (CASE WHEN o.pos > s.line AND s.len > 0 THEN (o.pos - s.line + s.len - 1) // s.len ELSE 0 END) * s.len,
    s.bar + (CASE WHEN o.pos > s.line AND s.len > 0 THEN (o.pos - s.line + s.len - 1) // s.len ELSE 0 END),
    o.len
  FROM s JOIN o ON o.piece_id = s.piece_id AND o.rn = s.rn + 1),
seg AS (SELECT piece_id, line, arg_max(bar, rn) AS bar, arg_max(len, rn) AS len FROM s GROUP BY piece_id, line),
q AS (SELECT piece_id, onset FROM ({_ONSETS}) WHERE onset < 65536)
SELECT q.piece_id, CAST(q.onset AS INT) AS onset,
  CAST(CASE WHEN seg.len > 0 THEN seg.bar + (q.onset - seg.line) // seg.len ELSE seg.bar END AS INT) AS bar,
  CAST(CASE WHEN seg.len > 0 THEN (q.onset - seg.line) % seg.len ELSE q.onset - seg.line END AS INT) AS pos
FROM q ASOF JOIN seg ON q.piece_id = seg.piece_id AND q.onset >= seg.line
"""


def onset_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of note onsets within the beat, per piece."""
    pieces, notes = _inputs(spark, base_dir)
    return C.onset_perplexity(notes, pieces)


ONSET_PERPLEXITY_SQL = f"""
WITH c AS (SELECT piece_id, onset % 16 AS k, count(*) AS c FROM ({_ONSETS}) WHERE onset < 65536 GROUP BY ALL),
t AS (SELECT piece_id, c / sum(c) OVER (PARTITION BY piece_id) AS pk FROM c)
SELECT piece_id, pow(2.0, -sum(pk * log2(pk))) AS perplexity FROM t GROUP BY piece_id
"""


def dedup_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces repeating another's (program, pitch) sequence, the first by id kept."""
    return C.dedup_pieces(*_inputs(spark, base_dir))


DEDUP_PIECES_SQL = f"""
WITH bad AS (SELECT DISTINCT piece_id FROM notes WHERE start_tick < 0 OR start_tick >= 2147483648 OR end_tick < 0
             OR end_tick >= 2147483648 OR end_tick < start_tick),
q AS (SELECT piece_id, onset, CASE WHEN is_drum THEN 128 ELSE program END AS prog,
             CASE WHEN is_drum THEN pitch + 128 ELSE pitch END AS pit
      FROM ({_ONSETS}) WHERE onset < 65536 AND piece_id NOT IN (SELECT piece_id FROM bad)),
s AS (SELECT piece_id, string_agg(prog || ':' || pit, ',' ORDER BY onset, prog, pit) AS seq FROM q GROUP BY piece_id)
SELECT piece_id, min(piece_id) OVER (PARTITION BY seq) AS kept_id,
       piece_id <> min(piece_id) OVER (PARTITION BY seq) AS duplicate FROM s
"""


def corpus_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Reproducible train/valid/test split of the MIDI members at 98% and 99%."""
    return C.split_corpus(read_table(spark, base_dir, "pieces"), seed)


CORPUS_SPLIT_SQL = r"""
WITH m AS (SELECT piece_id, CAST(('0x' || substr(md5('0:' || CAST(piece_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
           FROM pieces WHERE regexp_matches(lower(path), '\.midi?$')),
r AS (SELECT piece_id, row_number() OVER (ORDER BY h, piece_id) AS r, count(*) OVER () AS n FROM m)
SELECT piece_id, CASE WHEN r <= (98 * n) // 100 THEN 'train' WHEN r <= (99 * n) // 100 THEN 'valid' ELSE 'test' END AS split
FROM r
"""


def filter_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces whose every kept note is in 4/4."""
    pieces, notes = _inputs(spark, base_dir)
    return C.filter_meter(notes, pieces)


FILTER_METER_SQL = f"""
WITH ch AS (SELECT piece_id, pos, arg_max(is44, seq) AS is44 FROM
            (SELECT piece_id, {_grid('x.tick')} AS pos, seq, coalesce(x.num = 4 AND x.den = 4, false) AS is44
             FROM ({_METER_ROWS})) GROUP BY piece_id, pos),
q AS (SELECT piece_id, onset FROM ({_ONSETS}) WHERE onset < 65536)
SELECT q.piece_id FROM q ASOF LEFT JOIN ch ON q.piece_id = ch.piece_id AND q.onset >= ch.pos
GROUP BY q.piece_id HAVING bool_and(CASE WHEN ch.pos IS NULL THEN true ELSE ch.is44 END)
"""


def encode_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully encoded, numbered notes of every piece that passes validation."""
    encoded, _ = C.encode_corpus(*_inputs(spark, base_dir))
    return encoded


def corpus_encoding(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the whole corpus and write each file's outcome and the encoded notes."""
    out = out_dir or new_run_dir(spark, "encoding")
    encoded, status = C.encode_corpus(*_inputs(spark, base_dir))
    publish(status, out, "piece_status")
    publish(encoded.repartition("piece_id"), out, "encoded_notes")
    return read_published(spark, out, "encoded_notes")


def _copies(pieces: DataFrame, notes: DataFrame, status: DataFrame) -> DataFrame:
    """Encoded pieces that repeat an earlier encoded one; failed pieces are no one's original."""
    encoded = pieces.join(status.where("status = 'ok'").select("piece_id"), "piece_id", "left_semi")
    return C.dedup_pieces(encoded, notes).where("duplicate").select("piece_id")


def corpus_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of file outcomes and the success rate under both denominators."""
    pieces, notes = _inputs(spark, base_dir)
    _, status = C.encode_corpus(pieces, notes)
    copies = _copies(pieces, notes, status).withColumn("_copy", F.lit(True))
    return C.corpus_report(status.join(copies, "piece_id", "left").withColumn("status", F.when(F.col("_copy"), "duplicate").otherwise(F.col("status"))))


def _windows(spark: SparkSession, base_dir: str, size: int = C.WINDOW_SIZE) -> DataFrame:
    encoded, _ = C.encode_corpus(*_inputs(spark, base_dir))
    return C.note_windows(encoded, size)


def note_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded notes copied into sliding windows of 1,000 notes, step 250."""
    return _windows(spark, base_dir)


def shift_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed notes with bars shifted by a seeded offset and notes at bar 256 or later dropped."""
    return C.shift_bars(_windows(spark, base_dir))


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line of words per note window."""
    return C.token_sequences(C.shift_bars(_windows(spark, base_dir)))


def sequences_to_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token sequences read back into eight-field notes."""
    return C.sequences_to_notes(C.token_sequences(C.shift_bars(_windows(spark, base_dir))))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token sequences as integer id arrays over the fixed vocabulary."""
    return C.token_ids(C.token_sequences(C.shift_bars(_windows(spark, base_dir))))


def decode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notes, meter changes and tempo changes in ticks (480 per beat) rebuilt from the encoded corpus.

    ``kind`` tells them apart; columns that a kind doesn't have are null.
    """
    out = new_run_dir(spark, "decode")
    publish(C.encode_corpus(*_inputs(spark, base_dir))[0], out, "encoded_notes")
    notes, meters, tempos = C.decode_corpus(read_published(spark, out, "encoded_notes"))
    kinds = {"note": notes.withColumnRenamed("start_tick", "tick"), "meter": meters, "tempo": tempos}
    note, meter, tempo = (df.withColumn("kind", F.lit(kind)) for kind, df in kinds.items())
    return note.unionByName(meter, True).unionByName(tempo, True).select(
        "piece_id", "kind", "tick", "end_tick", "program", "is_drum", "pitch", "velocity", "num", "den", "bpm")


def piece_tokens(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every encodable piece as one line of words, also written as text files."""
    out = out_dir or new_run_dir(spark, "piece-tokens")
    publish(C.piece_tokens(C.encode_corpus(*_inputs(spark, base_dir))[0]), out, "piece_tokens")
    rows = read_published(spark, out, "piece_tokens")
    rows.select("text").write.text(f"{out}/lines")
    return rows


def training_sequences(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Deduplicate, split, window, shift and write token lines and id arrays per split."""
    out = out_dir or new_run_dir(spark, "sequences")
    pieces, notes = _inputs(spark, base_dir)
    encoded, status = C.encode_corpus(pieces, notes)
    split = C.split_corpus(pieces, seed)
    windows = C.shift_bars(C.note_windows(encoded.join(_copies(pieces, notes, status), "piece_id", "left_anti"), seed=seed), seed=seed)
    seqs = C.token_sequences(windows).withColumn("ids", C.token_id_array("text"))
    rows = seqs.join(split, "piece_id")
    publish(rows.select("split", "piece_id", "window", "n_notes", "text", "ids"), out, "training_sequences",
            partition_by=["split"])
    return read_published(spark, out, "training_sequences")
