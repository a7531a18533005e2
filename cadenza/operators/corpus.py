"""Symbolic-music corpus preparation as jobs over the whole corpus's note tables.

Each step is a DataFrame transform keyed by ``piece_id``: validation, quantisation, meter and
tempo codes, bar assignment, deduplication, splitting, note windows, token sequences and ids,
and decoding back to ticks. A piece's meter and tempo changes are few, so they travel as small
per-piece arrays; notes never do. What holds at a note is carried forward from the last change over
ranges of sorted notes, and any numbering inside a piece uses a distributed rank, so one very large
piece is still spread over tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import encoding as enc
from cadenza.functions.columns import unit_hash
from cadenza.functions.ordering import carry_forward, rank_within, with_global_position
from cadenza.session import checkpoint_root

INT31 = 2 ** 31
# Code of the default tempo, 120 beats per minute.
DEFAULT_TEMPO_CODE = 35
# Window length and overlap of training sequences.
WINDOW_SIZE, WINDOW_OVERLAP = 1000, 4
# Bars available to a training sequence.
BAR_MAX = 256
# Special token ids: start, padding, end, filler.
BOS, PAD, EOS, FILLER = 0, 1, 2, 3
SPECIALS = 4
# Outcome of each archive member, in the order they are tested.
STATUSES = ["not_midi", "bad_header", "bad_time", "bad_meter", "no_notes", "ok"]


def validate_pieces(pieces: DataFrame, notes: DataFrame) -> DataFrame:
    """``(piece_id, status, n_notes)``: the first failing check of each archive member, else ok."""
    bad_time = (
        (F.col("start_tick") < 0) | (F.col("start_tick") >= INT31) | (F.col("end_tick") < 0)
        | (F.col("end_tick") >= INT31) | (F.col("end_tick") < F.col("start_tick"))
    )
    per_piece = notes.groupBy("piece_id").agg(F.count(F.lit(1)).alias("n_notes"),
                                             F.bool_or(bad_time).alias("bad_time"))
    bad_meter = F.exists("meters", lambda m: (m["num"] <= 0) | (m["den"] <= 0) | (m["tick"] < 0) | (m["tick"] >= INT31))
    status = (
        F.when(~enc.is_midi_path("path"), "not_midi")
        .when(F.col("ticks_per_beat").isNull() | (F.col("ticks_per_beat") <= 0), "bad_header")
        .when(F.coalesce("bad_time", F.lit(False)), "bad_time")
        .when(F.coalesce(bad_meter, F.lit(False)), "bad_meter")
        .when(F.coalesce("n_notes", F.lit(0)) == 0, "no_notes")
        .otherwise("ok")
    )
    return pieces.join(per_piece, "piece_id", "left").select(
        "piece_id", status.alias("status"), F.coalesce("n_notes", F.lit(0).cast("long")).alias("n_notes"))


def usable_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a positive ticks-per-beat."""
    return pieces.filter(F.col("ticks_per_beat") > 0)


def onsets(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Notes of usable pieces with ``start_tick >= 0`` and their grid ``onset`` below 65536."""
    tpb = usable_pieces(pieces).select("piece_id", "ticks_per_beat")
    return (
        notes.filter(F.col("start_tick") >= 0)
        .join(tpb, "piece_id")
        .withColumn("onset", enc.grid("start_tick", "ticks_per_beat"))
        .filter(F.col("onset") < enc.MAX_ONSET)
    )


def quantise_notes(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(piece_id, onset, program, pitch, duration, velocity)`` coded on the 16-step grid.

    Notes ending before they start are dropped; drums take program 128 and pitch + 128.
    """
    q = onsets(notes.filter(F.col("end_tick") >= F.col("start_tick")), pieces)
    d = enc.grid("end_tick", "ticks_per_beat") - F.col("onset")
    return q.select(
        "piece_id", F.col("onset").cast("int").alias("onset"),
        F.when(F.col("is_drum"), F.lit(128)).otherwise(F.col("program")).cast("int").alias("program"),
        F.when(F.col("is_drum"), F.col("pitch") + 128).otherwise(F.col("pitch")).cast("int").alias("pitch"),
        enc.duration_code(d).alias("duration"),
        enc.velocity_code("velocity").alias("velocity"),
    )


def tempo_codes(pieces: DataFrame) -> DataFrame:
    """``(piece_id, seq, pos, code)`` for every tempo change of usable pieces."""
    return usable_pieces(pieces).select("piece_id", "ticks_per_beat", F.posexplode("tempos").alias("seq", "t")).select(
        "piece_id", F.col("seq").cast("int").alias("seq"), enc.grid("t.tick", "ticks_per_beat").alias("pos"),
        enc.tempo_code("t.bpm").alias("code"))


def meter_codes(pieces: DataFrame) -> DataFrame:
    """``(piece_id, seq, pos, code)`` for every time-signature change; code null if unsupported.

    The normalised signature is computed once per change as its own column, so later
    expressions refer to it instead of repeating the normalisation.
    """
    changes = usable_pieces(pieces).select("piece_id", "ticks_per_beat", F.posexplode("meters").alias("seq", "m")).select(
        "piece_id", F.col("seq").cast("int").alias("seq"), enc.grid("m.tick", "ticks_per_beat").alias("pos"),
        F.col("m.num").alias("num"), F.col("m.den").alias("den"),
        enc.normalised_meter("m.num", "m.den").alias("_norm"))
    return changes.select("piece_id", "seq", "pos", enc.meter_code_of("_norm", "num", "den").alias("code"), "num", "den",
                          F.col("_norm.num").alias("reduced_num"), F.col("_norm.den").alias("reduced_den"))


def bar_segments(meters: DataFrame, reduced: bool = False) -> DataFrame:
    """``(piece_id, segments)``: bar lines as ``(line, bar, len)`` runs of equal bar length, from coded meters.

    A change takes effect at the first bar line at or after it, and a bar's length is set by
    the meter in force at its opening line, so each line depends on all earlier changes. The
    piece's changes are folded in order: the running state is the current line, its index and
    the length in force there. With ``reduced`` a meter such as 12/4 counts as the shorter one that
    its code stands for, so that every position fits its field.
    """
    start = F.struct(F.lit(0).cast("long").alias("line"), F.lit(0).cast("long").alias("bar"),
                     F.lit(64).cast("long").alias("len"))
    init = F.struct(start.alias("cur"), F.array(start).alias("segs"))

    def step(acc: Column, ch: Column) -> Column:
        cur = acc["cur"]
        advance = (ch["pos"] > cur["line"]) & (cur["len"] > 0)
        k = F.when(advance, F.floor((ch["pos"] - cur["line"] + cur["len"] - 1) / cur["len"])).otherwise(0).cast("long")
        line = cur["line"] + k * cur["len"]
        seg = F.struct(line.alias("line"), (cur["bar"] + k).alias("bar"), ch["len"].cast("long").alias("len"))
        same = line == cur["line"]
        segs = F.when(same, F.concat(F.slice(acc["segs"], 1, F.size(acc["segs"]) - 1), F.array(seg))).otherwise(
            F.concat(acc["segs"], F.array(seg)))
        return F.struct(seg.alias("cur"), segs.alias("segs"))

    length = enc.bar_length("reduced_num", "reduced_den") if reduced else enc.bar_length("num", "den")
    changes = meters.groupBy("piece_id").agg(F.array_sort(F.collect_list(F.struct("pos", "seq", length.alias("len")))).alias("meters"))
    return changes.select("piece_id", F.aggregate("meters", init, step)["segs"].alias("segments"))


def _bar_lines(segments: DataFrame) -> DataFrame:
    """Bar segments as events for :func:`carry_forward`."""
    return segments.select("piece_id", F.posexplode("segments").alias("seq", "segment")).select(
        "piece_id", F.col("segment.line").alias("onset"), "seq", "segment")


def _meter_events(meters: DataFrame) -> DataFrame:
    is44 = F.coalesce((F.col("num") == 4) & (F.col("den") == 4), F.lit(False))
    return meters.select("piece_id", F.col("pos").alias("onset"), "seq", F.struct("code", is44.alias("is44")).alias("meter"))


def _tempo_events(pieces: DataFrame) -> DataFrame:
    return tempo_codes(pieces).select("piece_id", F.col("pos").alias("onset"), "seq", F.col("code").alias("tempo"))


def _placed(notes: DataFrame) -> DataFrame:
    """Replace the bar segment in force at each note by its ``bar`` and ``pos``; 4/4 from 0 without one."""
    line, first, length = (F.coalesce(F.col("segment")[name], F.lit(default)) for name, default in (("line", 0), ("bar", 0), ("len", 64)))
    within = F.col("onset") - line
    bar = F.when(length > 0, first + F.floor(F.try_divide(within, length))).otherwise(first)
    pos = F.when(length > 0, F.try_mod(within, length)).otherwise(within)
    return notes.withColumn("bar", bar.cast("int")).withColumn("pos", pos.cast("int")).drop("segment")


def assign_bars(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(piece_id, onset, bar, pos)`` for every note of a usable piece with onset below 65536."""
    q = onsets(notes, pieces).select("piece_id", "onset")
    return _placed(carry_forward(q, _bar_lines(bar_segments(meter_codes(pieces))), "piece_id", "onset", "seq")).select(
        "piece_id", F.col("onset").cast("int").alias("onset"), "bar", "pos")


def _with_meter(notes: DataFrame) -> DataFrame:
    held = F.col("meter")
    return notes.withColumn("is44", F.when(held.isNull(), F.lit(True)).otherwise(held["is44"])).withColumn(
        "meter", F.when(held.isNull(), F.lit(9)).otherwise(held["code"]).cast("int"))


def _with_tempo(notes: DataFrame) -> DataFrame:
    return notes.withColumn("tempo", F.coalesce("tempo", F.lit(DEFAULT_TEMPO_CODE)).cast("int"))


def meter_at_onsets(notes_with_onset: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the meter change in force at each onset: ``meter`` code (null if unsupported), ``is44``.

    The change in force is the last one at or before the onset, the later list element on
    ties; before any change 4/4 holds.
    """
    return _with_meter(carry_forward(notes_with_onset, _meter_events(meter_codes(pieces)), "piece_id", "onset", "seq"))


def tempo_at_onsets(notes_with_onset: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the tempo code in force at each onset, 120 BPM before any change."""
    return _with_tempo(carry_forward(notes_with_onset, _tempo_events(pieces), "piece_id", "onset", "seq"))


def unsupported_meters(notes_with_onset: DataFrame, meters: DataFrame) -> DataFrame:
    """``piece_id`` of pieces with an unsupported meter in force anywhere up to their last onset."""
    last = notes_with_onset.groupBy("piece_id").agg(F.least(F.max("onset"), F.lit(enc.MAX_ONSET - 1)).alias("last"))
    until = F.lead("pos").over(Window.partitionBy("piece_id").orderBy("pos", "seq"))
    held = meters.select("piece_id", "pos", "code", until.alias("until")).where("code is null and (until is null or until > pos)")
    return held.join(last, "piece_id").where("pos <= last").select("piece_id").distinct()


def filter_meter(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Pieces whose every kept note is in a change written exactly 4/4 (or before any change)."""
    m = meter_at_onsets(onsets(notes, pieces).select("piece_id", "onset"), pieces)
    return m.groupBy("piece_id").agg(F.bool_and("is44").alias("all44")).filter("all44").select("piece_id")


def onset_perplexity(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(piece_id, perplexity)``: ``2^entropy`` of onset mod 16 over each piece's kept notes."""
    q = onsets(notes, pieces).select("piece_id", F.pmod("onset", F.lit(16)).alias("k"))
    counts = q.groupBy("piece_id", "k").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy("piece_id"))
    probs = counts.withColumn("pk", F.col("c") / total)
    return probs.groupBy("piece_id").agg(F.pow(F.lit(2.0), -F.sum(F.col("pk") * F.log2("pk"))).alias("perplexity"))


def valid_pieces(pieces: DataFrame, notes: DataFrame) -> DataFrame:
    """Pieces with a positive ticks-per-beat and no note outside [0, 2^31) or ending before it starts."""
    bad = (F.col("start_tick") < 0) | (F.col("start_tick") >= INT31) | (F.col("end_tick") < 0) \
        | (F.col("end_tick") >= INT31) | (F.col("end_tick") < F.col("start_tick"))
    bad_ids = notes.filter(bad).select("piece_id").distinct()
    return usable_pieces(pieces).join(bad_ids, "piece_id", "left_anti")


def dedup_pieces(pieces: DataFrame, notes: DataFrame) -> DataFrame:
    """``(piece_id, kept_id, duplicate)``: pieces with equal (program, pitch) note sequences.

    The sequence is ordered by onset, program and pitch; velocity plays no part. Each piece gets
    a 192-bit fingerprint: its note count and two independent sums of per-note hashes of
    ``(rank, program, pitch)``. The sums are exact decimals, so no piece's notes are ever
    collected into one value, and the first piece by id in each group is kept.
    """
    ok = valid_pieces(pieces, notes)
    q = quantise_notes(notes.join(ok.select("piece_id"), "piece_id", "left_semi"), ok).select(
        "piece_id", "onset", "program", "pitch")
    ranked = rank_within(q, "piece_id", [F.asc("onset"), F.asc("program"), F.asc("pitch")])
    h1 = F.xxhash64(F.lit(1), "idx", "program", "pitch").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(2), "idx", "program", "pitch").cast("decimal(38,0)")
    fp = ranked.groupBy("piece_id").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2"))
    w = Window.partitionBy("n", "s1", "s2")
    return fp.select("piece_id", F.min("piece_id").over(w).alias("kept_id")).withColumn(
        "duplicate", F.col("piece_id") != F.col("kept_id"))


def split_corpus(pieces: DataFrame, seed: int = 0, cuts: tuple[int, int] = (98, 99)) -> DataFrame:
    """``(piece_id, split)``: MIDI members shuffled by a seeded hash of the id and cut at 98% and 99%.

    The first ``98n div 100`` are train, up to ``99n div 100`` valid, the rest test. The order is a
    distributed global rank, so no single task sorts the corpus.
    """
    midi = pieces.filter(enc.is_midi_path("path")).select("piece_id")
    keyed = midi.withColumn("_h", unit_hash(seed, "piece_id"))
    ranked = with_global_position(keyed, [F.asc("_h"), F.asc("piece_id")], "_r")
    n = midi.agg(F.count(F.lit(1)).alias("_n"))
    a, b = cuts
    split = (F.when(F.col("_r") <= F.floor(F.col("_n") * a / 100), "train")
             .when(F.col("_r") <= F.floor(F.col("_n") * b / 100), "valid").otherwise("test"))
    return ranked.crossJoin(F.broadcast(n)).select("piece_id", split.alias("split"))


def encode_corpus(pieces: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eight-field encodings of every piece that passes validation, and each piece's outcome.

    Returns ``(encoded, status)``. ``encoded`` has ``(piece_id, idx, bar, pos, program, pitch,
    duration, velocity, meter, tempo)`` with ``idx`` numbering a piece's notes in order of all
    eight fields. A piece with an unsupported meter in force anywhere up to its last note, be it
    between two notes, fails with ``unsupported_meter``; identical notes stay.
    """
    # The few changes are written first: the expressions that reduce meters and fold bars are large, and
    # every plan that held them would be slow to optimise.
    checkpoint_root(pieces.sparkSession)
    meters = meter_codes(pieces).checkpoint()
    changes = (_bar_lines(bar_segments(meters, reduced=True)).unionByName(_meter_events(meters), True)
               .unionByName(_tempo_events(pieces), True).checkpoint())
    # Read by several consumers; persisting it keeps the notes to few scans.
    status = validate_pieces(pieces, notes).persist(StorageLevel.MEMORY_AND_DISK)
    ok = pieces.join(status.where("status = 'ok'").select("piece_id"), "piece_id", "left_semi")
    starts = notes.join(ok.select("piece_id", "ticks_per_beat"), "piece_id").select("piece_id", enc.grid("start_tick", "ticks_per_beat").alias("onset"))
    bad_meter = unsupported_meters(starts, meters).persist(StorageLevel.MEMORY_AND_DISK)
    fit = ok.join(bad_meter, "piece_id", "left_anti")
    q = quantise_notes(notes, fit)
    q = _with_tempo(_with_meter(_placed(carry_forward(q, changes, "piece_id", "onset", "seq"))))
    encoded = rank_within(q.select("piece_id", *enc.FIELDS), "piece_id", [F.asc(f) for f in enc.FIELDS])
    status = status.join(bad_meter.withColumn("_bad", F.lit(True)), "piece_id", "left").select(
        "piece_id", F.when(F.col("_bad"), F.lit("unsupported_meter")).otherwise(F.col("status")).alias("status"),
        "n_notes")
    return encoded.select("piece_id", "idx", *enc.FIELDS), status


def note_windows(encoded: DataFrame, size: int = WINDOW_SIZE, overlap: int = WINDOW_OVERLAP, seed: int = 0) -> DataFrame:
    """Sliding count windows over each piece's numbered notes: ``+window, start``.

    The step is ``max(round(size / overlap), 1)``; the first window starts at a seeded uniform
    offset in ``[-(size - 1), 0]``, so windows at the edges are clipped. Each note is copied to
    the windows that contain it, found arithmetically, so no join is needed.
    """
    step = max(int(round(size / overlap)), 1)
    first = F.floor(unit_hash(seed, "piece_id", F.lit("first")) * size).cast("long") - (size - 1)
    lo = F.greatest(F.lit(0), F.ceil((F.col("idx") - size + 1 - F.col("_first")) / step)).cast("long")
    hi = F.floor((F.col("idx") - F.col("_first")) / step).cast("long")
    return (
        encoded.withColumn("_first", first)
        .withColumn("window", F.explode(F.sequence(lo, hi)))
        .withColumn("start", F.col("_first") + F.col("window") * step)
        .drop("_first")
    )


def shift_bars(windows: DataFrame, bar_max: int = BAR_MAX, seed: int = 0) -> DataFrame:
    """Shift each window's bars by one seeded offset in ``[-min_bar, bar_max - 1 - max_bar]``.

    When that range is empty the offset is ``-min_bar``; notes whose shifted bar reaches
    ``bar_max`` are dropped.
    """
    w = Window.partitionBy("piece_id", "window")
    lo = -F.min("bar").over(w)
    hi = F.lit(bar_max - 1) - F.max("bar").over(w)
    draw = unit_hash(seed, "piece_id", "window", F.lit("shift"))
    offset = F.when(hi < lo, lo).otherwise(lo + F.floor(draw * (hi - lo + 1)).cast("int"))
    return windows.withColumn("bar", (F.col("bar") + offset).cast("int")).filter(F.col("bar") < bar_max)


def _note_words() -> Column:
    return F.array(*[F.format_string(f"<{i}-%d>", F.col(f)) for i, f in enumerate(enc.FIELDS)])


def token_sequences(windows: DataFrame) -> DataFrame:
    """``(piece_id, window, n_notes, text)``: 8 ``<s>``, eight ``<field-value>`` words per note, 7 ``</s>``.

    A window holds at most ``size`` notes, so collecting one window is bounded.
    """
    per = windows.groupBy("piece_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("idx", _note_words().alias("w")))).alias("notes"))
    words = F.flatten(F.transform("notes", lambda n: n["w"]))
    text = F.array_join(F.concat(F.array_repeat(F.lit("<s>"), 8), words, F.array_repeat(F.lit("</s>"), 7)), " ")
    return per.select("piece_id", "window", F.size("notes").alias("n_notes"), text.alias("text"))


def piece_tokens(encoded: DataFrame, size: int = WINDOW_SIZE, bar_max: int = BAR_MAX) -> DataFrame:
    """``(piece_id, text)``: the first ``size`` notes of each piece as words, less those from ``bar_max`` on."""
    note = F.when(F.col("bar") < bar_max, F.struct("idx", _note_words().alias("w")))
    per = encoded.where(F.col("idx") < size).groupBy("piece_id").agg(F.array_sort(F.collect_list(note)).alias("notes"))
    words = F.flatten(F.transform("notes", lambda n: n["w"]))
    return per.select("piece_id", F.array_join(F.concat(F.array_repeat(F.lit("<s>"), 8), words, F.array_repeat(F.lit("</s>"), 7)), " ").alias("text"))


def sequences_to_notes(seqs: DataFrame) -> DataFrame:
    """Inverse of :func:`token_sequences`: ``(piece_id, window, note, fields, error)``.

    Words containing ``s`` are dropped, the values read and regrouped by eight; a sequence whose
    value count is not a multiple of eight is returned once with ``error`` set.
    """
    vals = F.transform(F.filter(F.split("text", " "), lambda w: ~w.contains("s") & (w != "")),
                       lambda w: F.regexp_extract(w, r"^<\d+-(-?\d+)>$", 1).cast("int"))
    v = seqs.select("piece_id", "window", vals.alias("v"))
    bad = v.filter(F.size("v") % 8 != 0).select("piece_id", "window", F.lit(None).cast("int").alias("note"),
                                                 F.lit(None).cast("array<int>").alias("fields"),
                                                 F.lit("length not a multiple of 8").alias("error"))
    good = v.filter(F.size("v") % 8 == 0).select(
        "piece_id", "window", F.posexplode(F.transform(F.sequence(F.lit(0), (F.size("v") / 8 - 1).cast("int")),
                                                       lambda i: F.slice("v", (i * 8 + 1).cast("int"), 8))).alias("note", "fields")
    ).withColumn("error", F.lit(None).cast("string"))
    good = good.filter(F.size("fields") == 8)
    return good.unionByName(bad)


def field_offsets() -> list[int]:
    """First vocabulary id of each field, after the four special ids."""
    out, acc = [], SPECIALS
    for size in enc.FIELD_SIZES:
        out.append(acc)
        acc += size
    return out


def token_id_array(text: Column | str = "text") -> Column:
    """Id array of a token line: 8 start ids, one id per note word, 8 end ids.

    Word ``<f-v>`` has id ``offset[f] + v`` over the fixed 1,232-word vocabulary; the eighth
    end id is appended here, so one note gives 24 ids.
    """
    offs = F.array(*[F.lit(o) for o in field_offsets()])
    words = F.filter(F.split(text, " "), lambda w: ~w.contains("s") & (w != ""))
    ids = F.transform(words, lambda w: F.element_at(offs, F.regexp_extract(w, r"^<(\d+)-", 1).cast("int") + 1)
                      + F.regexp_extract(w, r"-(-?\d+)>$", 1).cast("int"))
    return F.concat(F.array_repeat(F.lit(BOS), 8), ids, F.array_repeat(F.lit(EOS), 8))


def token_ids(seqs: DataFrame) -> DataFrame:
    """``(piece_id, window, ids)`` for token lines; see :func:`token_id_array`."""
    return seqs.select("piece_id", "window", token_id_array("text").alias("ids"))


def vocabulary(spark) -> DataFrame:
    """The 1,236-entry id table: four specials then ``<f-v>`` for every field and code."""
    specials = spark.createDataFrame([(BOS, "<s>"), (PAD, "<pad>"), (EOS, "</s>"), (FILLER, "<unk>")], "id int, word string")
    rows = None
    for f, (off, size) in enumerate(zip(field_offsets(), enc.FIELD_SIZES)):
        part = spark.range(size).select((F.col("id") + off).cast("int").alias("id"),
                                        F.format_string(f"<{f}-%d>", F.col("id")).alias("word"))
        rows = part if rows is None else rows.unionByName(part)
    return specials.unionByName(rows)


def decode_meter(code: Column) -> Column:
    """``struct(num, den)`` of a meter code."""
    den = F.lit(1)
    for d in (2, 4, 8, 16, 32, 64):
        den = F.when(code >= 2 * (d - 1), F.lit(d)).otherwise(den)
    return F.struct((code - 2 * (den - 1) + 1).alias("num"), den.alias("den"))


def decode_duration(code: Column) -> Column:
    """Grid steps of a duration code."""
    i = F.floor(code / 16).cast("int")
    p = F.pow(F.lit(2), i).cast("long")
    return 16 * (p - 1) + F.pmod(code, F.lit(16)) * p


def decode_corpus(encoded: DataFrame, ticks_per_beat: int = 480) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild ``(notes, meters, tempos)`` in ticks from encoded notes.

    Each bar takes its most common meter (forward-filled from 4/4 over bars without notes);
    bar starts are a running sum of bar lengths; each position takes the rounded mean tempo
    code of its notes, forward-filled from 120 BPM; only changes are emitted; notes last at
    least one tick.
    """
    bars_used = encoded.groupBy("piece_id", "bar").agg(F.mode("meter", deterministic=True).alias("meter"))
    span = encoded.groupBy("piece_id").agg(F.max("bar").alias("max_bar"))
    all_bars = span.select("piece_id", F.explode(F.sequence(F.lit(0), F.col("max_bar"))).alias("bar"))
    w = Window.partitionBy("piece_id").orderBy("bar")
    bars = (
        all_bars.join(bars_used, ["piece_id", "bar"], "left")
        .withColumn("meter", F.coalesce(F.last("meter", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                                        F.lit(9)))
        .withColumn("m", decode_meter(F.col("meter")))
        .withColumn("len", F.floor(F.col("m.num") * 64 / F.col("m.den")).cast("long"))
        .withColumn("bar_start", F.coalesce(F.sum("len").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    def tick(steps: Column) -> Column:
        return F.floor(steps * ticks_per_beat / 16).cast("long")

    n = encoded.join(bars.select("piece_id", "bar", "bar_start"), ["piece_id", "bar"])
    start = n["bar_start"] + n["pos"]
    notes = n.select(
        "piece_id",
        F.when(F.col("program") == 128, 0).otherwise(F.col("program")).alias("program"),
        (F.col("program") == 128).alias("is_drum"),
        tick(start).alias("start_tick"),
        (tick(start) + F.greatest(tick(decode_duration(F.col("duration"))), F.lit(1))).alias("end_tick"),
        F.when(F.col("program") == 128, F.col("pitch") - 128).otherwise(F.col("pitch")).alias("pitch"),
        (F.col("velocity") * 4 + 2).alias("velocity"),
    )
    mchg = bars.withColumn("prev", F.lag("meter").over(w)).filter(F.col("prev").isNull() | (F.col("prev") != F.col("meter")))
    meters = mchg.select("piece_id", tick(F.col("bar_start")).alias("tick"), F.col("m.num").alias("num"),
                         F.col("m.den").alias("den"))
    per_pos = n.groupBy("piece_id", start.alias("p")).agg(F.bround(F.avg("tempo"), 0).cast("int").alias("tempo"))
    wp = Window.partitionBy("piece_id").orderBy("p")
    tchg = (per_pos.withColumn("prev", F.coalesce(F.lag("tempo").over(wp), F.lit(DEFAULT_TEMPO_CODE)))
            .withColumn("rn", F.row_number().over(wp))
            .filter((F.col("prev") != F.col("tempo")) | (F.col("rn") == 1)))
    tempos = tchg.select("piece_id", tick(F.col("p")).alias("tick"),
                         (F.lit(16.0) * F.pow(F.lit(2.0), F.col("tempo") / 12.0)).alias("bpm"))
    return notes, meters, tempos


def corpus_report(status: DataFrame) -> DataFrame:
    """``(metric, value)``: files per outcome and two success rates.

    ``success_rate`` is the share of encoded files among those that parsed, have notes and were neither
    filtered by meter nor duplicates; ``success_rate_all`` is their share among all MIDI files.
    """
    counts = status.groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.concat(F.lit("files_"), "status").alias("metric"), "value")
    excluded = ["not_midi", "bad_header", "bad_time", "bad_meter", "no_notes", "meter_filtered", "duplicate"]
    ok = F.count_if(F.col("status") == "ok")
    rates = status.agg(F.try_divide(ok, F.count_if(~F.col("status").isin(*excluded))).alias("success_rate"),
                       F.try_divide(ok, F.count_if(F.col("status") != "not_midi")).alias("success_rate_all"),
                       F.count(F.lit(1)).cast("double").alias("files"))
    rates = rates.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                            for c in ["files", "success_rate", "success_rate_all"]])).alias("r")).select("r.*")
    return counts.unionByName(rates)
