"""Training datasets from the encoded corpus: labels, folds, window draws, masking and id layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import encoding as enc
from cadenza.functions.columns import unit_hash
from cadenza.functions.ordering import rank_within, with_global_position
from cadenza.operators.corpus import BAR_MAX, BOS, EOS, FILLER, PAD, SPECIALS, field_offsets

# Folds of the genre task and draws per piece.
FOLDS = 5
DRAWS = 4
# Number of genre classes in the label vector.
NUM_CLASSES = 13
# Length every id sequence is fitted to.
SEQ_LEN = 8192
# Masking rates: share of targets, and of those the shares replaced at random and kept.
MASK_P, MASK_RANDOM, MASK_KEEP = 0.15, 0.1, 0.1
# Id of the mask token, right after the vocabulary.
MASK_ID = SPECIALS + sum(enc.FIELD_SIZES)
_EDGE_SPACE = r"^\s+|\s+$"


def file_id(path: Column | str) -> Column:
    """The member's file name up to its first dot."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.split_part(name, F.lit("."), F.lit(1))


def clean_labels(labels: Column | str) -> Column:
    """Labels trimmed, spaces replaced by '-', distinct, sorted by code point."""
    cleaned = F.transform(labels, lambda x: F.regexp_replace(F.regexp_replace(x, _EDGE_SPACE, ""), " ", "-"))
    return F.array_sort(F.array_distinct(cleaned))


def attach_labels(pieces: DataFrame, label_map: DataFrame, subset: str = "genre") -> DataFrame:
    """``(piece_id, labels, stratum)`` for MIDI members with a label row in ``subset``."""
    midi = pieces.filter(enc.is_midi_path("path")).select("piece_id", file_id("path").alias("file_id"))
    rows = label_map.filter(F.col("subset") == subset).select("file_id", clean_labels("labels").alias("labels")).dropDuplicates(
        ["file_id"])
    return midi.join(rows, "file_id").select("piece_id", "labels", F.array_join("labels", "+").alias("stratum"))


def stratified_folds(labelled: DataFrame, n: int = FOLDS, seed: int = 0) -> DataFrame:
    """``(piece_id, stratum, fold)``: folds dealt round-robin within each stratum in seeded order.

    Within a stratum fold sizes differ by at most one; each stratum starts where the previous
    one stopped, so folds are balanced overall too. The rank inside a stratum is distributed,
    so one very common label combination is still numbered by many tasks.
    """
    keyed = labelled.withColumn("_h", unit_hash(seed, "piece_id"))
    ranked = rank_within(keyed, "stratum", [F.asc("_h"), F.asc("piece_id")], "_r")
    sizes = labelled.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("stratum", F.coalesce(F.sum("_n").over(
        Window.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ranked.join(offsets, "stratum").select(
        "piece_id", "stratum", F.pmod(F.col("_r") + F.col("_off"), F.lit(n)).cast("int").alias("fold"))


def label_dictionary(labelled: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """``(label, index)`` for the ``num_classes`` most frequent labels, ties by label."""
    counts = labelled.select("piece_id", F.explode("labels").alias("label")).groupBy("label").agg(
        F.count_distinct("piece_id").alias("n"))
    ranked = counts.withColumn("index", (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label"))) - 1).cast("int"))
    return ranked.filter(F.col("index") < num_classes).select("label", "index")


def multi_hot(labelled: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """``(piece_id, vector)``: element k is 1 when the piece carries the label of index k."""
    vocab = label_dictionary(labelled, num_classes).agg(
        F.array_sort(F.collect_list(F.struct("index", "label"))).alias("d"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                        lambda k: F.when((k < F.size("d")) & F.array_contains("labels", F.get("d", k)["label"]), 1).otherwise(0))
    return labelled.crossJoin(F.broadcast(vocab)).select("piece_id", slots.alias("vector"))


def sample_longest(seqs: DataFrame, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """``(piece_id, draw, window)``: ``draws`` picks with replacement among each piece's longest windows."""
    longest = seqs.withColumn("_max", F.max("n_notes").over(Window.partitionBy("piece_id"))).filter(
        F.col("n_notes") == F.col("_max")).select("piece_id", "window")
    picks = longest.select("piece_id", "window", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
    return picks.groupBy("piece_id", "draw").agg(
        F.min_by("window", unit_hash(seed, "piece_id", "draw", "window")).alias("window"))


def fold_datasets(samples: DataFrame, folds: DataFrame, n: int = FOLDS) -> DataFrame:
    """Rows ``(fold, split, piece_id, draw, window)``: train = all draws of the other folds' pieces,
    test = the first draw of the fold's own pieces."""
    with_fold = samples.join(folds.select("piece_id", F.col("fold").alias("own")), "piece_id")
    every = with_fold.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("fold"))
    chosen = every.filter((F.col("fold") != F.col("own")) | (F.col("draw") == 0))
    return chosen.select("fold", F.when(F.col("fold") == F.col("own"), "test").otherwise("train").alias("split"),
                         "piece_id", "draw", "window")


def event_sequences(windows: DataFrame, style: str = "CP", crop: int | None = None) -> DataFrame:
    """``(piece_id, window, part, ids)``: compound (CP) or REMI event ids wrapped by 8 start and 8 end ids.

    On a new bar the event (bar, meter) is emitted; on a new bar or position (position, tempo);
    on any of these or a new program (program); then (pitch, duration, velocity). CP fills each
    event to 8 slots with the filler id. ``windows`` are those of ``note_windows``, so a piece of any
    length is spread over sequences of bounded size that hold all its notes. Bar ids end at
    ``BAR_MAX``: a window that crosses a multiple of it gives one sequence for each ``part`` of the
    piece, with bars counted from the part's start. With ``crop``, CP keeps ``8 * crop`` ids of a
    sequence and REMI the ids of the first ``crop`` tokens.
    """
    offs = field_offsets()

    def tok(f: int) -> Column:
        return F.col(enc.FIELDS[f]) + offs[f]

    group = ["piece_id", "window", "part"]
    parts = windows.withColumn("part", F.floor(F.col("bar") / BAR_MAX).cast("int")).withColumn("bar", F.pmod("bar", F.lit(BAR_MAX)))
    before = Window.partitionBy(*group).orderBy("idx")
    j = parts.withColumns({"pb": F.lag("bar").over(before), "pp": F.lag("pos").over(before), "pg": F.lag("program").over(before)})
    new_bar = F.col("pb").isNull() | (F.col("bar") != F.col("pb"))
    new_pos = new_bar | (F.col("pos") != F.col("pp"))
    new_prog = new_pos | (F.col("program") != F.col("pg"))
    filler = F.lit(FILLER)

    def event(items: list[Column], cond: Column | None) -> Column:
        body = items + ([filler] * (8 - len(items)) if style == "CP" else [])
        arr = F.array(*body)
        return arr if cond is None else F.when(cond, arr).otherwise(F.array().cast("array<int>"))

    tokens = F.flatten(F.array(
        event([tok(0), tok(6)], new_bar), event([tok(1), tok(7)], new_pos), event([tok(2)], new_prog),
        event([tok(3), tok(4), tok(5)], None)))
    per = j.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("idx", tokens.alias("t")))).alias("notes"))
    flat = F.flatten(F.transform("notes", lambda n: n["t"]))
    body = flat if crop is None else F.slice(flat, 1, 8 * crop if style == "CP" else crop)
    wrap = F.concat(F.array_repeat(F.lit(BOS), 8), body, F.array_repeat(F.lit(EOS), 8))
    return per.select(*group, wrap.alias("ids"))


def mask_tokens(seqs: DataFrame, strategies: tuple[str, ...] = ("bar",), p: float = MASK_P,
                p_random: float = MASK_RANDOM, p_keep: float = MASK_KEEP, seed: int = 0, epoch: int = 0) -> DataFrame:
    """``(piece_id, window, source, target)`` for masked-token pretraining on octuple id sequences.

    Each sequence takes one strategy. The draw ``u`` is shared per token (``element``), per note
    (``compound``) or per (bar, program, field) (``bar``); the start and end blocks draw once each.
    ``u < p * p_random`` puts a random id of the whole vocabulary, ``u < p * (p_random + p_keep)`` keeps
    the token as a target, ``u < p`` puts the mask id; non-targets are padding in the target.
    """
    offs = field_offsets()
    strat_arr = F.array(*[F.lit(s) for s in strategies])
    pick = F.element_at(strat_arr, (F.floor(unit_hash(seed, "piece_id", "window", F.lit(epoch), F.lit("s")) * len(strategies))
                                    .cast("int") + 1))

    def draw_key(i: Column, ids: Column, strategy: Column) -> Column:
        n_body = F.size(ids) - 16
        in_start = i < 8
        in_end = i >= 8 + n_body
        note = F.floor((i - 8) / 8).cast("int")
        field = F.pmod(i - 8, F.lit(8)).cast("int")
        bar = F.get(ids, 8 + note * 8) - offs[0]
        program = F.get(ids, 8 + note * 8 + 2) - offs[2]
        body_key = (F.when(strategy == "element", F.concat_ws(":", F.lit("e"), i.cast("string")))
                    .when(strategy == "compound", F.concat_ws(":", F.lit("c"), note.cast("string")))
                    .otherwise(F.concat_ws(":", F.lit("b"), bar.cast("string"), program.cast("string"), field.cast("string"))))
        return F.when(in_start, F.lit("start")).when(in_end, F.lit("end")).otherwise(body_key)

    def masked(i: Column, x: Column, u: Column) -> Column:
        rnd = F.floor(unit_hash(seed, "piece_id", "window", F.lit(epoch), i, F.lit("r")) * (MASK_ID + 1)).cast("int")
        src = F.when(u < p * p_random, rnd).when(u < p * (p_random + p_keep), x).when(u < p, F.lit(MASK_ID)).otherwise(x)
        tgt = F.when(u < p, x).otherwise(F.lit(PAD))
        return F.struct(src.alias("s"), tgt.alias("t"))

    with_strategy = seqs.withColumn("_strategy", pick)
    # Drawn in a step of its own, since each mention of a draw below would hash its key again.
    draws = F.transform("ids", lambda x, i: F.struct(x.alias("x"), unit_hash(
        seed, "piece_id", "window", F.lit(epoch), draw_key(i, F.col("ids"), F.col("_strategy"))).alias("u")))
    pairs = F.transform(draws, lambda d, i: masked(i, d["x"], d["u"]))
    out = with_strategy.withColumn("_m", pairs)
    return out.select("piece_id", "window", F.col("_strategy").alias("strategy"),
                      F.transform("_m", lambda m: m["s"]).alias("source"),
                      F.transform("_m", lambda m: m["t"]).alias("target"))


def fit_length(ids: Column | str, length: int = SEQ_LEN, pad: int = PAD) -> Column:
    """Truncate an id array to ``length`` or pad it on the right."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.slice(F.concat(c, F.array_repeat(F.lit(pad), length)), 1, length)


# Steps per phrase, grid positions per step, and features per step (chord, octave, velocity, state).
PHRASE_STEPS, STEP_GRID, FEATURES = 128, 2, 4
# Note velocities of the velocity levels 0-10; level 0 is the loudest.
VELOCITY_OF_LEVEL = [127, 8, 20, 31, 42, 53, 64, 80, 96, 112, 127]
# Program of the phrases, and of the accompaniment phrase.
LEAD_PROGRAM, ACC_PROGRAM = 80, 0
# State codes of a step.
REST, OFF, HOLD, ON = 0, 1, 2, 3


def phrase_pair_notes(rows: DataFrame, chords: DataFrame, task: str = "next") -> DataFrame:
    """Expand step-grid phrase pairs into labelled eight-field notes.

    ``rows(line_no, cells, label)`` hold 2 phrases x 4 features x 128 steps at index
    ``(4 * phrase + feature) * 128 + step``; ``chords(chord_id, classes)`` maps a chord to pitch
    classes, all twelve when ``classes`` is null, for all lines or, with a column ``line_no``, for each. A note starts on state 3 (or state 2 on step 0)
    when its chord is known and lasts through the following steps in state 1 or 2. A step is two
    grid positions; meter 4/4 and 120 BPM. For ``next`` the second phrase is shifted by the number
    of steps with a positive chord in the first; for ``acc`` both overlap and the second phrase
    plays program 0. Output ``(line_no, label, idx, bar, pos, program, pitch, duration, velocity,
    meter, tempo)``; a line's notes are bounded by its 256 steps.
    """
    k = F.col("k")
    phrase = F.floor(k / PHRASE_STEPS).cast("int")
    step = F.pmod(k, F.lit(PHRASE_STEPS)).cast("int")

    def cell(f: int) -> Column:
        return F.get("cells", ((phrase * FEATURES + f) * PHRASE_STEPS + step).cast("int"))

    steps = rows.select("line_no", "label", "cells", F.explode(F.sequence(F.lit(0), F.lit(2 * PHRASE_STEPS - 1))).alias("k")) \
        .select("line_no", "label", phrase.alias("phrase"), step.alias("step"), cell(0).alias("chord"),
                cell(1).alias("octave"), cell(2).alias("level"), cell(3).alias("state"))
    shift = rows.select("line_no", F.size(F.filter(F.slice("cells", 1, PHRASE_STEPS), lambda c: c > 0)).alias("shift"))
    w = Window.partitionBy("line_no", "phrase").orderBy("step")
    ends = steps.withColumn("end", F.coalesce(
        F.min(F.when(~F.col("state").isin(OFF, HOLD), F.col("step"))).over(w.rowsBetween(1, Window.unboundedFollowing)),
        F.lit(PHRASE_STEPS)))
    starts = ends.filter((F.col("state") == ON) | ((F.col("state") == HOLD) & (F.col("step") == 0)))
    known = starts.withColumnRenamed("chord", "chord_id").join(chords, [c for c in chords.columns if c != "classes"])
    classes = F.coalesce("classes", F.sequence(F.lit(0), F.lit(11)))
    offset = F.when(F.col("phrase") == 1, F.col("shift") if task == "next" else F.lit(0)).otherwise(F.lit(0))
    program = F.when((F.col("phrase") == 1) & F.lit(task == "acc"), F.lit(ACC_PROGRAM)).otherwise(F.lit(LEAD_PROGRAM))
    levels = F.array(*[F.lit(v) for v in VELOCITY_OF_LEVEL])
    notes = (
        known.join(shift, "line_no")
        .select("line_no", "label", "phrase", "step", "end", "octave", "level", offset.alias("offset"),
                program.alias("program"), F.explode(classes).alias("pc"))
        .select(
            "line_no", "label",
            (F.floor((F.col("offset") + F.col("step")) * STEP_GRID / 64)).cast("int").alias("bar"),
            F.pmod((F.col("offset") + F.col("step")) * STEP_GRID, F.lit(64)).cast("int").alias("pos"),
            F.col("program").cast("int").alias("program"),
            (F.col("pc") + 12 * (F.col("octave") - 1)).cast("int").alias("pitch"),
            enc.duration_code((F.col("end") - F.col("step")) * STEP_GRID).alias("duration"),
            enc.velocity_code(F.coalesce(F.get(levels, F.col("level")), F.lit(127))).alias("velocity"),
            F.lit(9).alias("meter"), F.lit(35).alias("tempo"))
    )
    wn = Window.partitionBy("line_no").orderBy(*[F.asc(f) for f in enc.FIELDS])
    return notes.withColumn("idx", (F.row_number().over(wn) - 1).cast("int")).select(
        "line_no", "label", "idx", *enc.FIELDS)


def sample_line_pairs(rows: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Disjoint train and test sets of ``n`` adjacent line pairs each (lines ``2j`` and ``2j + 1``).

    Pairs are ordered by a seeded hash of ``line_no div 2`` with a distributed rank; the first
    ``n`` go to train and the next ``n`` to test. With ``n = 0`` the rows keep their own split.
    """
    if n == 0:
        return rows
    pairs = rows.select(F.expr("line_no div 2").alias("pair")).distinct()
    ranked = with_global_position(pairs.withColumn("_h", unit_hash(seed, "pair")), [F.asc("_h"), F.asc("pair")], "_r")
    chosen = ranked.filter(F.col("_r") <= 2 * n).select(
        "pair", F.when(F.col("_r") <= n, "train").otherwise("test").alias("split"))
    return rows.withColumn("pair", F.expr("line_no div 2")).join(chosen, "pair").drop("pair")
