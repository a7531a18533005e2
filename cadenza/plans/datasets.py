"""Dataset jobs: genre labels and folds, window draws, per-fold sets, event ids, masking and padding."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import corpus as C
from cadenza.operators import datasets as D
from cadenza.session import new_run_dir
from cadenza.sources.publish import publish, read_published
from cadenza.sources.tables import read_table


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.attach_labels(read_table(spark, base_dir, "pieces"), read_table(spark, base_dir, "piece_labels"))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned genre labels of every labelled MIDI member."""
    return _labelled(spark, base_dir)


ATTACH_LABELS_SQL = r"""
WITH p AS (SELECT piece_id, split_part(string_split(path, '/')[-1], '.', 1) AS file_id FROM pieces
           WHERE regexp_matches(lower(path), '\.midi?$')),
l AS (SELECT DISTINCT file_id,
        list_sort(list_distinct(list_transform(labels, lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ' ', '-'))))
        AS labels FROM piece_labels WHERE subset = 'genre')
SELECT p.piece_id, l.labels, array_to_string(l.labels, '+') AS stratum FROM p JOIN l USING (file_id)
"""


def stratified_folds(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Five folds balanced within every label combination."""
    return D.stratified_folds(_labelled(spark, base_dir), seed=seed)


def multi_hot_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """13-slot 0/1 label vectors over the most frequent labels."""
    return D.multi_hot(_labelled(spark, base_dir))


MULTI_HOT_LABELS_SQL = f"""
WITH a AS ({ATTACH_LABELS_SQL}),
c AS (SELECT label, count(DISTINCT piece_id) AS n FROM (SELECT piece_id, unnest(labels) AS label FROM a) GROUP BY label),
d AS (SELECT label, row_number() OVER (ORDER BY n DESC, label) - 1 AS idx FROM c),
dl AS (SELECT coalesce(list(label ORDER BY idx), []) AS dict FROM d WHERE idx < 13)
SELECT piece_id, list_transform(range(13), lambda k: CAST(CASE WHEN k < len(dict) AND list_contains(labels, dict[k + 1])
                                                     THEN 1 ELSE 0 END AS INT)) AS vector
FROM a, dl
"""


def _sequences(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Token windows of the encoded corpus, persisted because the draws and their texts both read them."""
    encoded, _ = C.encode_corpus(read_table(spark, base_dir, "pieces"), read_table(spark, base_dir, "notes"))
    return C.token_sequences(C.shift_bars(C.note_windows(encoded, seed=seed), seed=seed)).persist(
        StorageLevel.MEMORY_AND_DISK)


def sample_longest_windows(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Four draws with replacement among each piece's longest token windows, with their text."""
    seqs = _sequences(spark, base_dir, seed)
    draws = D.sample_longest(seqs, seed=seed)
    return draws.join(seqs.select("piece_id", "window", "text"), ["piece_id", "window"])


def _fold_rows(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Per fold: train rows (all draws of the other folds) and test rows (first draw of its own)."""
    seqs = _sequences(spark, base_dir, seed)
    folds = D.stratified_folds(_labelled(spark, base_dir), seed=seed)
    rows = D.fold_datasets(D.sample_longest(seqs.join(folds.select("piece_id"), "piece_id", "left_semi"), seed=seed), folds)
    return rows.join(seqs.select("piece_id", "window", "text"), ["piece_id", "window"]).join(
        folds.select("piece_id", "stratum"), "piece_id")


def fold_datasets(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Write per-fold train and test sets laid out by fold and split; return the row counts."""
    out = out_dir or new_run_dir(spark, "genre-datasets")
    publish(_fold_rows(spark, base_dir, seed), out, "genre_folds", partition_by=["fold", "split"])
    return read_published(spark, out, "genre_folds").groupBy("fold", "split").agg(F.count(F.lit(1)).alias("n"))


def genre_dataset_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The whole way from pieces and labels to written fold datasets; returns their row counts."""
    return fold_datasets(spark, base_dir, out_dir, seed)


def _encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    encoded, _ = C.encode_corpus(read_table(spark, base_dir, "pieces"), read_table(spark, base_dir, "notes"))
    return encoded


def event_sequences(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Compound and REMI event id sequences of every token window."""
    # Written once: both styles read it, and planning the encoder twice takes much driver memory.
    out = new_run_dir(spark, "event-sequences")
    publish(_encoded(spark, base_dir), out, "encoded_notes")
    windows = C.note_windows(read_published(spark, out, "encoded_notes"), seed=seed)
    cp = D.event_sequences(windows, "CP").withColumn("style", F.lit("CP"))
    remi = D.event_sequences(windows, "REMI").withColumn("style", F.lit("REMI"))
    return cp.unionByName(remi).select("piece_id", "window", "part", "style", "ids")


def mask_tokens(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Masked source and target id sequences of every training window, one strategy each."""
    ids = C.token_ids(_sequences(spark, base_dir, seed))
    return D.mask_tokens(ids, strategies=("element", "compound", "bar"), seed=seed)


def fit_length(spark: SparkSession, base_dir: str, length: int = D.SEQ_LEN) -> DataFrame:
    """Every training window's id sequence truncated or right-padded to 8,192 ids."""
    ids = C.token_ids(_sequences(spark, base_dir))
    return ids.select("piece_id", "window", D.fit_length("ids", length).alias("ids"))


def phrase_pair_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notes of all phrase pairs, for the next-phrase and the accompaniment task."""
    lines = read_table(spark, base_dir, "phrase_pairs")
    chords = lines.select("line_no", F.inline("chords"))
    tasks = [D.phrase_pair_notes(lines.where(F.col("task") == task), chords, task).withColumn("task", F.lit(task)) for task in ("next", "acc")]
    return tasks[0].unionByName(tasks[1])


def sample_line_pairs(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Disjoint train and test sets of ``n`` pairs of lines that share their first phrase."""
    lines = read_table(spark, base_dir, "phrase_pairs").select("line_no", "task", "label", "cells")
    return D.sample_line_pairs(lines, n).select("split", "line_no", "task", "label", "cells")
