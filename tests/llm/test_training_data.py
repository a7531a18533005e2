"""Encoding by exact round trips, scores by held-out accuracy, mixtures by their weights, and the pipeline whole."""

from __future__ import annotations

import os
import random
from math import log

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import queries, toxicity
from cadenza.llm.byte_bpe import PrefixTable, Vocabulary, decode, encode
from cadenza.llm.mixing import _passes, mixed_sources, temperature_weights
from cadenza.llm.quality import quality_scores
from cadenza.llm.toxicity import ExampleIndex, toxicity_scores

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_a_plain_encoder():
    ours = Vocabulary.read(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: r for r, t in ours.tokens.items()}, special_tokens={})
    draw = random.Random(4)
    signs = "abcdeinorst  \n\t'.,!0189ÄéñßçЖ中 ​　\x1c😀"
    for text in ["", " ", "a" * 5000, *("".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(5000))]:
        assert ours.encode(text) == plain.encode_ordinary(text), text
        assert ours.decode(ours.encode(text)) == text.encode()


def test_prefix_table_after_appends_and_edits():
    vocabulary = Vocabulary.read(RANKS)
    table = PrefixTable(vocabulary, b"unbeliev")
    table.append(b"able things")
    table.replace(2, 4, b"forg")
    assert table.ids() == PrefixTable(vocabulary, b"unforglievable things").ids()


def test_token_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "tokens é"), (3, "tokens é")], "doc_id long, text string")
    got = rows.select("doc_id", encode(spark, F.col("text"), RANKS).alias("ids")).select("doc_id", "ids", decode(spark, F.col("ids"), RANKS).alias("data"))
    assert sorted((r.doc_id, r.data and bytes(r.data)) for r in got.where("doc_id > 1").collect()) == [(2, b""), (3, "tokens é".encode()), (3, "tokens é".encode())]
    assert got.where("doc_id = 1").first().ids is None


@pytest.mark.parametrize("job,name,least", [(queries.toxic_documents, "toxic", 0.9), (queries.document_quality, "quality", 0.9)])
def test_held_out_accuracy(spark, small_dir, job, name, least):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    known = queries.read_input(spark, folder, "labels").dropna().select("doc_id", name)
    rows = job(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.predicted == r[name] for r in rows) >= least * len(rows) > 0


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_scores_of_odd_rows_and_without_labels(spark, scores):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (2, "", 0.0), (None, "word " * 30_000, 0.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(None, 1), (2, None)], "id long, label int")
    assert [r.score for r in scores(docs, none).collect()] == [0.5] * 4
    assert scores(docs.limit(0), none).count() == 0


def test_nearest_examples_equal_all_cosines():
    draw = random.Random(6)
    known = [f"t{i}" for i in range(60)]
    known = ["".join(chr(97 + int(d)) for d in w[1:]) + "x" for w in known]
    texts = [" ".join(draw.choices(known, k=draw.randint(0, 12))) for _ in range(500)]
    weights = np.array([draw.uniform(1, 5) for _ in known])
    counts = np.array([[t.split().count(w) for w in known] for t in texts])
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    rows, terms = np.nonzero(counts)
    index = ExampleIndex(known, weights, np.arange(500), np.arange(500) % 2, np.array([rows, terms, counts[rows, terms]]), block=8)
    for i, text in enumerate(texts[:200]):
        at, cosines = index.nearest(text + " unknown", 7)
        every = sorted(vectors @ vectors[i], reverse=True)[:7]
        assert cosines.tolist() == pytest.approx([c for c in every if c > 0])
        assert (vectors @ vectors[i])[index.ids[at]].tolist() == pytest.approx(cosines.tolist())
        assert (index.labels[at] == index.ids[at] % 2).all()


def test_nearest_examples_read_only_blocks_that_can_hold_one(monkeypatch):
    # 40 blocks share the word "low" with the text, but only the first nine also share "high".
    rows = np.repeat(np.arange(320), 2)
    terms = np.where(np.arange(640) % 2 == 0, 0, np.where(rows < 72, 1, 2))
    index = ExampleIndex(["low", "high", "other"], np.array([1.0, 5.0, 5.0]), np.arange(320), np.arange(320) % 2, np.array([rows, terms, np.ones(640, int)]), block=8)
    read, ranges = [], toxicity._ranges

    def counted(starts, stops):
        read.append(int((stops - starts).sum()))
        return ranges(starts, stops)

    monkeypatch.setattr(toxicity, "_ranges", counted)
    at, cosines = index.nearest("low high", 10)
    assert max(index.ids[at]) < 72 and cosines.tolist() == pytest.approx([1.0] * 10)
    # The first call lists blocks, all others read examples: those of nine blocks, for two words.
    assert sum(read[1:]) <= 9 * 8 * 2


def test_temperature_weights_meet_their_targets():
    tokens = {"large": 900, "small": 90, "tiny": 10, "none": 0}
    weights = temperature_weights(tokens, repeats=2.0)
    ratios = [w * 1000 / tokens[s] for s, w in weights.items()]
    assert max(ratios) / min(ratios) == pytest.approx(2.0) and sum(weights.values()) == pytest.approx(1)
    assert -sum(w * log(w) for w in temperature_weights(tokens, entropy=1.0).values()) == pytest.approx(1.0)
    assert temperature_weights({}) == {}


def test_mixture_keeps_all_and_meets_the_weights(spark):
    rows = [(i, "a" if i < 1500 else "b" if i < 1900 else None, "one two three", i) for i in range(2000)] + [(5000, "c", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n long")
    got = mixed_sources(docs, repeats=1.8).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("kept")).collect()
    counts = {r.source: (r.n, r.kept) for r in got}
    assert counts["a"] == (1500, 1500) and counts["c"][1] == 1 and counts["b"][1] == 400 and counts[None][1] == 100
    assert 1.75 <= counts[None][0] / 100 <= 1.8 + 0.05
    assert mixed_sources(docs.limit(0)).count() == 0


def test_mixture_of_very_many_sources(spark):
    docs = spark.range(100_100).selectExpr("id as doc_id", "cast(greatest(id, 100) as string) as source", "'one two' as text")
    counts = {r.source: r["count"] for r in mixed_sources(docs, repeats=2.0, blocks=1).groupBy("source").count().collect()}
    # The one large source is shown once, all others twice.
    assert len(counts) == 100_000 and counts.pop("100") == 101 and set(counts.values()) == {2}


def test_mixture_of_columns_with_clashing_names(spark):
    names = ["_pass", "_passes", "_within", "_source", "_block", "_place", "_row", "a.b"]
    docs = spark.createDataFrame([(i, "s", "one two", *[i] * len(names)) for i in range(20)],
                                 "doc_id long, source string, text string, " + ", ".join(f"`{n}` long" for n in names))
    mixed = mixed_sources(docs)
    assert mixed.columns == ["doc_id", "source", "text", "_passes", "_within", "_source", "_block", "_row", "a.b", "_pass", "_place"]
    assert all(set(r[3:9]) == {r.doc_id} and r._pass == 1 for r in mixed.collect()) and mixed.count() == 20


@pytest.mark.parametrize("options", [{"repeats": 1.5}, {"entropy": 0.9}, {"entropy": 1.0, "repeats": 1.2}, {"entropy": 0.2}])
def test_passes_follow_the_weights(spark, options):
    tokens = {"large": 900, "small": 90, "tiny": 10, "none": 0}
    weights = temperature_weights(tokens, **options)
    table = spark.createDataFrame(list(tokens.items()), "_source string, n long")
    for budget in (None, 5000):
        whole = budget or max(tokens[s] / w for s, w in weights.items())
        got = {r._source: r._passes for r in _passes(table, options.get("entropy"), options.get("repeats"), budget).collect()}
        assert got == pytest.approx({s: whole * weights[s] / n if n else 1.0 for s, n in tokens.items()}, abs=1e-6)


def test_pipeline_on_odd_tables(spark, odd_dir):
    encoded = corpus_pipeline.run(spark, odd_dir)
    assert encoded.count() > 0 and encoded.where("n_tokens != size(ids)").count() == 0


def test_filters_decide_by_text_where_ids_are_null(spark, tmp_path):
    # Texts and labels made up for the test.
    good, bad = "the river runs past the old mill and on to the sea", "you vile rotten fool go away from here right now"
    rows = [(i, f"{bad if i % 2 else good} {i}") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows + [(None, good), (None, bad)], "doc_id long, text string")
    kept = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [r.text for r in kept.where("doc_id is null").collect()] == [good]

    long = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, long), (None, long + " end"), (None, good), (None, None), (None, bad), (None, f"{bad} {bad}")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, long), (None, good), (None, None), (None, bad), (None, f"{bad} {bad}")}
