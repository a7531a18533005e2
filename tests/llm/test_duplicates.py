"""Duplicate operators against brute force over small made-up tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.llm import components, near_text
from cadenza.llm.components import connected_components
from cadenza.llm.exact_dedup import drop_exact_copies, exact_copies
from cadenza.llm.near_text import drop_near_copies, near_copies
from cadenza.llm.near_vectors import ProductCode, _units, near_vectors


def _groups(nodes, links) -> dict:
    label = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not moved:
            return label


@pytest.mark.parametrize("few", [0, 50, 1000])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW", few)
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 160)] + [(900, 900), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [p for p in links if p[0] is not None]
    assert got == _groups({n for p in real for n in p}, real)


def test_exact_copies_even_when_digests_clash(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", " a", "", None, "x" * 100_000]), i) for i in range(60)] + [(None, "a", 0), (3, "only", 0), (3, "only", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long")
    ids = {}
    for i, text, _ in rows:
        ids.setdefault(text or "", []).append(i)
    want = sorted((i is None, i or 0, max(x for x in same if x is not None), len(same)) for same in ids.values() for i in same)
    for digest in (lambda text: F.sha2(text, 256), lambda text: F.length(text).cast("string")):
        got = exact_copies(docs, digest=digest).collect()
        assert sorted((r.id is None, r.id or 0, r.keep_id, r.group_size) for r in got) == want
        assert all(r.kept == (r.id == r.keep_id) for r in got)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)
    assert exact_copies(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(3, 120))
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, "  ", "one", "ONE", "two words", texts[0].upper(), " ".join(draw.choices(words, k=20_000))]
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)] + [(0, texts[0], "x", 0)], "doc_id long, text string, key string, size long")
    got = {(r.id, r.size, r.component) for r in near_copies(docs, width=3, percent=85).collect()}
    label = _groups(sets, links)
    assert got == {(i, len(s), label[i]) for i, s in sets.items()}
    kept = drop_near_copies(docs, width=3, percent=85)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label.values())
    assert near_copies(docs.limit(0)).count() == 0


def test_near_copies_of_one_template_that_are_no_copies_of_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 50_000, raising=False)
    # Each text replaces other words of the template: 0.87 alike to it, about 0.76 to one another.
    draw = random.Random(7)
    template = [f"w{i}" for i in range(300)]
    texts = [" ".join(template)]
    for i in range(600):
        copy = list(template)
        for at in draw.sample(range(99), 7):
            copy[3 * at + 2] = f"x{i}-{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component for r in near_copies(docs, width=3, percent=85).collect()} == {0}


def test_texts_are_looked_up_without_moving_the_others(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(5000)] + [(7, "again"), (None, "no id"), (-3, "below")], "id long, text string")
    ids = spark.createDataFrame([(7,), (-3,), (4999,), (9999,)], "id long")
    found = near_text._named(texts, ids)
    assert sorted(map(tuple, found.collect())) == [(-3, "below"), (7, "again"), (7, "text 7"), (4999, "text 4999")]
    # The filter stands below the join by id, so it comes before any shuffle of texts.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("getbit") > plan.index("Join Inner, (id")


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = []
    for _ in range(12):
        centre = draw.normal(size=24)
        vectors += [(centre + draw.normal(size=24) * draw.uniform(0, 0.35)).tolist() for _ in range(int(draw.integers(1, 14)))]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.95).tolist() if a != b]
    label = _groups(range(len(vectors)), links)
    want = {(i, sum(a == i for a, _ in links), label[i]) for i in label} | {(len(vectors) + i, 0, len(vectors) + i) for i in range(len(odd))}
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    for block in (1000, 4):
        assert {tuple(r) for r in near_vectors(table, block=block).collect()} == want
    assert near_vectors(table.limit(0)).count() == 0


def test_copies_are_dropped_whatever_the_other_columns_are_called(spark):
    rows = [(1, "a", 1, "x"), (2, "a", 2, "y"), (3, None, 3, None), (None, "", 4, "z"), (None, "b", 5, "q"), (2, "a", 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _stay_id long, `row.digest` string")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(2, "a", 2, "y"), (3, None, 3, None), (None, "b", 5, "q")} and kept.count() == 3


def test_vectors_of_extreme_size_and_any_length(spark):
    draw = np.random.default_rng(9)
    for size, scale in ((8, 1e200), (64, 1e-200), (384, 1.0), (768, 1.0)):
        centres = draw.normal(size=(150, size))
        # Pairs of cosines just above the limit.
        noise = draw.normal(size=centres.shape)
        noise -= (noise * centres).sum(axis=1, keepdims=True) / (centres ** 2).sum(axis=1, keepdims=True) * centres
        noise *= np.linalg.norm(centres, axis=1, keepdims=True) / np.linalg.norm(noise, axis=1, keepdims=True)
        near = 0.951 * centres + (1 - 0.951 ** 2) ** 0.5 * noise
        code = ProductCode(size)
        ours, theirs = (code.caps(_units(pa.array((v * scale).tolist())), 0.07) for v in (centres, near))
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(ours, theirs)]) >= 0.98
        assert np.mean([len(a) for a in ours]) < 150
    large = spark.createDataFrame([(1, [1e200, 2e200]), (2, [1e-200, 2e-200]), (3, [1.0, -1.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_vectors(large).collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3)}
