"""Periodic runs, phrases and packing against plain versions over small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import phrases, queries
from cadenza.llm.packing import packed, plan_sequences, token_pieces
from cadenza.llm.phrases import collocations
from cadenza.llm.runs import find_runs, with_runs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            since = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - since + period
            if i > since and length >= max(24, 3 * period):
                found.setdefault((since - period, length), period)
            i += i == since
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_comparison_of_all_lags():
    draw = random.Random(5)
    for _ in range(1500):
        letters = draw.choice([1, 2, 3, 20])
        words = [str(draw.randrange(letters)) for _ in range(draw.randint(0, 200))]
        for _ in range(draw.randint(0, 4)):
            block = [str(draw.randrange(letters)) for _ in range(draw.randint(1, 45))]
            at = draw.randint(0, len(words))
            words[at:at] = (block * 6)[:draw.randint(len(block), 5 * len(block))]
        assert find_runs(words) == _plain_runs(words), words


def test_runs_of_odd_rows(spark):
    texts = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "a\x0bb " * 50_000, 7), (4, " x y\tz " + "one two " * 12 + "end", 7)]
    found = with_runs(spark.createDataFrame(texts, "doc_id long, text string, kept long")).collect()
    assert len(found) == 5 and found[0].asDict().keys() == {"doc_id", "text", "runs", "kept"}
    assert [(r.runs, r.kept) for r in found[:3]] == [([], "")] * 3
    assert [tuple(r) for r in found[3].runs] == [(0, 100_000, 2)] and found[3].kept == "a b"
    assert [tuple(r) for r in found[4].runs] == [(2, 24, 2)] and found[4].kept == "x y z one two end"
    assert with_runs(spark.createDataFrame([], "text string")).count() == 0


def test_most_repetitive_run_by_exact_ratio(spark):
    text = " ".join(["a", "b"] * 12 + ["x"] + ["c", "d", "e"] * 12)
    row = queries.word_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (2, 0, 24, 2, 12000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)


def _plain_collocations(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            total[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(4, len(words) - i) + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        phrases_ = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases_.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        rows = []
        for p, a in phrases_.items():
            if 100 * around[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 2000)
    draw = random.Random(6)
    words = ["New", "new", "york", "der", "é", "a b", "\x01", "a", "aa", "中", "x\x00"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(draw.randint(0, 60)))
    docs = [(draw.choice(["en", "de", None, ""]), text()) for _ in range(600)] + [("en", None), ("en", ""), ("xx", "  ., ")] + [("en", "new york city")] * 40
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, count long").repartition(5)
    for top in (2000, 7):
        assert sorted(tuple(r) for r in collocations(frame, least=10, top=top).collect()) == _plain_collocations(docs, 10, top)
    assert collocations(frame.where("false")).count() == 0


def test_plans_are_gapless_and_use_few_sequences():
    draw = random.Random(7)
    for _ in range(200):
        capacity = draw.choice([10, 50, 1024])
        lengths = [draw.choice([draw.randint(1, capacity), draw.randint(1, capacity // 5), 7]) for _ in range(draw.randint(0, 2000))]
        counts, seen, filled = Counter(lengths), Counter(), defaultdict(list)
        for length, first, number, each, sequence, offset in plan_sequences(counts, capacity):
            assert first == seen[length]
            seen[length] += number
            for i in range(number):
                filled[sequence + i // each].append((offset + i % each * length, length))
        assert seen == counts
        for items in filled.values():
            items.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(items, items[1:])) and items[0][0] == 0 and sum(items[-1]) <= capacity
        large = sum(n for length, n in counts.items() if 2 * length > capacity)
        assert len(filled) <= 1.15 * max(large, sum(lengths) / capacity) + 1


def test_pieces_and_their_places(spark):
    texts = [(1, None), (2, ""), (2, ""), (None, "word " * 5000), (5, "gap" + " " * 20_000 + "<|endoftext|>"), *((i, "some words é中 " * (i % 90)) for i in range(6, 300))]
    docs = spark.createDataFrame([(*t, "x", 0) for t in texts], "doc_id long, text string, offset string, sequence_id int").repartition(4)
    pieces = token_pieces(docs, VOCABULARY)
    rows = packed(pieces.withColumn("offset", F.lit("kept out"))).collect()
    plain = Tokenizer.from_file(VOCABULARY + ".json")
    plain.encode_special_tokens = True
    want = Counter((i, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in texts)
    found, places = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 1024 and (r.length == 1024 or r.piece == 0)
        found[r.doc_id].append((r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i in {i for i, _ in want}:
        joined = [token for _, ids in sorted(found[i]) for token in ids]
        assert joined == [token for (j, ids), n in want.items() if j == i for _ in range(n) for token in ids]
    for items in places.values():
        items.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(items, items[1:])) and items[0][0] == 0 and sum(items[-1]) <= 1024
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_items_without_a_place(spark):
    items = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10), (5, 3)], "id int, length int")
    got = {r.id: (r.sequence_id is None, r.offset) for r in packed(items, capacity=10).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (True, None), 4: (False, 0), 5: (False, 0)}
    assert packed(items.where("false")).count() == 0
