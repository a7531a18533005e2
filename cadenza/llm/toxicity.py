"""Toxicity from the nearest labelled examples, found exactly with a block-max inverted index."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.calibration import calibrated, isotonic_knots
from cadenza.llm.staging import staged

# Every ASCII byte that is no letter becomes a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, in UTF-8."""
    return (text or "").lower().encode().translate(_LETTERS).split()


@F.arrow_udf(T.StructType().add("words", T.ArrayType(T.StringType())).add("counts", T.ArrayType(T.IntegerType())))
def _counted(texts: pa.Array) -> pa.Array:
    found = [Counter(words(t.as_py())) for t in texts]
    return pa.StructArray.from_arrays([
        pa.array([[w.decode() for w in c] for c in found], pa.list_(pa.string())),
        pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["words", "counts"])


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its stop, laid end to end, and how many there are of each."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples, as postings of each word with the highest weight in each
    block of examples. ``entries`` holds an example, a word and a count in each column."""

    def __init__(self, known: list[str], weights: np.ndarray, ids: np.ndarray, labels: np.ndarray, entries: np.ndarray, block: int = 64):
        self.known = {w.encode(): i for i, w in enumerate(known)}
        self.weights = weights
        rows, terms, counts = entries
        values = (1 + np.log(counts)) * weights[terms]
        rows, terms, values = rows[values > 0], terms[values > 0], values[values > 0]
        values = values / np.sqrt(np.bincount(rows, values ** 2, len(ids)))[rows]
        # Examples with the same leading word share a block, which keeps the bounds tight.
        falling = np.lexsort([-values, rows])
        leading = falling[np.diff(rows[falling], prepend=-1) > 0]
        order = rows[leading[np.lexsort([-values[leading], terms[leading]])]]
        self.ids, self.labels = ids[order], labels[order]
        place = np.zeros(len(ids), np.int64)
        place[order] = np.arange(len(order))
        rows = place[rows]
        by_word = np.lexsort([rows, terms])
        self.rows, self.values, terms = rows[by_word], values[by_word], terms[by_word]
        blocks = self.rows // block
        first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        self.first = np.append(first, len(terms))
        self.blocks, self.n_blocks = blocks[first], -(-len(order) // block)
        self.highest = np.maximum.reduceat(self.values, first) if len(first) else self.values
        self.of_word = np.searchsorted(terms[first], np.arange(len(weights) + 1))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Words of ``text`` that examples know, and their weights in its unit vector."""
        counts = Counter(map(self.known.get, words(text)))
        counts.pop(None, None)
        terms = np.fromiter(counts, np.int64, len(counts))
        values = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.weights[terms]
        return terms, values / max(np.sqrt(values @ values), 1e-300)

    def nearest(self, text: str | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with a cosine above 0, exactly: blocks
        are scored from the highest bound down, until no bound reaches the k-th cosine."""
        terms, query = self.vector(text)
        lists, sizes = _ranges(self.of_word[terms], self.of_word[terms + 1])
        query, blocks = np.repeat(query, sizes), self.blocks[lists]
        bounds = np.bincount(blocks, query * self.highest[lists], self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        falling = -bounds[order]
        best, positions, done, step = np.zeros(0), np.zeros(0, np.int64), 0, 8
        # Blocks behind ``reach`` hold nothing nearer than the k-th example so far.
        while done < (reach := np.searchsorted(falling, -best[k - 1] * (1 - 1e-9) if len(best) >= k else 0)):
            chosen = np.zeros(self.n_blocks, bool)
            chosen[order[done:min(done + step, reach)]] = True
            mine = chosen[blocks]
            at, sizes = _ranges(self.first[lists[mine]], self.first[lists[mine] + 1])
            cosines = np.bincount(self.rows[at], np.repeat(query[mine], sizes) * self.values[at], len(self.ids))
            found = np.flatnonzero(cosines)
            best, positions = np.concatenate([best, cosines[found]]), np.concatenate([positions, found])
            keep = np.lexsort([positions, -best])[:k]
            best, positions, done, step = best[keep], positions[keep], done + step, step * 4
        return positions, best


EVIDENCE = T.ArrayType(T.StructType().add("id", "long").add("cosine", "double").add("label", "integer"))


def _index(texts: DataFrame, labels: DataFrame, examples: int) -> ExampleIndex:
    spark = texts.sparkSession
    # Ids alone decide which examples are taken, so no other text moves.
    known = staged(texts.select("id").join(labels, "id").distinct(), "labelled-ids")
    picked = known.where("false")
    for label in (0, 1):
        picked = picked.unionByName(known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(examples // 2))
    picked = spark.createDataFrame(picked.collect(), known.schema)
    rows = (texts.join(F.broadcast(picked), "id").dropDuplicates(["id", "label"])
            .select("id", "label", _counted("text").alias("found")).select("id", "label", "found.*").orderBy("id", "label").toArrow())
    labels = rows["label"].to_numpy().astype(np.int64)
    lists = rows["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    terms, vocabulary = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    sizes = np.diff(lists.offsets.to_numpy())
    entries = np.array([np.repeat(np.arange(len(labels)), sizes), terms, rows["counts"].combine_chunks().flatten().to_numpy()], np.int64)
    positions = spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(vocabulary)})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each word occurs; -1 stands for all texts."""
        known, total = positions.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(set(map(known.get, words(text.as_py()))))
                total[-1] += 1
        total.pop(None, None)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], ["term", "n"])

    found = texts.select("text").mapInArrow(spread, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    within = np.zeros(len(vocabulary) + 1)
    within[found["term"].to_numpy()] = found["n"].to_numpy()
    rarity = np.log((1 + within[-1]) / (1 + within[:-1])) + 1
    # How far a word's share of examples differs between the labels, in standard errors.
    one, none = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    ones = np.bincount(terms, labels[entries[0]], len(vocabulary))
    every = np.bincount(terms, minlength=len(vocabulary))
    both = (every + 1) / (one + none + 2)
    gap = np.abs(ones / one - (every - ones) / none) / np.sqrt(both * (1 - both) * (1 / one + 1 / none))
    return ExampleIndex(vocabulary, rarity * gap, rows["id"].to_numpy(), labels, entries)


def _vote(index: ExampleIndex, k: int, id_col: Column, text_col: Column) -> Column:
    """``raw``, the share of label 1 among a text's neighbours, ``others``, the same without the text
    itself, and ``evidence``."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    def share(near: np.ndarray, labels: np.ndarray) -> float:
        return float(near @ labels / near.sum()) if len(near) else 0.0

    @F.arrow_udf(T.StructType().add("raw", "double").add("others", "double").add("evidence", EVIDENCE))
    def voted(ids: pa.Array, texts: pa.Array) -> pa.Array:
        found, raw, others, evidence = shared.value, [], [], []
        for name, text in zip(ids.to_pylist(), texts):
            at, cosines = found.nearest(text.as_py(), k)
            near, labels, names = cosines ** 2, found.labels[at], found.ids[at]
            rest = names != name if name is not None else np.ones(len(at), bool)
            raw.append(share(near, labels))
            others.append(share(near[rest], labels[rest]))
            evidence.append([{"id": i, "cosine": c, "label": y} for i, c, y in zip(names.tolist(), cosines.tolist(), labels.tolist())])
        kind = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(raw, pa.float64()), pa.array(others, pa.float64()), pa.array(evidence, kind)],
                                          ["raw", "others", "evidence"])

    return voted(id_col, text_col)


def _scored(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, k: int, examples: int, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row and its ``score``. ``keep`` may name ``id`` and ``evidence``, and ``row``,
    which holds all columns of ``docs``: rows are scored where they lie and moved by no join."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col("id").cast("long").alias("id"), "label").dropna().distinct()
    vote = _vote(_index(rows.select("id", "text"), labels, examples), k, F.col("id"), F.col("text"))
    votes = rows.select("row", "id", vote.alias("vote")).select("row", "id", "vote.*")
    votes = staged(votes.select(*dict.fromkeys(["id", "raw", "others", *keep])), "votes")
    knots = isotonic_knots(votes.select("id", F.col("others").alias("raw")).join(labels, "id"))
    return votes.select(*keep, calibrated(F.col("raw"), knots).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 15,
                    examples: int = 4000) -> DataFrame:
    """``(id, score, evidence)`` for every row of ``docs``; the score is the probability of label 1.

    ``labels(id, label)`` names the rows to learn from; rows with a null are left out. At most
    ``examples`` of them, half of each label, form an index over all their words. A word weighs as
    much as it is rare among all documents, times how far its share of examples differs between the
    labels. Each text votes among its ``k`` nearest examples by the cosine of these TF-IDF vectors,
    nearer ones counting more, and all labelled rows, each without itself, calibrate that vote. The
    evidence lists those examples, nearest first.

    A text that shares no word with any example, such as an empty or null one, gets a vote of 0.
    Repeated rows are scored alike. Without labels every score is 0.5.
    """
    return _scored(docs, labels, id_col, text_col, k, examples, "id", "evidence").select("id", "score", "evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.7, id_col: str = "doc_id", text_col: str = "text", k: int = 15,
               examples: int = 4000) -> DataFrame:
    """``docs`` without rows whose score is ``least`` or more, all columns unchanged."""
    scored = _scored(docs, labels, id_col, text_col, k, examples, "row")
    return scored.where(F.col("score") < least).select("row.*")
