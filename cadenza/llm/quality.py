"""Text quality: ridge regression on random Fourier features of document statistics, calibrated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.calibration import calibrated, isotonic_knots
from cadenza.llm.staging import staged

STATISTICS = (
    "log characters", "log words", "mean word length", "upper case", "lower case", "digits", "white space", "line breaks",
    "end marks", "bars", "other symbols", "beyond ASCII", "distinct words", "distinct word pairs", "commonest word",
    "distinct lines", "words without letters",
)


def statistics(text: str) -> list[float]:
    """``STATISTICS`` of a whole text; shares are of its characters, words, pairs or lines."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(np.minimum(codes, 128), minlength=129)
    size, words, lines = max(len(text), 1), text.split(), text.split("\n")
    n = max(len(words), 1)
    distinct, kinds = {}, len(set(zip(words, words[1:])))
    for word in words:
        distinct[word] = distinct.get(word, 0) + 1
    letters, digits = counts[65:91].sum() + counts[97:123].sum(), counts[48:58].sum()
    space, ends, bars = counts[9:14].sum() + counts[32], counts[[33, 44, 46, 63]].sum(), counts[124]
    return [
        np.log1p(len(text)), np.log1p(len(words)), (len(text) - space) / n, counts[65:91].sum() / size,
        counts[97:123].sum() / size, digits / size, space / size, counts[10] / size, ends / size, bars / size,
        (counts[:128].sum() - letters - digits - space - ends - bars) / size, counts[128] / size, len(distinct) / n,
        kinds / max(n - 1, 1), max(distinct.values(), default=0) / n, len(set(lines)) / len(lines),
        sum(not any(map(str.isalpha, w)) for w in distinct) / max(len(distinct), 1),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` for every row; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("id"), _statistics(text_col).alias("stats"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class KernelRidge:
    """A Gaussian kernel over standardised statistics, approximated by ``features`` random waves."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.centre, self.spread = centre, spread
        self.waves = draw.normal(0, 1 / width, (len(centre), features - 1))
        self.shift = draw.uniform(0, 2 * np.pi, features - 1)
        self.weights = np.zeros(features)

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.waves + self.shift) * np.sqrt(2 / len(self.shift))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def fit(self, rows: DataFrame, ridge: float) -> None:
        """Solve the normal equations of ``rows(stats, label)``. Each partition sends one sum, a few
        tasks add those up, and the driver gets as many fixed-size sums as there are such tasks."""
        size = len(self.weights)
        schema = "sums array<double>"

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size + 1))
            for batch in batches:
                x = self.features(_matrix(batch.column(0)))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size * (size + 1))
            for batch in batches:
                for row in batch.column(0):
                    total += row.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

        parts = rows.select("stats", "label").mapInArrow(summed, schema).repartition(8).mapInArrow(added, schema).collect()
        total = np.sum([p["sums"] for p in parts], axis=0).reshape(size, size + 1) if parts else np.zeros((size, size + 1))
        self.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(size), total[:, -1])

    def raw(self, stats: Column) -> Column:
        """The fitted value between 0 and 1."""
        @F.arrow_udf("double")
        def value(rows: pa.Array) -> pa.Array:
            return pa.array(np.clip(self.features(_matrix(rows)) @ self.weights, 0, 1))

        return value(stats)


def quality_scores(docs: DataFrame, labels: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1.0,
                   seed: int = 7) -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the probability that its text has label 1.

    ``labels(id, label)`` names the rows to learn from; rows with a null are left out. Three quarters
    of them fit the regression and the others its calibration. Texts are read once, into statistics;
    everything later works on those. Empty and null texts are scored by their statistics like any
    other, repeated rows alike. Without any labels every score is 0.5.
    """
    stats = staged(document_statistics(docs), "document-statistics")
    known = staged(stats.join(labels.dropna().distinct(), "id").select("id", "stats", "label"), "labelled-statistics")
    part = F.pmod(F.xxhash64("id"), F.lit(4))
    at = [F.element_at("stats", i + 1) for i in range(len(STATISTICS))]
    scale = known.agg(*[f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(at) for f in (F.avg, F.stddev_pop)]).first()
    centre, spread = np.array([x or 0.0 for x in scale[::2]]), np.array([x or 1.0 for x in scale[1::2]])
    model = KernelRidge(centre, spread, features, width, seed)
    model.fit(known.where(part > 0), ridge)
    knots = isotonic_knots(known.where(part == 0).select(model.raw(F.col("stats")).alias("raw"), "label"))
    return stats.select("id", calibrated(model.raw(F.col("stats")), knots).alias("score"))
