"""Turning raw scores into probabilities by isotonic regression over binned counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def isotonic_knots(scored: DataFrame, bins: int = 1000) -> tuple[list[float], list[float]]:
    """Increasing ``(raw, probability)`` knots from rows ``(raw, label)``, raw between 0 and 1.

    Spark counts labels per bin, so at most ``bins + 1`` rows reach the driver whatever the input.
    Neighbouring bins are pooled until the share of label 1 never falls. No rows give 0.5 throughout.
    """
    rows = (scored.groupBy(F.round(F.col("raw") * bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"), F.avg("raw").alias("at"))
            .orderBy("bin").collect())
    blocks: list[list[float]] = []
    for row in rows:
        blocks.append([row["n"], float(row["ones"]), row["at"] * row["n"]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        return [0.0, 1.0], [0.5, 0.5]
    return [b[2] / b[0] for b in blocks], [b[1] / b[0] for b in blocks]


def calibrated(raw: Column, knots: tuple[list[float], list[float]]) -> Column:
    """The probability for a raw score, linear between knots and flat beyond them."""
    at, value = knots

    @F.arrow_udf("double")
    def probability(scores: pa.Array) -> pa.Array:
        return pa.array(np.interp(scores.to_numpy(zero_copy_only=False), at, value))

    return probability(raw)
