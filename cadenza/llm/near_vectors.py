"""Near-duplicate vectors: spherical-cap filters bring close vectors together, exact cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.components import connected_components
from cadenza.llm.staging import staged


class ProductCode:
    """Filter directions as a structured random code: a rotation splits a vector into ``parts`` blocks,
    and a direction takes one of ``words`` random unit vectors in each block."""

    def __init__(self, size: int, parts: int = 3, words: int = 32, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.size, self.parts, self.words = size, parts, words
        self.padded = -(-size // parts) * parts
        self.turn = np.linalg.qr(draw.normal(size=(self.padded, self.padded)))[0][:size]
        code = draw.normal(size=(parts, words, self.padded // parts))
        self.code = code / np.linalg.norm(code, axis=2, keepdims=True) / np.sqrt(parts)

    def caps(self, vectors: np.ndarray, slack: float) -> list[np.ndarray]:
        """For each unit vector, the directions whose inner product with it lies within ``slack`` of the
        highest, decoded block by block without visiting all directions. Inner products shrink with the
        root of the vectors' length, and ``slack``, given for 64 components, with them."""
        slack = slack / max(self.size / 64, 1) ** 0.5
        blocks = (vectors @ self.turn).reshape(len(vectors), self.parts, -1)
        scores = np.einsum("npd,pwd->npw", blocks, self.code)
        lost = scores.max(axis=2, keepdims=True) - scores
        found = []
        for row in lost:
            total, names = np.zeros(1), np.zeros(1, np.int64)
            for block in row:
                total = (total[:, None] + block).ravel()
                names = (names[:, None] * self.words + np.arange(self.words)).ravel()
                near = total <= slack
                total, names = total[near], names[near]
            found.append(np.sort(names))
        return found


def _units(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    # Scaled by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(rows: pa.Table, near: np.ndarray, code: ProductCode, slack: float) -> pa.RecordBatch:
    """``(id, links, root)`` from the pairs marked in ``near`` for which this unit's direction is the
    first they share. The root joins what is connected here."""
    cap = rows["cap"][0].as_py() & 0xFFFFFFFF
    some = np.flatnonzero(near.any(axis=1))
    rows, near = rows.take(pa.array(some)), near[np.ix_(some, some)]
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    earlier = [c[c < cap] for c in code.caps(_units(rows["vector"].combine_chunks()), slack)]
    names = np.unique(np.concatenate(earlier))
    member = np.zeros((len(some), len(names)), np.float32)
    for row, mine in enumerate(earlier):
        member[row, np.searchsorted(names, mine)] = 1
    near = near & (member @ member.T == 0)
    roots = np.arange(len(ids))
    while True:
        lower = np.minimum(roots, np.where(near, roots, len(ids)).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    counts = near @ copies
    used = counts > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(counts[used]), pa.array(ids[roots][used])], ["id", "links", "root"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 slack: float = 0.07, block: int = 1000) -> DataFrame:
    """``(id, links, component)`` for every row of ``vectors``: how many other rows have a cosine of at
    least ``least`` with it, in double precision, and the smallest id reachable over such links.

    Equal vectors are compared once and counted as often as they occur. Each vector goes to all filter
    directions within ``slack`` of its best one; vectors that share a direction are compared. A
    direction with more than ``block`` vectors is cut into blocks, and each pair of blocks is a unit
    of work of its own, so a crowded one spreads over many tasks. A pair counts at the first
    direction it shares only. Nothing but sums for each vector and unit leaves a task.

    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing, and
    vectors link only with others of their length. Such a row's component is its own id. Repeated
    rows link with each other like any equal vectors; rows with a null id are compared but not named.
    """
    plain = F.col(vector_col).cast("array<double>")
    rows = staged(vectors.select(F.col(id_col).alias("id"), plain.alias("vector")).withColumn(
        "vector", F.when(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                         & F.exists("vector", lambda x: x != 0), F.col("vector"))), "vectors")
    distinct = staged(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id is not null"), "distinct-vectors")
    codes = {r[0]: ProductCode(r[0]) for r in distinct.select(F.size("vector")).distinct().collect()}

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def caps(column: pa.Array) -> pa.Array:
        sizes = np.diff(column.offsets.to_numpy())
        found: list = [None] * len(column)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            # The length is part of a direction's name: only vectors of one length meet.
            for i, names in zip(at, codes[size].caps(_units(column.take(pa.array(at))), slack)):
                found[i] = names + (int(size) << 32)
        return pa.array(found, pa.list_(pa.int64()))

    spread = staged(distinct.select("id", F.explode(caps("vector")).alias("cap")), "filed-vectors")
    crowded = spread.groupBy("cap").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (spread.join(crowded.select("cap", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "cap")
             .withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cap", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "mine", "id")
             .join(distinct, "id"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def units(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Compare each run of rows between two starts."""
            mine, two = rows["mine"].to_numpy(), rows["two"].to_numpy() != rows["one"].to_numpy()
            sizes = rows["cap"].to_numpy() >> 32
            for start, stop in zip(starts, starts[1:]):
                if stop - start > 1:
                    part = rows.slice(start, stop - start)
                    vectors = _units(part["vector"].combine_chunks())
                    near = vectors @ vectors.T >= least
                    np.fill_diagonal(near, False)
                    if two[start]:
                        near &= mine[start:stop, None] != mine[start:stop]
                    if near.any():
                        yield _linked(part, near, codes[sizes[start]], slack)

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = np.column_stack([rows[c].to_numpy() for c in ("cap", "one", "two")])
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield from units(rows, starts)
            rest = rows.slice(starts[-1]).combine_chunks()
        if rest is not None:
            yield from units(rest, np.array([0, len(rest)]))

    found = staged(units.repartition("cap", "one", "two").sortWithinPartitions("cap", "one", "two")
                   .mapInArrow(compared, "id long, links long, root long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("others"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(known, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component"))
