"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

#: Links that one task joins at once, in place of further rounds over a few rows.
FEW = 1000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(old, new)``: each node with the smallest one reachable over the links of all batches."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(n) for n in parent], pa.int64())], ["old", "new"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node id reachable.

    Each round maps a node to its neighbour of lowest hashed rank, renames both ends of every link
    and drops links that became loops, so that long chains and large stars both shrink
    geometrically; one task finishes the last ``FEW`` links. A hub is pre-aggregated before the shuffle, and the joins have one unique side,
    which lets adaptive execution split the other. Self-links give a node its own component; rows
    with a null end are ignored.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if links.count() <= FEW:
        return staged(links.coalesce(1).mapInArrow(_joined, "old long, new long").toDF("node", "component"), "labels")
    labels = staged(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("root", F.col("node")), "labels")
    links = links.where("a != b")
    while count := links.count():
        if count <= FEW:
            last = links.coalesce(1).mapInArrow(_joined, "old long, new long")
            labels = labels.join(last, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
            break
        ends = links.select("a", "b").union(links.select("b", "a"))
        best = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b"))).alias("best"))
        target = staged(best.select(
            F.col("a").alias("old"),
            F.when(F.col("best.rank") < F.xxhash64("a"), F.col("best.b")).otherwise(F.col("a")).alias("new")), "targets")
        labels = staged(labels.join(target, F.col("root") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "root").alias("root")), "labels")
        moved = (links.join(target.toDF("a", "na"), "a").join(target.toDF("b", "nb"), "b")
                 .where("na != nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")))
        links = staged(moved.distinct(), "links")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
