"""Near-duplicate texts: an LSH forest proposes pairs, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.components import connected_components
from cadenza.llm.keys import row_key
from cadenza.llm.staging import staged

VALUES = 64  # min-hashes in a signature, two bytes each
BLOCK = 1 << 18  # shingles in a block of a crowd, about; a task holds two blocks
BITS = 1 << 26  # size of the filter that keeps other texts out of a shuffle, 8 MB in every process
_DRAW = np.random.default_rng(11)
_FACTORS = _DRAW.integers(1, 1 << 63, (VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _DRAW.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; A to Z are lower-cased and ASCII
    white space divides words. Fewer words count as one run; no words give none."""
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs += (hashes[i:i + len(runs)] ^ (hashes[i:i + len(runs)] >> np.uint64(29))) * _STEPS[i % 64]
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """``VALUES`` min-hashes of a set, cut to 16 bits."""
    least = np.full(VALUES, ~np.uint64(0))
    for at in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[at:at + 4096] * _FACTORS).min(axis=1), out=least)
    return ((least >> np.uint64(16)) & np.uint64(0xFFFF)).astype(">u2")


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf(T.StructType().add("size", "long").add("key", "binary").add("signature", "binary"))
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py(), width) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() for s in sets], pa.binary())], ["size", "key", "signature"])

    return docs.select("id", sketch("text").alias("sketch")).select("id", "sketch.*")


def _orders(n: int) -> list[np.ndarray]:
    """The order of the signature's values in each of ``n`` trees."""
    return [np.random.default_rng(i).permutation(VALUES) for i in range(n)]


def _candidates(sets: DataFrame, orders: int, reach: int, least: float) -> DataFrame:
    """``(a, b, alike)``: pairs of rows of different components with at least ``least`` of their signature
    in common, found among the ``reach`` rows that precede each row in every sorted order. One byte of
    each min-hash is enough here.

    In a sorted order the rows nearest to a row are those with the longest common prefix. Where more
    than ``reach`` others share a prefix that allows a link, ``_crowds`` has the rest.
    """
    shuffled = _orders(orders)

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, VALUES).astype(np.uint8)
            for i, order in enumerate(shuffled):
                data = np.ascontiguousarray(rows[:, order]).tobytes()
                keys = [data[k:k + VALUES] for k in range(0, len(data), VALUES)]
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(keys), pa.int32()), pa.array(keys, pa.binary()), batch.column(0), batch.column(2)],
                                                 ["tree", "prefix", "id", "component"])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, keys, ids, groups = np.zeros(0, np.int32), np.zeros((0, VALUES), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = 0
        for batch in batches:
            old = len(ids)
            trees = np.concatenate([trees, batch.column(0).to_numpy()])
            keys = np.concatenate([keys, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, VALUES)])
            ids = np.concatenate([ids, batch.column(2).to_numpy()])
            groups = np.concatenate([groups, batch.column(3).to_numpy()])
            for step in range(1, reach + 1):
                later = np.arange(max(old, step), len(ids))
                later = later[(trees[later] == trees[later - step]) & (groups[later] != groups[later - step])]
                alike = (keys[later] == keys[later - step]).mean(axis=1)
                good = alike >= least
                a, b = ids[later[good]], ids[later[good] - step]
                yield _rows(np.minimum(a, b), np.maximum(a, b), alike[good])
            if first < reach:
                yield _border(trees[old:], keys[old:], ids[old:], groups[old:], slice(0, reach - first))
                first += len(ids) - old
            trees, keys, ids, groups = trees[-reach:], keys[-reach:], ids[-reach:], groups[-reach:]
        yield _border(trees, keys, ids, groups, slice(None))

    # Neighbours may lie in different partitions: each also reports its first and last rows, and one
    # more pass over those, a fixed number for each partition, pairs them across the borders.
    found = staged(sets.select("id", "signature", "component").mapInArrow(ordered, "tree int, prefix binary, id long, component long")
                   .repartitionByRange("tree", "prefix", "id").sortWithinPartitions("tree", "prefix", "id")
                   .mapInArrow(paired, _PAIRS), "forest-pairs")
    borders = (found.where("b is null").select("tree", "prefix", F.col("a").alias("id"), "component").coalesce(1)
               .sortWithinPartitions("tree", "prefix", "id").mapInArrow(paired, _PAIRS))
    return found.unionByName(borders).where("b is not null and a != b").groupBy("a", "b").agg(F.max("alike").alias("alike"))


_PAIRS = "a long, b long, alike double, tree int, prefix binary, component long"


def _rows(a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> pa.RecordBatch:
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(alike), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64())],
        ["a", "b", "alike", "tree", "prefix", "component"])


def _border(trees: np.ndarray, keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, part: slice) -> pa.RecordBatch:
    n = len(ids[part])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[part]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.array(trees[part]),
         pa.array([k.tobytes() for k in keys[part]], pa.binary()), pa.array(groups[part])], ["a", "b", "alike", "tree", "prefix", "component"])


def _named(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in the distinct ``ids``.

    A bitmap of hashed ids goes to every task and leaves out nearly all other rows where they are read, so
    that only texts of interest are moved by the join. One in ``BITS`` / ids of the others slips through it.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITS)) + 1
    filled = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = texts.join(F.broadcast(filled), F.bitmap_bucket_number(place) == F.col("bucket")).where(F.getbit(byte, (at % 8).cast("int")) == 1)
    # Spark would move a semi join ahead of the filter.
    return likely.select(*texts.columns).join(ids, "id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")).join(pairs, "a")
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")).join(pairs.select("b").distinct(), "b", "left_semi")
    both = left.join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", (100 * shared >= percent * (F.size("x") + F.size("y") - shared)).alias("linked"))


def _crowds(sets: DataFrame, labels: DataFrame, orders: int, reach: int, share: float) -> DataFrame:
    """``(tree, prefix, one, two, mine, id, component)``: units of work that compare all rows which share a
    prefix with more than ``reach`` others and are not all connected yet.

    The prefix is as long as it can be while a pair just alike enough misses it in every tree less than
    once in 10,000 times. A crowd is cut into blocks of about ``BLOCK`` shingles, and each pair of
    blocks is a unit. Members of its largest component meet only the other rows.
    """
    depth = max((d for d in range(1, VALUES) if (1 - share ** d) ** orders < 1e-4), default=1)
    prefixes = F.array(*[
        F.struct(F.lit(i).alias("tree"), F.concat(*[F.substring("signature", 2 * int(at) + 1, 2) for at in order[:depth]]).alias("prefix"))
        for i, order in enumerate(_orders(orders))])
    filed = staged(sets.join(labels, F.col("id") == F.col("node")).select("id", "size", "component", F.explode(prefixes).alias("at"))
                   .select("id", "size", "component", "at.*"), "filed-sets")
    crowds = (filed.groupBy("tree", "prefix", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
              .groupBy("tree", "prefix").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "component", "size")).alias("home"))
              .where((F.col("n") > reach + 1) & (F.col("n") > F.col("home.n")))
              .select("tree", "prefix", F.col("home.component").alias("home"), F.ceil(F.col("home.size") / BLOCK).alias("inner"),
                      F.ceil((F.col("size") - F.col("home.size")) / BLOCK).alias("outer")))
    at_home = F.col("component") == F.col("home")
    mine = F.when(at_home, F.col("outer") + F.pmod(F.xxhash64("id"), "inner")).otherwise(F.pmod(F.xxhash64("id"), "outer"))
    last = F.when(at_home, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (filed.join(crowds, ["tree", "prefix"]).withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("tree", "prefix", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "mine", "id", "component"))


def _linked(rows: pa.Table, percent: int) -> pa.Table:
    """``(a, b)``: links that join the components of one unit, from the exact overlap of all its pairs."""
    column = rows["shingles"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
    components, mine = rows["component"].to_numpy(), rows["mine"].to_numpy()
    roots, marks, found = components.copy(), np.zeros(len(values), np.int32), []
    one, two = rows["one"][0].as_py(), rows["two"][0].as_py()
    for i in np.flatnonzero(mine == one):
        own = codes[starts[i]:starts[i] + sizes[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes], starts)
        marks[own] = 0
        near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (roots != roots[i]) & (mine == two)
        for j in np.flatnonzero(near):
            if roots[j] != roots[i]:
                found.append((components[i], components[j]))
                roots[roots == roots[j]] = roots[i]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                orders: int = 10, reach: int = 16) -> DataFrame:
    """``(id, size, component)`` for every row of ``docs``: the number of distinct shingles of ``width``
    words and the smallest id reachable over links.

    Two texts are linked when they share at least ``percent`` of the union of their shingles.
    Texts with equal sets count once. Of the others, a forest of ``orders`` sorted signatures
    proposes pairs: first each row's nearest neighbours, then up to ``reach`` of them, but only rows
    that are not connected by then. Round by round the likeliest pairs of each group found so far are
    checked on full sets, until every proposed pair is checked or already connected; a large group of
    near copies thus costs a few checks for each member and not one for each pair. Where more than ``reach``
    others are alike enough to link with a text and not all are connected by then, all are compared.

    Texts without words link with nothing, and their component is their own id. Rows with a null id
    get the component of their text. Repeated rows share a component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = staged(_sketches(texts, width), "sketches")
    sets = staged(sketches.where("size > 0 and id is not null").groupBy("key", "signature")
                  .agg(F.min("id").alias("id"), F.max("size").alias("size")), "distinct-sets")
    share = percent / 100
    least = share - 4.5 * (share * (1 - share) / VALUES) ** 0.5

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def hashed(rows: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), width).view(np.int64) for t in rows], pa.list_(pa.int64()))

    def full_sets(ids: DataFrame) -> DataFrame:
        found = _named(texts, staged(ids.distinct(), "wanted-ids")).dropDuplicates(["id"])
        return staged(found.select("id", hashed("text").alias("shingles")), "full-sets")

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        """``labels`` after joining the components that ``links`` connects."""
        merged = connected_components(links).toDF("component", "root")
        return staged(labels.join(merged, "component", "left").select("node", F.coalesce("root", "component").alias("component")), "groups")

    def settled(labels: DataFrame, open_pairs: DataFrame) -> DataFrame:
        """``labels`` once every one of ``open_pairs`` is checked or connected."""
        full = full_sets(open_pairs.select(F.explode(F.array("a", "b")).alias("id")))
        turn = 0
        while not open_pairs.isEmpty():
            grouped = (open_pairs.join(labels.toDF("a", "ca"), "a").join(labels.toDF("b", "cb"), "b").where("ca != cb"))
            grouped = staged(grouped, "open-pairs")
            picked = grouped.select("a", "b")
            if turn < 4:
                ends = grouped.select(F.explode(F.array("ca", "cb")).alias("group"), F.struct("alike", "a", "b").alias("pair"))
                picked = ends.groupBy("group").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()
            # Written first: its size is then known, and a small round moves only the sets it needs.
            checked = staged(_confirmed(staged(picked, "picked-pairs"), full, percent), "checked-pairs")
            links = (checked.where("linked").join(labels.toDF("a", "ca"), "a").join(labels.toDF("b", "cb"), "b")
                     .select(F.col("ca").alias("a"), F.col("cb").alias("b")))
            labels = joined(labels, links)
            open_pairs = staged(grouped.select("a", "b", "alike").join(checked.select("a", "b"), ["a", "b"], "left_anti"), "open-pairs")
            turn += 1
        return labels

    labels = sets.select(F.col("id").alias("node"), F.col("id").alias("component"))
    for near in (1, reach):
        placed = sets.join(labels, F.col("id") == F.col("node"))
        labels = settled(labels, staged(_candidates(placed, orders, near, least), "candidates"))
    crowds = staged(_crowds(sets, labels, orders, reach, share), "crowds")
    if not crowds.isEmpty():
        units = crowds.join(full_sets(crowds.select("id")), "id").groupBy("tree", "prefix", "one", "two")
        labels = joined(labels, units.applyInArrow(lambda rows: _linked(rows, percent), "a long, b long"))
    groups = sets.join(labels, F.col("id") == F.col("node")).select("key", "component")
    return sketches.join(groups, "key", "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the row of the smallest id of each component, all columns unchanged.

    A row with a null id is compared like any other and stays if no row with an id is a copy of it.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    stay = near_copies(keyed, "key", "text", **options).where("id = component").select(F.col("id").alias("key")).distinct()
    return keyed.select("row", "key").join(stay, "key", "left_semi").select("row.*")
