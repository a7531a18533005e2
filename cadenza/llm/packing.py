"""Packing of tokenised documents into sequences of bounded length, by matching large items first."""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.staging import staged

#: Contractions, words, numbers, symbols and white space, each with at most one leading space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Beyond this much white space in a row, the fast encoder's split runs out of stack.
_LONG_GAP = re.compile(r"\s{5000}")

PIECES = "piece int, start long, length long, ids binary"


@cache
def _encoders(name: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """A fast encoder and one for any text, both with the vocabulary ``name``."""
    with open(SparkFiles.get(f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = Tokenizer.from_file(SparkFiles.get(f"{name}.json"))
    plain.encode_special_tokens = True
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), plain


def _ids(name: str, text: str) -> list[int]:
    fast, plain = _encoders(name)
    return plain.encode(text, add_special_tokens=False).ids if _LONG_GAP.search(text) else fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document as token ids and an end id, cut only where it is longer than ``capacity``.

    ``vocabulary`` is the path of a tokenizer file without its ending; ``.json`` and ``.tiktoken`` hold
    the same tokens. All pieces of a long document but the first have ``capacity`` ids. Columns: the id,
    ``piece`` from 0, ``start`` (ids before it), ``length``, and ``ids`` as little-endian 32-bit numbers.
    A null or empty text is one piece with the end id alone; repeated rows each have their pieces.
    """
    spark = docs.sparkSession
    for ending in (".json", ".tiktoken"):
        spark.sparkContext.addFile(vocabulary + ending)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, found = [], []
                for row, text in enumerate(part.column(1)):
                    ids = np.array([*_ids(name, text.as_py() or ""), end], dtype="<u4")
                    cuts = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, stop in enumerate(cuts):
                        start = stop - capacity if piece else 0
                        owner.append(row)
                        found.append((piece, start, stop - start, ids[start:stop].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int32())),
                     *(pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.binary())))],
                    names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the items of each length go, as ``(length, first, number, each, sequence, offset)``.

    Items ``first`` to ``first + number`` of a length fill sequences from ``sequence`` on, ``each`` in
    every one, from ``offset`` on. Items above a third of ``capacity`` go first: at most two fit into a
    sequence, so the largest left takes the largest partner that fits. All smaller ones, longest first,
    go where the least room is left. Items of one length are handled together, so the plan's size
    depends on ``capacity`` and not on the number of items.
    """
    left, taken, plan = dict(counts), dict.fromkeys(counts, 0), []
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}
    used = 0

    def place(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        plan.append((length, taken[length], sequences * each, each, sequence, offset))
        taken[length] += sequences * each
        left[length] -= sequences * each

    def leave(gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in open_:
                insort(gaps, gap)
            open_.setdefault(gap, []).append((sequence, sequences))

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large[:bisect_left(large, capacity - length + 1)]) if left[p] > (p == length)), None)
            if partner is None:
                sequences, room = left[length], capacity - length
                place(length, used, sequences, 1, 0)
            elif partner == length:
                sequences, room = left[length] // 2, capacity - 2 * length
                place(length, used, sequences, 2, 0)
            else:
                sequences, room = min(left[length], left[partner]), capacity - length - partner
                place(length, used, sequences, 1, 0)
                place(partner, used, sequences, 1, length)
            leave(room, used, sequences)
            used += sequences

    for length in sorted(set(counts) - set(large), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, free = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                gap, sequence, free = capacity, used, -(-left[length] // (capacity // length))
                used += free
            each = min(gap // length, left[length])
            sequences = min(free, left[length] // each)
            place(length, sequence, sequences, each, capacity - gap)
            leave(gap - each * length, sequence, sequences)
            leave(gap, sequence + sequences, free - sequences)
    return plan


def packed(items: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: their places in sequences of up to ``capacity``.

    The plan is made from the number of items of each length, at most ``capacity`` counts. Tasks then
    number the items of each length: within their part of the table first, so that one very common
    length is spread over all of them. Items with a null length, or one outside 1 to ``capacity``, have
    no place: both columns are null. Columns already called so are replaced. Repeated rows are packed
    one by one.
    """
    fits = F.col("length").between(1, capacity)
    rows = staged(items.select(F.struct("*").alias("item"), F.col(length_col).cast("int").alias("length"),
                               F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "packing")
    counts = rows.where(fits).groupBy("length", "part").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = counts.select("length", "part", before.alias("earlier"))
    total = {r.length: r.total for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = items.sparkSession.createDataFrame(
        plan_sequences(total, capacity), "length int, first long, number long, each long, sequence long, start long")

    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    numbered = rows.where(fits).withColumn("nth", within - 1).join(earlier, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("earlier"))
    place = F.col("nth") - F.col("first")
    placed = numbered.join(F.broadcast(plan), "length").where((place >= 0) & (place < F.col("number"))).select(
        "item", (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("start") + place % F.col("each") * F.col("length")).alias("offset"))
    unplaced = rows.where(~F.coalesce(fits, F.lit(False))).select("item", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    kept = [F.col("item").getField(c).alias(c) for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.unionByName(unplaced).select(*kept, "sequence_id", "offset")
