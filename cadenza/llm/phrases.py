"""Word phrases that occur together more often than their parts suggest, from weighted automata of n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

LONGEST = 4
#: Bytes of text whose n-grams are counted together before they leave a task.
SHARD = 6 << 20

_GAP, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _GAP
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

PATHS = "lang string, phrase string, count long"
#: Rows that a task hands over at once.
BATCH = 20_000
#: Sorted phrases are stored by what each adds to the one before it.
FRONT_CODED = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts``: the distinct ones in byte order, and for each occurrence its number among
    them, its text, and whether the next word follows in the same piece of that text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = inside[starts]
    begin = np.flatnonzero(first).astype(np.int32)
    ends = np.append(np.cumsum(inside, dtype=np.int32)[begin] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    text = np.searchsorted(offsets, begin, side="right").astype(np.int32) - 1
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), begin)
    follows = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)[:len(begin)]
    return words.dictionary.take(pa.array(order)), place[words.indices.to_numpy()], text, follows


def _shard_paths(langs: pa.StringArray, texts: pa.StringArray) -> pa.RecordBatch:
    """The sorted n-grams that start at each word, up to ``LONGEST`` words within a piece, with their counts."""
    distinct, words, text, follows = _words(texts)
    lang, size = langs.dictionary_encode(), len(distinct) + 1
    # Words count from 1 here; 0 stands for no word where the piece has ended.
    table = np.zeros((LONGEST, len(words)), np.int32)
    table[0], whole = words + 1, follows
    for ahead in range(1, min(LONGEST, len(words))):
        table[ahead, :-ahead] = np.where(whole[:len(words) - ahead], table[0, ahead:], 0)
        whole = whole[:-1] & follows[ahead:]
    head = (lang.indices.to_numpy()[text].astype(np.int64) * size + table[0]) * size + table[1]
    tail = table[2].astype(np.int64) * size + table[3]
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    new = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))[:len(order)])
    counts, rows = np.diff(np.append(new, len(order))), order[new]
    # Each word carries a space, so that all n-grams with one beginning stay neighbours in any order of bytes.
    terms = pa.concat_arrays([pa.array([""]), pc.binary_join_element_wise(distinct, "", " ")])
    phrase = pc.binary_join_element_wise(*(terms.take(pa.array(column[rows])) for column in table), "")
    return pa.RecordBatch.from_arrays([langs.take(pa.array(text[rows])), phrase, pa.array(counts, pa.int64())], names=["lang", "phrase", "count"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + SHARD, side="right")))
            part = batch.slice(at, stop - at)
            paths = _shard_paths(part.column(0), part.column(1))
            yield from (paths.slice(i, BATCH) for i in range(0, paths.num_rows, BATCH))
            at = stop


def _union(least: int):
    """Sum sorted paths into the states that they pass: one for each beginning of a phrase.

    A batch holds a range of the sorted paths. A state inside the range is complete, so one below
    ``least`` is left out. States on the first and the last path may go on in the next range.
    """
    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distinct, words, path, _ = _words(batch.column(1))
            table = np.zeros((batch.num_rows, LONGEST), np.int64)
            since = np.searchsorted(path, np.arange(batch.num_rows))
            table[path, np.arange(len(words)) - since[path]] = words + 1
            lang = batch.column(0).dictionary_encode().indices.to_numpy()
            changed = np.append(True, lang[1:] != lang[:-1])
            count, terms = batch.column(2).to_numpy(), pa.concat_arrays([pa.array([""]), distinct])
            for depth in range(LONGEST + 1):
                if depth:
                    changed[1:] |= table[1:, depth - 1] != table[:-1, depth - 1]
                start = np.flatnonzero(changed)
                total = np.add.reduceat(count, start)
                keep = total >= least
                keep[[0, -1]] = True
                if depth:
                    keep &= table[start, depth - 1] > 0
                start = start[keep]
                parts = [terms.take(pa.array(table[start, d])) for d in range(depth)]
                phrase = pc.binary_join_element_wise(*parts, " ") if depth else pa.array([""] * len(start), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(start)), phrase, pa.array(total[keep])], names=["lang", "phrase", "count"])

    return union


def phrase_counts(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, count)`` of all phrases of one to four words that occur ``least`` times in a language.

    Every task builds weighted automata of its texts: sorted n-grams with their counts. Their union is
    taken over ranges of the sorted paths, so that a common word's phrases spread over many tasks. The
    row with an empty phrase counts all words of the language, however few.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = staged(texts.mapInArrow(_shards, PATHS), "phrase-shards", **FRONT_CODED)
    ranges = shards.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    states = ranges.mapInArrow(_union(least), PATHS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return states.where((F.col("count") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how often they occur for their parts.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases don't cross a cut. Cutting
    a phrase that occurs ``a`` times into parts with ``l`` and ``r`` occurrences scores
    ``2000000 * a / (l + r)``, rounded down; its lowest score counts. A phrase is left out where a longer
    one around it occurs at least 80 % as often. ``n`` counts all words of the language. A null language
    is ``und``; null and empty texts have no words; repeated rows count again.
    """
    counts = staged(phrase_counts(docs, least, text_col, lang_col), "phrase-counts")
    words = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"))

    # The automaton composed with itself: a phrase's parts are looked up as phrases of their own.
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    # Decimals, since the product may exceed 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
        s -> array_join(slice(split(phrase, ' '), s, m), ' '))))""")
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
