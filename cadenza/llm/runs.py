"""Periodic runs: stretches of words that repeat with a short period, found in one pass over each text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The shortest run, in words, and how often its period must fit into it.
SHORTEST, REPEATS = 24, 3

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = StructType([StructField("runs", ArrayType(_RUN)), StructField("kept", StringType())])


def _earlier(windows: np.ndarray) -> np.ndarray:
    """For each window, how far back the same one last began; 0 where it is new."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    back = np.zeros(len(windows), np.int64)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    return back


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period.

    A run has at least 24 words and three periods, and no neighbouring word continues it. The pass keeps
    a match length for each active lag: each word's earlier occurrence adds one to that of its distance,
    and a lag whose matches end is a run if they were enough. Plain occurrences would activate a lag for
    every pair of equal words. A run of period ``q`` matches ``2 * q`` words in a row, 16 at least, so only
    earlier places count where the next 16, 32, 64 … words (the first such width from ``q`` on) also
    recur. Within a run the nearest such place is exactly one period back, hence at most one lag for
    each width is active at a word.
    """
    if len(words) < SHORTEST:
        return []
    codes: dict[str, int] = {}
    windows = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    width, runs = 1, []
    while len(windows) > width:
        # Two neighbouring windows make one of twice the width; equal ones get equal numbers.
        _, windows = np.unique(windows[:-width] * len(words) + windows[width:], return_inverse=True)
        width *= 2
        if width < 16:
            continue
        back = _earlier(windows)
        if not back.any():
            break
        active: dict[int, tuple[int, int]] = {}
        near = np.flatnonzero((back > (width // 2 if width > 16 else 0)) & (back <= width))
        for word, lag in zip(near.tolist(), back[near].tolist()):
            since, last = active.get(lag, (word, word - 1))
            if last != word - 1:
                runs.append((since - lag, last - since + width + lag, lag))
                since = word
            active[lag] = (since, word)
        runs += [(since - lag, last - since + width + lag, lag) for lag, (since, last) in active.items()]
    return sorted(r for r in runs if r[1] >= max(SHORTEST, REPEATS * r[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` less those that any run contains after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(dropped).tolist()) if not inside]


@F.arrow_udf(_FOUND)
def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("runs", pa.list_(run)), ("kept", pa.string())])
    for texts in batches:
        found = []
        for text in texts:
            words = _WORD.findall(text.as_py())
            runs = find_runs(words)
            found.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                          "kept": " ".join(without_repeats(words, runs) if runs else words)})
        yield pa.array(found, kind)


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each text, and ``kept``, its words without the repeats.

    Words are separated by ASCII white space and numbered from 0. A null or empty text has no runs and
    an empty ``kept``. Every row, repeated or not, keeps its columns, but ones already called ``runs``
    or ``kept`` are replaced.
    """
    found = _runs(F.coalesce(F.col(text_col), F.lit("")))
    other = [c for c in docs.columns if c.lower() not in ("runs", "kept")]
    return docs.select(*[F.col(f"`{c}`") for c in other], found.alias("runs")).select(
        *[F.col(f"`{c}`") for c in other], "runs.runs", "runs.kept")
