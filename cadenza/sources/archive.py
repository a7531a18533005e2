"""Corpus ingest: MIDI members of archives (or loose files) decoded into piece and note tables.

Byte decoding is a third-party codec, so the caller supplies ``decoder(data: bytes) -> dict``
returning ``ticks_per_beat``, ``meters`` (list of (tick, num, den)), ``tempos`` (list of
(tick, bpm)) and ``notes`` (list of (program, is_drum, start_tick, end_tick, pitch, velocity)).
A file that fails to decode is reported with its error and never stops the run.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ordering import with_global_position
from cadenza.sources.tables import NOTES, PIECES

_MIDI = re.compile(r"\.midi?$", re.IGNORECASE)
_DECODED = (
    "path string, status string, error string, ticks_per_beat int, "
    "meters array<struct<tick:long,num:int,den:int>>, tempos array<struct<tick:long,bpm:double>>, "
    "notes array<struct<program:int,is_drum:boolean,start_tick:long,end_tick:long,pitch:int,velocity:int>>"
)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Expand zip archives into their MIDI members; other files pass as themselves."""
    for batch in batches:
        paths, blobs = [], []
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content)
            if zipfile.is_zipfile(io.BytesIO(data)):
                with zipfile.ZipFile(io.BytesIO(data)) as zf:
                    for name in zf.namelist():
                        if _MIDI.search(name):
                            paths.append(f"{path}!{name}")
                            blobs.append(zf.read(name))
            else:
                paths.append(path)
                blobs.append(data)
        yield pd.DataFrame({"path": paths, "content": blobs})


def _decode_with(decoder: Callable[[bytes], dict]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                if not _MIDI.search(path):
                    rows.append((path, "not_midi", None, None, [], [], []))
                    continue
                try:
                    out = decoder(bytes(content))
                    rows.append((path, "decoded", None, int(out["ticks_per_beat"]),
                                 [{"tick": int(t), "num": int(n), "den": int(d)} for t, n, d in out.get("meters", [])],
                                 [{"tick": int(t), "bpm": float(b)} for t, b in out.get("tempos", [])],
                                 [{"program": int(p), "is_drum": bool(dr), "start_tick": int(s), "end_tick": int(e),
                                   "pitch": int(pi), "velocity": int(v)} for p, dr, s, e, pi, v in out.get("notes", [])]))
                except Exception as exc:  # a broken file is reported, never fatal
                    rows.append((path, "unreadable", f"{type(exc).__name__}: {exc}", None, [], [], []))
            yield pd.DataFrame(rows, columns=["path", "status", "error", "ticks_per_beat", "meters", "tempos", "notes"])

    return decode


def ingest_corpus(spark: SparkSession, paths: str | list[str], decoder: Callable[[bytes], dict],
                  partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(pieces, notes, status)`` from archive files under ``paths``.

    Archives are spread over ``partitions`` tasks before members are expanded and decoded;
    piece ids number the member paths in order by a distributed rank.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    n = partitions or spark.sparkContext.defaultParallelism
    members = files.repartition(n).mapInPandas(_members, "path string, content binary")
    decoded = members.repartition(n).mapInPandas(_decode_with(decoder), _DECODED).persist()
    ids = with_global_position(decoded.select("path"), [F.asc("path")], "piece_id")
    decoded = decoded.join(ids, "path")
    pieces = decoded.select("piece_id", "path", "ticks_per_beat", "meters", "tempos").to(PIECES)
    notes = decoded.select("piece_id", F.inline("notes")).to(NOTES)
    status = decoded.select("piece_id", "path", "status", "error")
    return pieces, notes, status
