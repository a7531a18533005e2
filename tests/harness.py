"""Comparison helpers: run SQL statements of the expected results in DuckDB over the Parquet tables and compare rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "music", "ratings", "rating_log", "consumer", "song", "song_list", "list_song", "rank_list",
    "pieces", "notes", "piece_labels", "predictions", "collect", "comment", "likes", "phrase_pairs",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is not None and v.utcoffset().total_seconds() == 0 else v
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(base_dir: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(base_dir).execute(sql).fetchall()), key=repr)


def assert_same(df, base_dir: str, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(base_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
