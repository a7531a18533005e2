"""Explicit schemas for every input table, and typed readers that never infer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.session import table_path

_L, _I, _D, _S, _B, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MUSIC = _schema(("mid", _L), ("name", _S), ("intro", _S), ("tag", _S), ("pic", _S))
RATINGS = _schema(("uid", _L), ("mid", _L), ("score", _D), ("ts", _TS))
RATING_LOG = _schema(("value", _S))
CONSUMER = _schema(
    ("id", _L), ("username", _S), ("sex", T.ByteType()), ("phone_num", _S), ("email", _S), ("birth", _TS),
    ("introduction", _S), ("location", _S), ("avator", _S), ("create_time", _TS), ("update_time", _TS),
)
SONG = _schema(
    ("id", _L), ("singer_id", _L), ("name", _S), ("introduction", _S), ("create_time", _TS), ("update_time", _TS),
    ("pic", _S), ("lyric", _S), ("url", _S),
)
SONG_LIST = _schema(("id", _L), ("title", _S), ("pic", _S), ("introduction", _S), ("style", _S))
LIST_SONG = _schema(("id", _L), ("song_id", _L), ("song_list_id", _L))
RANK_LIST = _schema(("id", _L), ("song_list_id", _L), ("consumer_id", _L), ("score", _L))
PIECES = _schema(
    ("piece_id", _L), ("path", _S), ("ticks_per_beat", _I),
    ("meters", T.ArrayType(_schema(("tick", _L), ("num", _I), ("den", _I)))),
    ("tempos", T.ArrayType(_schema(("tick", _L), ("bpm", _D)))),
)
NOTES = _schema(
    ("piece_id", _L), ("program", _I), ("is_drum", _B), ("start_tick", _L), ("end_tick", _L), ("pitch", _I),
    ("velocity", _I),
)
PIECE_LABELS = _schema(("subset", _S), ("file_id", _S), ("labels", T.ArrayType(_S)))
PREDICTIONS = _schema(
    ("row_no", _L), ("task", _S), ("fold", _I), ("id", _L), ("label", _S), ("y", _I), ("p", _D),
)
COLLECT = _schema(("id", _L), ("user_id", _L), ("type", T.ByteType()), ("song_id", _L), ("song_list_id", _L), ("create_time", _TS))
COMMENT = _schema(
    ("id", _L), ("user_id", _L), ("song_id", _L), ("song_list_id", _L), ("content", _S), ("create_time", _TS),
    ("type", T.ByteType()), ("up", _L),
)
LIKES = _schema(("id", _L), ("comment_id", _L), ("user_id", _L), ("create_time", _TS))
PHRASE_PAIRS = _schema(
    ("line_no", _L), ("task", _S), ("split", _S), ("cells", T.ArrayType(_L)),
    ("chords", T.ArrayType(_schema(("chord_id", _L), ("classes", T.ArrayType(_I))))), ("label", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "music": MUSIC,
    "ratings": RATINGS,
    "rating_log": RATING_LOG,
    "consumer": CONSUMER,
    "song": SONG,
    "song_list": SONG_LIST,
    "list_song": LIST_SONG,
    "rank_list": RANK_LIST,
    "pieces": PIECES,
    "notes": NOTES,
    "piece_labels": PIECE_LABELS,
    "predictions": PREDICTIONS,
    "collect": COLLECT,
    "comment": COMMENT,
    "likes": LIKES,
    "phrase_pairs": PHRASE_PAIRS,
}


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Typed full scan of table ``name`` under ``base_dir`` with its declared schema.

    Column pruning and filters applied later reach the Parquet scan, so a job that needs two
    columns reads two columns.
    """
    reader = spark.read.schema(SCHEMAS[name]).options(**(options or {}))
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name))
    return reader.format(fmt).load(table_path(base_dir, name).rsplit(".", 1)[0])


def read_format(spark: SparkSession, name: str, fmt: str, options: dict | None = None, path: str | None = None) -> DataFrame:
    """Typed scan of any source Spark can load (JSON, JDBC, ORC …) bound to the table's schema."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "jdbc":
        reader = reader.schema(SCHEMAS[name])
    df = reader.load(path) if path else reader.load()
    return df.to(SCHEMAS[name])
