"""Rating stream: site log lines → rating payloads → typed ratings → per-user state → served lists.

The log is read with Structured Streaming. What is known of a song or user is bounded and kept in a
table in buckets: one counter, one latest event, or the ``RECENT_K`` newest ratings. Every micro-batch
merges its rows into the buckets they fall in. Results depend only on the set of lines seen, never on how
they were cut into micro-batches or on their arrival order, so late lines need no watermark. Each change
is committed under its batch id, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import EPOCH_RANGE
from cadenza.operators.similarity import SIM_DIGITS, nearest_unseen
from cadenza.sources import buckets
from cadenza.sources.publish import is_file
from cadenza.sources.tables import RATING_LOG

# Marker that starts a rating payload in a log line.
RATING_MARKER = "MUSIC_RATING_PREFIX:"
# Ratings of a user kept as recent history.
RECENT_K = 20
# Neighbours of the rated song considered as candidates.
CANDIDATES = 20
# Scores above this count as liked.
LIKE_ABOVE = 3.0

_INT = r"^[+-]?\d+$"
_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_EDGE_SPACE = r"^\s+|\s+$"

RATING_SCHEMA = "uid long, mid long, score double, ts timestamp"
RECENT_SCHEMA = "uid long, rank int, mid long, score double, ts timestamp"
LIST_SCHEMA = "uid long, rank int, mid long, score double"
SEEN_SCHEMA = "uid long, mid long"


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of a log table: a folder of Parquet files, or one file."""
    reader = spark.readStream.schema(RATING_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not any(sign in path for sign in "*?[{") and is_file(spark, path):
        # A single file is given as a one-file glob so the source lists it like a folder.
        folder, _, name = path.rpartition("/")
        reader = reader.option("basePath", folder)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    return reader.parquet(path)


def read_stream(spark: SparkSession, fmt: str, options: dict | None = None, path: str | None = None,
                schema=RATING_LOG) -> DataFrame:
    """Subscribe to a stream of text lines as ``value``: files, a socket-less test source, or a
    broker topic (``fmt='kafka'`` with ``subscribe`` and servers in ``options``)."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        df = reader.load()
        return df.select(F.col("value").cast("string").alias("value"),
                         fill_record_time(F.col("timestamp").cast("long") * 1000).alias("record_time"))
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        reader = reader.schema(schema) if fmt != "text" else reader
    return reader.load(path) if path else reader.load()


def fill_record_time(millis: Column) -> Column:
    """A record's time from epoch milliseconds, or the current time when it is negative."""
    return F.when(millis < 0, F.current_timestamp()).otherwise(F.timestamp_millis(millis))


def extract_payloads(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Lines holding the marker → ``payload``: text after the first marker, before any second, trimmed."""
    after = F.split_part(F.col("value"), F.lit(marker), F.lit(2))
    return lines.filter(F.col("value").contains(marker)).select(
        "value", F.regexp_replace(after, _EDGE_SPACE, "").alias("payload"))


def _field(parts: Column, i: int) -> Column:
    return F.regexp_replace(F.get(parts, i), _EDGE_SPACE, "")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Split ``uid|mid|score|epoch_seconds`` and flag validity; adds typed columns and ``valid``."""
    parts = F.split(F.col("payload"), r"\|", -1)
    uid, mid, score, ts = (_field(parts, i) for i in range(4))
    valid = ((F.size(parts) == 4) & uid.rlike(_INT) & mid.rlike(_INT) & score.rlike(_NUM) & ts.rlike(_INT)
             & uid.try_cast("long").isNotNull() & mid.try_cast("long").isNotNull()
             & F.coalesce(ts.try_cast("long").between(*EPOCH_RANGE), F.lit(False)))
    return payloads.select(
        "*",
        F.when(valid, uid.try_cast("long")).alias("uid"),
        F.when(valid, mid.try_cast("long")).alias("mid"),
        F.when(valid, score.try_cast("double")).alias("score"),
        F.when(valid, F.timestamp_seconds(ts.try_cast("long"))).alias("ts"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ratings, rejects)`` from log lines; rejects keep the raw line and the payload."""
    parsed = parse_payloads(extract_payloads(lines))
    ratings = parsed.filter("valid").select("uid", "mid", "score", "ts")
    rejects = parsed.filter(~F.col("valid")).select(F.col("value").alias("line"), "payload")
    return ratings, rejects


def rating_log_lines(ratings: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Replay stored ratings as log payload lines; whole scores are written without a fraction."""
    score = F.when(F.col("score") == F.floor("score"), F.col("score").cast("long").cast("string")).otherwise(
        F.col("score").cast("string"))
    return ratings.filter(F.col("ts").isNotNull()).select(F.concat(
        F.lit(marker), F.concat_ws("|", F.col("uid").cast("string"), F.col("mid").cast("string"), score,
                                   F.unix_seconds("ts").cast("string"))).alias("value"))


def _order_key() -> list[Column]:
    return [F.desc("ts"), F.desc("mid"), F.desc("score")]


def recent_ratings(ratings: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Batch form: each user's ``k`` newest distinct ratings, rank 1 = newest."""
    distinct = ratings.select("uid", "mid", "score", "ts").distinct()
    w = Window.partitionBy("uid").orderBy(*_order_key())
    return distinct.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "uid", "rank", "mid", "score", "ts")


def latest_events(ratings: DataFrame) -> DataFrame:
    """Each user's newest rating: greatest ``ts``, then ``mid``, then ``score``.

    A plain aggregate of ``max(struct)``, so as a stream its state is one row per user.
    """
    best = ratings.groupBy("uid").agg(F.max(F.struct("ts", "mid", "score")).alias("e"))
    return best.select("uid", "e.mid", "e.score", "e.ts")


def upsert_snapshot(batch: DataFrame, table_dir: str, key: list[str], batch_id: int) -> None:
    """Replace the rows of every key present in ``batch``, committed as ``batch_id``.

    Only the buckets of these keys are written. A key whose new list is empty arrives as one row with
    null values; it replaces the old rows and stays as that marker, which readers filter out.
    """
    buckets.upsert(batch, table_dir, key, batch_id)


def read_snapshot(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest state written by :func:`upsert_snapshot`, or an empty frame."""
    return buckets.read(spark, table_dir, schema)


def merge_recent(ratings: DataFrame, table_dir: str, batch_id: int, k: int = RECENT_K) -> DataFrame:
    """Merge new ratings into each user's ``k`` newest and return the lists of the users they touch.

    Each part of the batch is cut to ``k`` rows a user before rows move, so a user with any number of new
    ratings takes no more room than the others.
    """
    users = ratings.select("uid").distinct()
    old = buckets.read(ratings.sparkSession, table_dir, RECENT_SCHEMA, below=batch_id, like=users, bucket_by=["uid"])
    known = old.join(users, "uid", "left_semi").select("uid", "mid", "score", "ts")
    recent = recent_ratings(known.unionByName(ratings.select("uid", "mid", "score", "ts")), k)
    buckets.upsert(recent, table_dir, ["uid"], batch_id)
    return recent


def merge_seen(ratings: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Add the songs of new ratings to those each user has rated; all rated songs of the users touched."""
    users = ratings.select("uid").distinct()
    buckets.upsert(ratings.select("uid", "mid").distinct(), table_dir, ["uid", "mid"], batch_id, bucket_by=["uid"])
    seen = buckets.read(ratings.sparkSession, table_dir, SEEN_SCHEMA, below=batch_id + 1, like=users, bucket_by=["uid"])
    return seen.join(users, "uid", "left_semi")


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming write with ``availableNow`` and wait until all input is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_continuously(query_builder, checkpoint: str, every: str = "2 seconds"):
    """Start a streaming write that processes new input every ``every``; returns the running query."""
    return query_builder.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def forward_payloads(payloads: DataFrame, fmt: str = "parquet", options: dict | None = None):
    """A stream writer that forwards payloads to the rating feed.

    For a broker (``fmt='kafka'``) each record is keyed by its user id so a user's ratings stay in
    order within one topic partition; file sinks get the payload column. Exactly-once delivery
    comes from the checkpoint given when the writer is started.
    """
    if fmt == "kafka":
        key = F.split_part(F.col("payload"), F.lit("|"), F.lit(1))
        out = payloads.select(F.regexp_replace(key, _EDGE_SPACE, "").alias("key"), F.col("payload").alias("value"))
    else:
        out = payloads.select("payload")
    return out.writeStream.format(fmt).options(**(options or {}))


def candidates(events: DataFrame, neighbours: DataFrame, n: int = CANDIDATES) -> DataFrame:
    """The ``n`` nearest neighbours of each event's song: ``(uid, mid, ts, candidate, sim)``."""
    top = neighbours.filter(F.col("rank") <= n).select("mid", F.col("other_mid").alias("candidate"), "sim", "rank")
    return events.select("uid", "mid", "ts").join(top, "mid").select("uid", "mid", "ts", "candidate", "sim", "rank")


def rescore(cands: DataFrame, recent: DataFrame, members: DataFrame, similar: DataFrame,
            like_above: float = LIKE_ABOVE) -> DataFrame:
    """Score candidates against the user's recent ratings: ``(uid, candidate, score)``.

    Over the recent ratings of other songs that are similar to the candidate: ``avg(sim * score) +
    log10(max(hi, 1)) - log10(max(lo, 1))``, ``hi`` counting scores above ``like_above`` and ``lo`` the
    rest. Candidates with no such rating drop. Two songs are as similar as their signatures
    (:func:`cadenza.operators.similarity.signature_index`).
    """
    sig = members.select("mid", "sig")
    c = cands.select("uid", F.col("candidate").alias("mid")).distinct().join(sig, "mid").select("uid", F.col("mid").alias("candidate"), "sig")
    r = recent.select("uid", "mid", "score").join(sig, "mid").select(
        "uid", F.col("mid").alias("r_mid"), F.col("score").alias("r_score"), F.col("sig").alias("other_sig"))
    pairs = c.join(r, "uid").where(F.col("candidate") != F.col("r_mid")).join(similar.select("sig", "other_sig", F.col("sim").alias("s")), ["sig", "other_sig"])
    agg = pairs.groupBy("uid", "candidate").agg(
        F.avg(F.col("s") * F.col("r_score")).alias("base"),
        F.count_if(F.col("r_score") > like_above).alias("hi"),
        F.count_if(F.col("r_score") <= like_above).alias("lo"))
    score = F.col("base") + F.log10(F.greatest("hi", F.lit(1))) - F.log10(F.greatest("lo", F.lit(1)))
    return agg.select("uid", "candidate", F.round(score, SIM_DIGITS).alias("score"))


def served_lists(recent: DataFrame, members: DataFrame, similar: DataFrame, seen: DataFrame | None = None, n: int = CANDIDATES) -> DataFrame:
    """Each user's new list from their newest event: ``(uid, rank, mid, score)``.

    ``recent`` holds the users' newest ratings, rank 1 being the event. Its song's ``n`` nearest neighbours
    are the candidates; with ``seen``, the ``n`` nearest that the user hasn't rated. Users whose newest song
    has no neighbour, or whose candidates all drop, get one row with a null ``mid`` so the upsert still
    clears their old list.
    """
    trigger = recent.filter(F.col("rank") == 1).select("uid", "mid")
    cands = nearest_unseen(trigger, trigger if seen is None else seen, members, similar, n)
    scored = rescore(cands, recent, members, similar)
    w = Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("candidate"))
    ranked = scored.select("uid", F.row_number().over(w).cast("int").alias("rank"), F.col("candidate").alias("mid"), "score")
    return trigger.select("uid").join(ranked, "uid", "left")


def realtime_sink(index_dir: str, table_dir: str, unseen_only: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of ratings: rescore every touched user's list and upsert it by user.

    ``index_dir`` holds the tables ``members`` and ``similar``. Below ``table_dir`` lie ``recent`` and
    ``lists``, and with ``unseen_only`` also ``seen``, the songs that each user has rated. Version 0 of
    these tables is free for what is known before the stream starts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        members, similar = (spark.read.parquet(f"{index_dir}/{name}") for name in ("members", "similar"))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        recent = merge_recent(batch, f"{table_dir}/recent", batch_id + 1).persist(StorageLevel.MEMORY_AND_DISK)
        seen = merge_seen(batch, f"{table_dir}/seen", batch_id + 1) if unseen_only else None
        buckets.upsert(served_lists(recent, members, similar, seen), f"{table_dir}/lists", ["uid"], batch_id + 1)
        recent.unpersist()
        batch.unpersist()

    return write


def recent_sink(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of ratings that keeps each user's newest ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        merge_recent(batch, table_dir, batch_id)
        batch.unpersist()

    return write


def upsert_sink(table_dir: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that upserts the batch's rows by ``key``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(batch, table_dir, key, batch_id)

    return write
