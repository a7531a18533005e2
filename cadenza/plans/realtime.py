"""Real-time jobs over the site log: rating parsing, forwarding, per-user state and served lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import similarity as sim
from cadenza.plans.content import CONTENT_SIMILARITY_SQL, CONTENT_THRESHOLD
from cadenza.session import new_run_dir, table_path
from cadenza.sources import buckets
from cadenza.sources.publish import committed, publish
from cadenza.sources.tables import read_table
from cadenza.streaming import ratings as rs

_PAYLOADS = r"""
SELECT value, regexp_replace(split_part(value, 'MUSIC_RATING_PREFIX:', 2), '^\s+|\s+$', '', 'g') AS payload
FROM rating_log WHERE contains(value, 'MUSIC_RATING_PREFIX:')
"""

_FIELDS = ", ".join(f"regexp_replace(parts[{i + 1}], '^\\s+|\\s+$', '', 'g') AS f{i}" for i in range(4))

_VALID = rf"""
WITH p AS (SELECT *, string_split(payload, '|') AS parts FROM ({_PAYLOADS})),
f AS (SELECT *, {_FIELDS} FROM p)
SELECT CAST(f0 AS BIGINT) AS uid, CAST(f1 AS BIGINT) AS mid, CAST(f2 AS DOUBLE) AS score,
       to_timestamp(CAST(f3 AS BIGINT)) AS ts
FROM f WHERE len(parts) = 4 AND regexp_matches(f0, '^[+-]?\d+$') AND regexp_matches(f1, '^[+-]?\d+$')
  AND regexp_matches(f2, '^[+-]?(\d+(\.\d*)?|\.\d+)$') AND regexp_matches(f3, '^[+-]?\d+$')
  AND TRY_CAST(f0 AS BIGINT) IS NOT NULL AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f3 AS BIGINT) IS NOT NULL
"""


def log_rating_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings from the site log; malformed payloads are written to a rejects table."""
    out = out_dir or new_run_dir(spark, "log-parse")
    ratings, rejects = rs.parse_ratings(read_table(spark, base_dir, "rating_log"))
    publish(rejects, out, "rating_rejects")
    return ratings


LOG_RATING_PARSE_SQL = _VALID


def _stream_dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or new_run_dir(spark, job)
    return out, f"{out}/_checkpoint"


def rating_stream_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         log_path: str | None = None) -> DataFrame:
    """Running count of valid ratings per song over the log read as a stream; the final state.

    A streaming aggregation in update mode; each micro-batch upserts the touched songs' counts
    into a snapshot named by batch id, and the checkpoint makes a restart neither lose nor
    double-count lines.
    """
    out, ckpt = _stream_dirs(spark, "stream-counts", out_dir)
    lines = rs.read_log_stream(spark, log_path or table_path(base_dir, "rating_log"))
    ratings, _ = rs.parse_ratings(lines)
    counts = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))
    rs.run_to_end(counts.writeStream.outputMode("update").foreachBatch(rs.upsert_sink(f"{out}/counts", ["mid"])), ckpt)
    return rs.read_snapshot(spark, f"{out}/counts", "mid long, count long")


RATING_STREAM_COUNTS_SQL = f"SELECT mid, count(*) AS count FROM ({_VALID}) GROUP BY mid"


def latest_event_per_user(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          log_path: str | None = None) -> DataFrame:
    """Each user's newest valid rating event, kept as one struct of state per user."""
    out, ckpt = _stream_dirs(spark, "latest-event", out_dir)
    ratings, _ = rs.parse_ratings(rs.read_log_stream(spark, log_path or table_path(base_dir, "rating_log")))
    latest = rs.latest_events(ratings)
    rs.run_to_end(latest.writeStream.outputMode("update").foreachBatch(rs.upsert_sink(f"{out}/latest", ["uid"])), ckpt)
    return rs.read_snapshot(spark, f"{out}/latest", rs.RATING_SCHEMA)


LATEST_EVENT_PER_USER_SQL = f"""
SELECT uid, mid, score, ts FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, mid DESC, score DESC) AS r
                                 FROM ({_VALID})) WHERE r = 1
"""


def recent_ratings_per_user(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            log_path: str | None = None) -> DataFrame:
    """Each user's 20 newest distinct ratings from the log stream, kept across batches and restarts."""
    out, ckpt = _stream_dirs(spark, "recent", out_dir)
    ratings, _ = rs.parse_ratings(rs.read_log_stream(spark, log_path or table_path(base_dir, "rating_log")))
    rs.run_to_end(ratings.writeStream.foreachBatch(rs.recent_sink(f"{out}/recent")), ckpt)
    return rs.read_snapshot(spark, f"{out}/recent", rs.RECENT_SCHEMA)


RECENT_RATINGS_PER_USER_SQL = f"""
SELECT uid, CAST(r AS INT) AS rank, mid, score, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, mid DESC, score DESC) AS r
  FROM (SELECT DISTINCT uid, mid, score, ts FROM ({_VALID}))) WHERE r <= 20
"""


def rating_log_forwarding(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          log_path: str | None = None) -> DataFrame:
    """Forward rating payloads from the log stream to the rating feed, exactly once."""
    out, ckpt = _stream_dirs(spark, "forward", out_dir)
    payloads = rs.extract_payloads(rs.read_log_stream(spark, log_path or table_path(base_dir, "rating_log")))
    rs.run_to_end(rs.forward_payloads(payloads, "parquet", {"path": f"{out}/feed"}), ckpt)
    return spark.read.parquet(f"{out}/feed")


RATING_LOG_FORWARDING_SQL = f"SELECT payload FROM ({_PAYLOADS})"


def rating_log_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored ratings written back as rating log lines, to seed or backfill the stream."""
    out = out_dir or new_run_dir(spark, "replay")
    lines = rs.rating_log_lines(read_table(spark, base_dir, "ratings"))
    lines.write.text(f"{out}/lines")
    return spark.read.text(f"{out}/lines")


RATING_LOG_REPLAY_SQL = """
SELECT 'MUSIC_RATING_PREFIX:' || uid || '|' || mid || '|' ||
  CASE WHEN score = floor(score) THEN CAST(CAST(score AS BIGINT) AS VARCHAR) ELSE CAST(score AS VARCHAR) END
  || '|' || CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS value
FROM ratings WHERE ts IS NOT NULL
"""


def publish_index(spark: SparkSession, base_dir: str, out: str) -> str:
    """Publish the catalog's similarity index, which the stream looks up; returns its folder."""
    members, similar = sim.signature_index(sim.catalog_tfidf(read_table(spark, base_dir, "music").select("mid", "tag")), CONTENT_THRESHOLD)
    members.write.parquet(f"{out}/index/members")
    similar.write.parquet(f"{out}/index/similar")
    return f"{out}/index"


def neighbour_candidates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every valid logged rating, the 20 nearest content neighbours of the rated song."""
    out = out_dir or new_run_dir(spark, "candidates")
    vectors = sim.catalog_tfidf(read_table(spark, base_dir, "music").select("mid", "tag"))
    nearest = spark.read.parquet(publish(sim.top_k_neighbours(vectors, CONTENT_THRESHOLD, rs.CANDIDATES), out, "nearest_songs"))
    ratings, _ = rs.parse_ratings(read_table(spark, base_dir, "rating_log"))
    return rs.candidates(ratings, nearest)


def candidate_rescore(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rescored candidates of each user's newest event against the user's 20 newest ratings."""
    index = publish_index(spark, base_dir, out_dir or new_run_dir(spark, "rescore"))
    ratings, _ = rs.parse_ratings(read_table(spark, base_dir, "rating_log"))
    lists = rs.served_lists(rs.recent_ratings(ratings), spark.read.parquet(f"{index}/members"), spark.read.parquet(f"{index}/similar"))
    return lists.where("mid is not null").select("uid", F.col("mid").alias("candidate"), "score")


def _realtime(spark: SparkSession, base_dir: str, out_dir: str | None, log_path: str | None, files_per_trigger: int | None,
              index_dir: str | None = None, rated: DataFrame | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "realtime", out_dir)
    if index_dir is None:
        index_dir = f"{out}/index"
        if not committed(spark, f"{index_dir}/similar"):
            publish_index(spark, base_dir, out)
    if rated is not None:
        buckets.upsert(rated.select("uid", "mid").distinct(), f"{out}/seen", ["uid", "mid"], 0, bucket_by=["uid"])
    ratings, _ = rs.parse_ratings(rs.read_log_stream(spark, log_path or table_path(base_dir, "rating_log"), files_per_trigger))
    rs.run_to_end(ratings.writeStream.foreachBatch(rs.realtime_sink(index_dir, out, rated is not None)), ckpt)
    return rs.read_snapshot(spark, f"{out}/lists", rs.LIST_SCHEMA)


def realtime_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             log_path: str | None = None, files_per_trigger: int | None = None,
                             index_dir: str | None = None) -> DataFrame:
    """Served lists after the whole log: per user, the rescored neighbours of the newest rating.

    ``index_dir`` may name a published similarity index (see :func:`publish_index`); without it the
    index is built from the catalog first.
    """
    return _realtime(spark, base_dir, out_dir, log_path, files_per_trigger, index_dir).filter(F.col("mid").isNotNull())


def user_list_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     log_path: str | None = None, files_per_trigger: int | None = None,
                     index_dir: str | None = None) -> DataFrame:
    """The served-list table itself, including users whose latest event left an empty list."""
    return _realtime(spark, base_dir, out_dir, log_path, files_per_trigger, index_dir)


def enrich_stream_recs(spark: SparkSession, base_dir: str, out_dir: str | None = None, log_path: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Each user's streamed recommendation list in order, with the songs' catalog fields for the page."""
    lists = realtime_recommendations(spark, base_dir, out_dir, log_path, files_per_trigger)
    return lists.join(read_table(spark, base_dir, "music"), "mid").select("uid", "rank", "mid", "score", "name", "intro", "tag", "pic")


def unrated_stream_recs(spark: SparkSession, base_dir: str, out_dir: str | None = None, log_path: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Streamed recommendation lists of songs that the user has rated neither in ``ratings`` nor in the log."""
    rated = read_table(spark, base_dir, "ratings")
    return _realtime(spark, base_dir, out_dir, log_path, files_per_trigger, rated=rated).filter(F.col("mid").isNotNull())


def _stream_lists_sql(open_songs: str) -> str:
    """Lists from the whole log at once, candidates being the neighbours ``g`` of the event ``e`` with ``open_songs``."""
    return f"""
WITH log AS ({_VALID}), graph AS ({CONTENT_SIMILARITY_SQL}), recent AS ({RECENT_RATINGS_PER_USER_SQL}),
near AS (SELECT e.uid, g.other_mid AS mid, row_number() OVER (PARTITION BY e.uid ORDER BY round(g.sim, 9) DESC, g.other_mid) AS place
         FROM recent e JOIN graph g ON g.mid = e.mid WHERE e.rank = 1 AND {open_songs}),
scored AS (SELECT n.uid, n.mid, round(avg(g.sim * r.score) + log10(greatest(count(*) FILTER (r.score > 3), 1))
                                      - log10(greatest(count(*) FILTER (r.score <= 3), 1)), 9) AS score
           FROM near n JOIN recent r ON r.uid = n.uid JOIN graph g ON g.mid = n.mid AND g.other_mid = r.mid WHERE n.place <= 20 GROUP BY ALL)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INT) AS rank, mid, score FROM scored
"""


ENRICH_STREAM_RECS_SQL = f"SELECT uid, rank, mid, score, name, intro, tag, pic FROM ({_stream_lists_sql('true')}) JOIN music USING (mid)"

UNRATED_STREAM_RECS_SQL = _stream_lists_sql("""
  NOT EXISTS (FROM ratings s WHERE s.uid = e.uid AND s.mid = g.other_mid)
  AND NOT EXISTS (FROM log s WHERE s.uid = e.uid AND s.mid = g.other_mid)""")
