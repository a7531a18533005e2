"""Tables that are changed in place: rows in hashed buckets, and a manifest that names each bucket's files.

A change writes only the buckets it touches and then a new manifest, which is the commit. Files are never
changed or removed, so readers keep what they opened, and a change that died halfway leaves no trace in
any manifest.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.publish import committed, list_names

BUCKETS = 32
_VERSION = re.compile(r"^version=(\d+)$")


def _manifest(spark: SparkSession, table_dir: str, below: int | None = None) -> tuple[int | None, dict[int, str]]:
    """The newest committed version, older than ``below`` if given, and its folder for each bucket."""
    names = list_names(spark, f"{table_dir}/manifest")
    for version in sorted((int(m[1]) for m in map(_VERSION.match, names) if m), reverse=True):
        if below is None or version < below:
            folder = f"{table_dir}/manifest/version={version}"
            done = [name for name in sorted(list_names(spark, folder)) if committed(spark, f"{folder}/{name}")]
            if done:
                return version, {r.bucket: r.folder for r in spark.read.schema("bucket int, folder string").parquet(f"{folder}/{done[0]}").collect()}
    return None, {}


def upsert(batch: DataFrame, table_dir: str, key: list[str], version: int, bucket_by: list[str] | None = None, buckets: int = BUCKETS) -> None:
    """Replace the rows of every key in ``batch`` and commit the table as ``version``.

    ``bucket_by``, the first columns of ``key`` unless given, and ``buckets`` must stay the same for a
    table's life. The change starts from the newest older version. A version that is committed already
    stays as it is, so a replay changes nothing. Keys must not be null.
    """
    spark = batch.sparkSession
    newest, folders = _manifest(spark, table_dir, version + 1)
    if newest == version:
        return
    bucket = F.pmod(F.hash(*(bucket_by or key)), F.lit(buckets))
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    old = [folders[b] for b in touched if b in folders]
    merged = batch
    if old:
        merged = spark.read.schema(batch.schema).parquet(*old).join(batch.select(*key).distinct(), key, "left_anti").unionByName(batch)
    attempt = uuid.uuid4().hex
    data = f"{table_dir}/data/{attempt}"
    if touched:
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(data)
    entries = folders | {b: f"{data}/_bucket={b}" for b in touched}
    spark.createDataFrame(list(entries.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{table_dir}/manifest/version={version}/{attempt}")
    batch.unpersist()


def read(spark: SparkSession, table_dir: str, schema: str, below: int | None = None, like: DataFrame | None = None,
         bucket_by: list[str] | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The newest version, or the newest older than ``below``; empty where there is none.

    With ``like`` only the buckets that hold keys of that frame are read.
    """
    _, folders = _manifest(spark, table_dir, below)
    if like is not None:
        wanted = {r[0] for r in like.select(F.pmod(F.hash(*bucket_by), F.lit(buckets))).distinct().collect()}
        folders = {b: folder for b, folder in folders.items() if b in wanted}
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())
