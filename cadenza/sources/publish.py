"""Result tables: whole-table replacement as immutable snapshots, keyed layouts and appends.

A published table lives at ``<root>/<name>/`` and every write adds a new snapshot folder
``snapshot=<n>``; readers take the newest. Replacing a table therefore never deletes the
previous version while someone may still read it, and no code here removes anything.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession

_SNAP = re.compile(r"^snapshot=(\d+)$")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it doesn't exist, looked up in the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, in the file system that Spark reads."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(file) and fs.getFileStatus(file).isFile()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of a folder has finished."""
    return "_SUCCESS" in list_names(spark, path)


def snapshot_ids(spark: SparkSession, table_dir: str, committed_only: bool = True) -> list[int]:
    """Ids of the snapshots under ``table_dir``, ascending; with ``committed_only`` only those
    whose write finished."""
    found = [name for name in list_names(spark, table_dir) if _SNAP.match(name)]
    return sorted(int(_SNAP.match(name)[1]) for name in found if not committed_only or committed(spark, f"{table_dir}/{name}"))


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
            options: dict | None = None) -> str:
    """Replace table ``name`` whole by writing a new snapshot; returns the snapshot path."""
    spark = df.sparkSession
    table_dir = f"{root.rstrip('/')}/{name}"
    existing = snapshot_ids(spark, table_dir, committed_only=False)
    version = max(existing[-1] + 1 if existing else 0, int(time.time() * 1000))
    path = f"{table_dir}/snapshot={version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest snapshot of a published table."""
    table_dir = f"{root.rstrip('/')}/{name}"
    versions = snapshot_ids(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no snapshot of {name} under {root}")
    return spark.read.format(fmt).load(f"{table_dir}/snapshot={versions[-1]}")


def keyed_layout(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys`` so Parquet min/max statistics prune keyed reads."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def publish_keyed(df: DataFrame, root: str, name: str, keys: list[str], partitions: int | None = None) -> str:
    """Publish ``df`` laid out for point and range reads on ``keys``."""
    return publish(keyed_layout(df, keys, partitions), root, name)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table folder with no uniqueness check."""
    df.write.mode("append").format(fmt).save(path)
