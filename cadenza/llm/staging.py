"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import new_run_dir, table_path


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, with the writer's ``options``, and read it back.

    This cuts the lineage: a lost executor costs a reread of files that every machine sees, not a
    recomputation of all earlier steps.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table ``name`` with the schema its files carry."""
    return spark.read.parquet(table_path(tables_dir, name))
