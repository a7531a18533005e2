"""Table maintenance as change tables applied to snapshots: insert, patch, replace, delete, append.

The site changes one row per request; here a whole batch of changes is applied by joins and a
new snapshot is written, so a failed job leaves the previous snapshot untouched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import with_global_position
from cadenza.session import checkpoint_root


def insert_rows(table: DataFrame, new: DataFrame, id_col: str, unique: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Insert ``new`` rows in ``order``, generating ids and rejecting clashes on ``unique`` columns.

    A row is rejected when a non-null value of a unique column equals one in the table or one
    of an earlier accepted new row; nulls never clash. Accepted rows take ids ``max(id) + 1, …``
    in order. Returns ``(table_after, rejects)`` where rejects carry the first clashing column.

    The sequential rule is resolved in rounds instead of comparing all pairs: each round accepts
    the undecided rows that come first for every one of their values and rejects rows whose
    value an accepted row already holds. Each round decides at least the first undecided row;
    rounds are checkpointed, so a long chain never builds a deep lineage.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ordered = with_global_position(new, [F.asc(c) for c in order], "_seq")
    taken = None
    for c in unique:
        part = table.select(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")).filter(F.col("_val").isNotNull())
        taken = part if taken is None else taken.unionByName(part)
    taken = taken.distinct()

    def values(df: DataFrame) -> DataFrame:
        out = None
        for c in unique:
            part = df.select("_seq", F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")).filter(
                F.col("_val").isNotNull())
            out = part if out is None else out.unionByName(part)
        return out

    vals = values(ordered).persist(StorageLevel.MEMORY_AND_DISK)
    clash_old = vals.join(taken, ["_col", "_val"], "left_semi").groupBy("_seq").agg(F.min("_col").alias("_clash"))
    status = ordered.select("_seq").join(clash_old, "_seq", "left").select(
        "_seq", F.when(F.col("_clash").isNotNull(), "rejected").alias("_state"), "_clash")
    status = status.checkpoint()
    while True:
        undecided = status.filter(F.col("_state").isNull()).select("_seq")
        if undecided.isEmpty():
            break
        accepted_vals = vals.join(status.filter(F.col("_state") == "accepted").select("_seq"), "_seq", "left_semi").select(
            "_col", "_val").distinct()
        und_vals = vals.join(undecided, "_seq", "left_semi")
        blocked = und_vals.join(accepted_vals, ["_col", "_val"], "left_semi").groupBy("_seq").agg(
            F.min("_col").alias("_blocked"))
        leaders = und_vals.groupBy("_col", "_val").agg(F.min("_seq").alias("_leader"))
        not_leader = und_vals.join(leaders, ["_col", "_val"]).filter(F.col("_seq") != F.col("_leader")).select(
            "_seq").distinct().withColumn("_wait", F.lit(True))
        step = (undecided.join(blocked, "_seq", "left").join(not_leader, "_seq", "left")
                .select("_seq", F.when(F.col("_blocked").isNotNull(), "rejected")
                        .when(F.col("_wait").isNull(), "accepted").alias("_new"), "_blocked"))
        status = (status.join(step, "_seq", "left")
                  .select("_seq", F.coalesce("_state", "_new").alias("_state"), F.coalesce("_clash", "_blocked").alias("_clash")))
        status = status.checkpoint()
    decided = ordered.join(status, "_seq")
    accepted = decided.filter(F.col("_state") == "accepted")
    max_id = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    numbered = with_global_position(accepted, [F.asc("_seq")], "_n").crossJoin(F.broadcast(max_id)).withColumn(
        id_col, (F.col("_max") + F.col("_n")).cast("long"))
    after = table.unionByName(numbered.select(*table.columns), allowMissingColumns=True)
    rejects = decided.filter(F.col("_state") != "accepted").select(*[c for c in new.columns], F.col("_clash").alias("clash"))
    vals.unpersist()
    return after, rejects


def add_rows(table: DataFrame, new: DataFrame, id_col: str, order: list[str], defaults: dict[str, object] | None = None) -> DataFrame:
    """Insert all ``new`` rows with ids ``max(id) + 1, …`` in ``order``; a null takes its column's default."""
    max_id = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    numbered = with_global_position(new, [F.asc(c) for c in order], "_n").crossJoin(F.broadcast(max_id)).withColumn(
        id_col, (F.col("_max") + F.col("_n")).cast("long"))
    return table.unionByName(numbered.fillna(defaults or {}).select(*table.columns))


def patch_rows(table: DataFrame, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Overwrite only the non-null fields of changes; per key and field the latest change wins.

    Keys absent from the table change nothing and add no row.
    """
    fields = [c for c in changes.columns if c not in (key, order) and c in table.columns]
    latest = changes.groupBy(key).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_new_{c}") for c in fields])
    joined = table.join(latest, key, "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in table.columns])


def replace_rows(table: DataFrame, changes: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Matched keys take every listed field from their (latest) change, nulls included."""
    fields = [c for c in changes.columns if c not in (key, order) and c in table.columns]
    if order:
        w = Window.partitionBy(key).orderBy(F.desc(order))
        changes = changes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    ch = changes.select(key, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in fields])
    joined = table.join(ch, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
        for c in table.columns])


def delete_rows(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``on`` values are not among ``keys``; no cascade."""
    return table.join(keys.select(*on).distinct(), on, "left_anti").select(*table.columns)


def append_rows(table: DataFrame, batch: DataFrame) -> DataFrame:
    """All existing rows followed by the batch, with no uniqueness check."""
    return table.unionByName(batch.select(*table.columns))
