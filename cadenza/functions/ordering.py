"""Ordering helpers: distributed global positions, ranks within groups and 1-based pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW33 = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position over a total order of all rows without a single-task window.

    Rows are range-partitioned and sorted on ``order``; each row's index inside its partition
    comes from ``monotonically_increasing_id`` (partition id in the high bits), and per-partition
    row counts give offsets. The offset table has one row per partition, a proven bound, so it
    is broadcast. ``order`` must be a total order (end it with a unique key) for stable results.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Persisted so that the count pass and the numbering pass see one partition layout; a lost
    # block is recomputed from the same deterministic range partitioning.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rid").bitwiseAND(F.lit(_LOW33)) + 1)
        .drop("_rid", "_part", "_off")
    )


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "idx") -> DataFrame:
    """0-based rank of each row inside its group by ``order`` (ties take distinct ranks).

    Built from a distributed global position minus the group's first position, so even a
    group holding a third of all rows is numbered by many tasks.
    """
    pos = with_global_position(df, [F.asc(group), *order], "_gpos")
    first = pos.groupBy(group).agg(F.min("_gpos").alias("_first"))
    return pos.join(first, group).withColumn(name, (F.col("_gpos") - F.col("_first")).cast("int")).drop("_gpos", "_first")


def carry_forward(rows: DataFrame, events: DataFrame, group: str, at: str, order: str) -> DataFrame:
    """Backward as-of join: ``rows`` with the last non-null value of every event column at or before them.

    ``events`` has ``group``, ``at``, ``order`` (which event at one place comes later) and value columns.
    Rows and events are sorted together over ranges, so a large group is spread over many tasks. Each
    range carries values on by itself; what a group's earlier ranges end with is added from one small row
    for each range and group.
    """
    values = [c for c in events.columns if c not in (group, at, order)]
    types = {f.name: f.dataType for f in events.schema.fields}
    place = F.col(at).cast("long").alias("_at")
    merged = events.select(group, place, F.lit(0).alias("_kind"), F.col(order).cast("int").alias("_order"), *values, F.lit(None).cast(rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("_item")) \
        .unionByName(rows.select(group, place, F.lit(1).alias("_kind"), F.lit(0).alias("_order"), *[F.lit(None).cast(types[v]).alias(v) for v in values], F.struct("*").alias("_item")))
    keys = [group, "_at", "_kind", "_order"]
    # Persisted so that both passes below see one layout; a lost block is recomputed the same way.
    ranged = (merged.repartitionByRange(max(rows.sparkSession.sparkContext.defaultParallelism, 1), *keys).sortWithinPartitions(*keys)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).persist(StorageLevel.MEMORY_AND_DISK))
    here = Window.partitionBy(group, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.where("_kind = 0").groupBy(group, "_part").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_row"))).alias(v) for v in values])
    starts = ranged.select(group, "_part").distinct().join(ends, [group, "_part"], "left").select(
        group, "_part", *[F.last(v, ignorenulls=True).over(before).alias(f"_{v}") for v in values])
    carried = ranged.select("*", *[F.last(v, ignorenulls=True).over(here).alias(f"_here_{v}") for v in values]).where("_kind = 1")
    return carried.join(starts, [group, "_part"]).select("_item.*", *[F.coalesce(f"_here_{v}", f"_{v}").alias(v) for v in values])


def sum_before(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` with a smaller ``order``.

    Rows are summed within ranges of the sorted table, and each range starts from the totals of the
    earlier ones, so one large key uses many tasks. ``order`` must differ within the keys.
    """
    key = F.struct(*keys)
    ranged = (df.repartitionByRange(max(df.sparkSession.sparkContext.defaultParallelism, 1), *keys, order)
              .sortWithinPartitions(*keys, order).withColumn("_key", key)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).persist(StorageLevel.MEMORY_AND_DISK))
    earlier = F.sum("_total").over(Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy("_key", "_part").agg(F.sum(value).alias("_total")).select("_key", "_part", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    here = F.sum(value).over(Window.partitionBy("_key", "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumn(name, F.coalesce(here, F.lit(0))).join(offsets, ["_key", "_part"])
    return summed.withColumn(name, F.col(name) + F.col("_earlier")).drop("_key", "_row", "_part", "_earlier")


def page(df: DataFrame, order: list[Column], number: int, size: int = 15, name: str = "position") -> DataFrame:
    """Rows ``(number-1)*size+1 … number*size`` of ``order`` with their 1-based position.

    Spark plans ``orderBy … offset … limit`` as a per-partition top-k, so only ``number*size``
    rows per partition ever move.
    """
    start = (number - 1) * size
    cut = df.orderBy(*order).offset(start).limit(size)
    return cut.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))
