"""Global ranking without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
                    ) -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    ``row_number()`` over an unpartitioned window moves every row into one
    task. Instead the rows are range-partitioned by the order and sorted within
    their range; a row's index inside its range comes from
    ``monotonically_increasing_id`` (no second shuffle), and each range is
    offset by the sizes of the ranges before it: a table with one row per
    range, small by construction and broadcast back. ``order`` must be a total
    order (end it with a unique column) for positions to be stable.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    # Range bounds are sampled and row ids depend on evaluation, so the ranged rows are materialised
    # once (checkpoint, in the shared folder) and both uses below read the same copy.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).select(
        "*", pid.alias("_range"), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .alias("_local")).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
    # One row per range: bounded by the partition count, safe to broadcast.
    out = ranged.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint")).drop(
        "_range", "_local", "_offset")


def position_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based position within each group of ``keys``, in the order ``order``.

    A window partitioned by the keys sorts each group in one task, so one
    group holding a third of the rows would be one task's work. Here rows are
    range-partitioned by (keys, order), so a large group spans several ranges;
    each row's index inside its range comes from ``monotonically_increasing_id``
    after a sort, and each (range, group) piece is offset by the sizes of the
    same group's pieces in earlier ranges (a table with one row per piece).
    The ranged rows are checkpointed once, so sizes and rows agree.
    ``order`` must make rows unique within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).select(
        "*", pid.alias("_range"), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .alias("_local")).checkpoint()
    pieces = ranged.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    out = ranged.join(pieces.select("_range", *keys, "_offset", "_first"), ["_range", *keys])
    position = F.col("_offset") + F.col("_local") - F.col("_first") + 1
    return out.withColumn(name, position.cast("bigint")).drop("_range", "_local", "_offset", "_first")
