"""Ordering helpers: global positions and batches without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without funnelling them through one task.

    Rows are range-partitioned on the sort key, numbered within each range,
    and offset by the sizes of the ranges before it (a table with one row per
    partition, broadcast). The partitioned rows are checkpointed, because a
    second pass would sample other boundaries and the offsets would not fit;
    select the columns needed before. The sort key should be unique so ties
    cannot span ranges.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_range", "_local", "_offset")


def batch_numbers(df: DataFrame, group: str, order: list[Column], size: int, name: str = "batch_no") -> DataFrame:
    """Consecutive batches of at most ``size`` rows within each ``group``, 1-based."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, (F.floor((F.row_number().over(w) - 1) / size) + 1).cast("int"))
