"""Read and persist the hub's tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import times
from reportkit.session import scratch_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally partitioned; never overwrites by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` into a new scratch folder and read it back, so that all who use it share one computation."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def utc_date(col: str):
    """UTC calendar date of a timestamp column, used as a partition key."""
    return times.utc_date(F.col(col))
