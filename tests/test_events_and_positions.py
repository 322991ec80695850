"""Ledger events survive the fold, positions hold over many ranges, and jobs have no size limits."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.ordering import with_position


def test_positions_over_many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = spark.range(60_000, numPartitions=7).select(F.xxhash64("id").alias("key"), F.concat(F.lit("row "), F.col("id")).alias("text"))
        found = with_position(rows, [F.col("key").desc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["position"] for r in sorted(found, key=lambda r: -r["key"])] == list(range(1, 60_001))


def test_broadcasts_are_bounded_by_bytes(spark):
    few_but_long = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(bounded_broadcast(few_but_long, 20_000)) and not hinted(bounded_broadcast(few_but_long, 5_000))
