"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame, folder: str) -> DataFrame:
    """Write a table into a new folder below `folder` and read it back, which cuts its lineage."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The component of every node that has an edge, as rows of `node` and `component`.

    Takes edges as columns `a` and `b`, in any order and as often as they like. In each round every
    node joins its smallest neighbour and the graph shrinks to the nodes joined. Ids should be hashes:
    then rounds grow with the logarithm of the longest path. Tables between rounds go to `folder`.
    """
    steps = []
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), folder)
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), folder)
        steps.append(joined)
        ends = [joined.select(F.col("node").alias(c), F.col("component").alias(f"new_{c}")) for c in ("a", "b")]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = saved(moved.where("a <> b").distinct(), folder)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.select(F.col("node").alias("component"), F.col("component").alias("next")), "component", "left")
        found = found.select("node", F.coalesce("next", "component").alias("component"))
    return saved(found, folder)
