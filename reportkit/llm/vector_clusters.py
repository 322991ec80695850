"""Group embedding vectors around centroids, exactly and in whole numbers.

Each vector carries its dot products with all centroids from round to round. A round changes few
components of a centroid by much and many not at all, so products are only corrected by the changed
components; distances follow from products and norms. Whole numbers leave no rounding, hence the
corrected products equal freshly computed ones and every rerun gives the same clusters.

What a task sends back is one row of sums for each cluster, however many vectors a cluster has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.session import scratch_dir

#: Components are taken in steps of 1 / SCALE.
SCALE = 256
#: Scaled components must be smaller, so that squared distances fit 64 bits.
LIMIT = 1 << 26

_STATE = "vec_id long, parts array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """`vec_id` and `parts`, the components in whole steps, of vectors with `size` finite components."""
    inside = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LIMIT, F.lit(False)))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where((F.size("embedding") == size) & inside).select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))


def first_centroids(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; one without id only where others don't suffice."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(place.asc_nulls_last(), "parts").limit(count).select("parts").collect()
    return np.array([r["parts"] for r in rows], dtype=np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1), kind))


def _reassign(centroids: np.ndarray, change: np.ndarray) -> Callable:
    """Correct the products by what changed in each centroid, and take the nearest centroid again."""
    changed = [(k, np.flatnonzero(row)) for k, row in enumerate(change) if row.any()]
    norms = (centroids * centroids).sum(axis=1)

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, products = _matrix(batch.column("parts")), _matrix(batch.column("products"))
            for k, at in changed:
                products[:, k] += parts[:, at] @ change[k, at]
            distances = norms - 2 * products
            cluster = distances.argmin(axis=1)
            distance = distances[np.arange(len(parts)), cluster] + (parts * parts).sum(axis=1)
            columns = [batch.column("vec_id"), batch.column("parts"), _lists(products, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "parts", "products", "cluster", "distance"])

    return reassign


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    size = centroids.shape[1]
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("parts")[j]) for j in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def _remove(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cluster_vectors(vectors: DataFrame, size: int, clusters: int, rounds: int, seed: str = "") -> DataFrame:
    """Assign every vector to the nearest of `clusters` centroids after `rounds` rounds of moving them.

    Takes `vec_id` and `embedding`; other columns are ignored. Vectors that don't have exactly `size`
    components, or have one that is null, not finite or beyond LIMIT / SCALE, are left out. Vectors are
    equal members however often they or their ids repeat. Centroids start at the vectors with the
    smallest hashes of `seed` and id; with fewer vectors there are fewer. Of equally near centroids the
    one with the smaller number wins. Returns `vec_id`, `cluster`, `distance` (squared, in steps of
    1 / SCALE), `cluster_inertia` and `inertia` (distances summed over the cluster and over all) and
    `centroid`, the cluster's final components; no rows for an empty table.

    The state of each round is written below the checkpoint folder and replaces the one before.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, size)
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "parts AS centroid")
    folder = scratch_dir(spark, "clusters")
    state = kept.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    before = np.zeros_like(centroids)
    for step in range(rounds + 1):
        path = f"{folder}/{step}"
        state.mapInArrow(_reassign(centroids, centroids - before), _STATE).write.parquet(path)
        state = spark.read.schema(_STATE).parquet(path)
        if step:
            _remove(spark, f"{folder}/{step - 1}")
        if step < rounds:
            before, centroids = centroids, _moved(state, centroids)
    totals = {r["cluster"]: r["total"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = sum(totals.values())
    rows = [(k, total, inertia, centroids[k].tolist()) for k, total in totals.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The `embeddings` table in 40 clusters, with a digest of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), size=64, clusters=40, rounds=5, seed="2")
    return found.withColumn("centroid", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).withColumnRenamed("centroid", "centroid_sha256")
