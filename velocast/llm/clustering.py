"""Exact k-means over whole-number vectors, with distances read from lookup tables.

A squared distance is a sum over dimensions, and a dimension takes few different
whole values. Each round therefore tabulates, for every dimension, the squared
difference between each value that occurs and each centroid; a vector's distances
are gathered from these tables and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.sources.store import cut_lineage

#: Whole values below this size keep a squared distance over 64 dimensions within 64 bits.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, vector_col: str, dims: int, scale: int) -> Column:
    """floor(scale * x) of each component, or null for a vector that can't take part."""
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")))
    usable = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < LARGEST))
    return F.when(usable, whole.cast("array<int>"))


def distance_tables(values: np.ndarray, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per dimension, each vector's row in the table, and the table: squared differences by value and centroid."""
    for column, centres in zip(values.T, centroids.T, strict=True):
        occurring, row = np.unique(column, return_inverse=True)
        yield row, (occurring[:, None] - centres[None, :]) ** 2


def assign(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on ties, and its squared distance."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for row, table in distance_tables(values, centroids):
        total += table[row]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(values)), nearest]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _next_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay.

    Tasks add their own vectors up first, so a row per task and centroid is
    shuffled and one sum per centroid and dimension reaches the driver.
    """
    dims = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0), dims)
            nearest, _ = assign(values, centroids)
            numbers, counts = np.unique(nearest, return_counts=True)
            sums = [values[nearest == number].sum(axis=0) for number in numbers]
            columns = [pa.array(numbers, pa.int32()), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    parts = kept.select("v").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("dim", "s")).groupBy("cluster", "dim").agg(
        F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster, row.dim] = int(row.s) // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, *, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
    scale: int = 1024, rounds: int = 10, seed: int = 3,
) -> DataFrame:
    """Cluster vectors around k centroids in a given number of rounds, exactly and repeatably.

    Components count in whole steps of 1 / scale. The first centroids are the k
    vectors whose id, hashed with seed, comes first; every round assigns each
    vector to its nearest centroid and moves the centroids to their vectors' mean,
    rounded down.

    Vectors that are null, have other than dims components, or hold one that is
    null, not finite or beyond LARGEST steps take no part and have no row. Repeated
    rows count as often as they occur; fewer than k vectors make fewer clusters, none
    an empty result. Other columns are ignored.

    Returns id_col, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and the final centroid.
    """
    if dims > 64:
        raise ValueError("squared distances over more than 64 dimensions may leave 64 bits")
    kept = cut_lineage(
        vectors.select(F.col(id_col), whole_vectors(vectors, vector_col, dims, scale).alias("v")).where("v IS NOT NULL")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first = kept.select("v").orderBy(order, "v").limit(k).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        moved = _next_centroids(kept, centroids)
        if np.array_equal(moved, centroids):
            break  # Further rounds would change nothing.
        centroids = moved

    @F.arrow_udf("cluster int, distance long")
    def nearest(values: pa.Array) -> pa.Array:
        cluster, distance = assign(_matrix(values, dims), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    found = kept.select(id_col, nearest("v").alias("near")).select(id_col, "near.cluster", "near.distance")
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    about = vectors.sparkSession.createDataFrame(
        [(c, int(s), int(sum(sums.values())), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(about), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def vector_sha256(vector: Column) -> Column:
    """The hash of a whole-number vector written as decimal numbers with commas between."""
    return F.sha2(F.array_join(vector.cast("array<string>"), ","), 256)
