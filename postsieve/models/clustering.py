"""Deterministic spherical k-means, independent of row order and partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import vectors
from postsieve.operators.frames import cached

# Fixed-point scale factor. Summing integers keeps the totals exact in any order.
_SCALE = 1 << 20
_MAX_ITERATIONS = 30
_MIN_GAIN = 1e-3
_CANDIDATES_PER_CENTRE = 40


def with_clusters(
    df: DataFrame, vector_col: str, dim: int, k: int, seed: Column
) -> DataFrame:
    """Add ``cluster``, the 1-based index of the nearest centroid by cosine similarity.

    Every row must have a non-zero sparse unit vector in ``vector_col``. Centroids have ``dim``
    dimensions, and vector indices are taken modulo ``dim``. The ``k`` initial centroids are chosen
    from the rows with the smallest hashes of ``seed``, then updated on all rows until convergence.
    """
    indices = F.transform(vectors.slots(vector_col), lambda slot: slot % dim).alias(
        "places"
    )
    point_cols = [indices, vectors.values(vector_col).alias("values")]
    candidates = df.orderBy(F.xxhash64(seed), seed).limit(_CANDIDATES_PER_CENTRE * k)

    def compute_similarities(
        centroids: np.ndarray, indices: pa.Array, values: pa.Array
    ) -> np.ndarray:
        row_offsets = indices.offsets.to_numpy()[:-1] - indices.offsets[0].as_py()
        products = (
            centroids[indices.flatten().to_numpy()]
            * values.flatten().to_numpy()[:, None]
        )
        return np.add.reduceat(products, row_offsets)

    def sum_by_cluster(centroids: np.ndarray, points_df: DataFrame) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centroids.size, np.int64)
            for indices, values in (batch.columns for batch in batches):
                nearest = compute_similarities(centroids, indices, values).argmax(
                    axis=1
                )
                flat_indices = indices.flatten().to_numpy() * k + nearest.repeat(
                    indices.value_lengths()
                )
                np.add.at(
                    sums,
                    flat_indices,
                    (values.flatten().to_numpy() * _SCALE).astype(np.int64),
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        partial_sums = points_df.mapInArrow(sum_partition, "cell long, total long")
        flat_indices, totals = (
            partial_sums.groupBy("cell").sum("total").toArrow().columns
        )
        return np.bincount(flat_indices, totals, centroids.size).reshape(
            centroids.shape
        )

    centroids, objective = (
        _init_centres(candidates.select(point_cols).collect(), dim, k),
        0.0,
    )
    with cached(df.select(point_cols)) as all_points:
        for _ in range(_MAX_ITERATIONS):
            sums = sum_by_cluster(centroids, all_points)
            norms = np.linalg.norm(sums, axis=0)
            centroids, prev_objective, objective = (
                sums / norms.clip(min=1),
                objective,
                norms.sum(),
            )
            if objective <= prev_objective * (1 + _MIN_GAIN):
                break

    @F.arrow_udf("int")
    def assign_cluster(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            compute_similarities(centroids, indices, values).argmax(axis=1) + 1,
            pa.int32(),
        )

    return df.withColumn("cluster", assign_cluster(*point_cols))


def _init_centres(candidates: list, dim: int, k: int) -> np.ndarray:
    """Greedily select ``k`` initial centroids and return them as matrix columns.

    Each selection maximises the total similarity of the candidates to their nearest centroid.
    """
    active_indices = np.unique(np.concatenate([indices for indices, _ in candidates]))
    dense = np.zeros((len(candidates), len(active_indices)), np.float32)
    for row, (indices, values) in zip(dense, candidates):
        np.add.at(row, np.searchsorted(active_indices, indices), values)
    sim_matrix = dense @ dense.T
    max_sim = np.zeros(len(dense))
    centroids = np.zeros((dim, k))
    for i in range(k):
        best = np.maximum(sim_matrix, max_sim).sum(axis=1).argmax()
        centroids[active_indices, i], max_sim = dense[best], np.maximum(
            max_sim, sim_matrix[best]
        )
    return centroids
