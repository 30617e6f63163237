"""Inverted file (IVF) vector index that assigns each distinct vector to its nearest centroid by cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    count,
    lit,
    reverse,
    struct,
    xxhash64,
)

from lakegrade.operators.matrices import get_row_block_slices, to_normalised_matrix
from lakegrade.operators.skew import with_group_aggregates
from lakegrade.workspace import checkpoint_dataframe

# Centroids are sent to every task. They reach this limit at about 3e11 vectors of 64 dimensions.
MAX_CENTROID_BYTES = 2**28
_TRAINING_PASSES = 3


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: unit centroid, radius (largest angle from the centroid to a member) and member count."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of each query's nearest non-empty cells, selecting just enough to cover `k` vectors."""
        order = np.argsort(-(queries @ self.centres.T), axis=1)
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            mask,
            order,
            np.cumsum(self.sizes[order], axis=1) - self.sizes[order] < k,
            axis=1,
        )
        return mask & (self.sizes > 0)

    def that_may_reach(
        self, queries: np.ndarray, thresholds: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return a mask of the cells that may contain a vector meeting each query's cosine similarity threshold.

        `reach` is the assumed maximum cosine between the directions from the centroid to a member and to the query.
        A value of 1 always holds and gives the triangle inequality bound. In high dimensions a much lower value almost
        always holds. Below 64 dimensions random directions align more closely, so `reach` is scaled up to compensate.
        """
        reach = min(1, reach * max(1, 8 / np.sqrt(queries.shape[1])))
        cosines = np.clip(queries @ self.centres.T, -1, 1)
        scaled_sines = reach * np.sqrt(1 - cosines**2)
        upper_bounds = np.hypot(cosines, scaled_sines) * np.cos(
            np.maximum(np.arctan2(scaled_sines, cosines) - self.radii, 0)
        )
        return (upper_bounds >= thresholds[:, None] - 1e-6) & (self.sizes > 0)


@dataclass(frozen=True)
class VectorIndex:
    """IVF index: distinct `members` (`id`, `embedding`, `cell`), their `copies` (member `id`, `copy`) and cell stats."""

    members: DataFrame
    copies: DataFrame
    cells: CellStats


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return the rows whose `embedding` is neither null nor all zeros."""
    return df.filter((array_max("embedding") > 0) | (array_min("embedding") < 0))


def fingerprint() -> Column:
    """Return a 128-bit hash of `embedding` for use as a grouping or join key."""
    return struct(
        xxhash64("embedding").alias("high"),
        xxhash64(lit(1), reverse("embedding")).alias("low"),
    )


def build_vector_index(vectors: DataFrame) -> VectorIndex:
    """Index (`id`, `embedding`) rows by clustering all n distinct vectors into about sqrt(n) cells with k-means.

    Identical vectors are deduplicated, keeping the lowest id as the member, so repeated passages do not skew a cell.
    """
    hashed = filter_valid_embeddings(vectors).select(
        "id", "embedding", fingerprint().alias("_vector")
    )
    hashed = checkpoint_dataframe(
        with_group_aggregates(hashed, ["_vector"], "id", member=F.min("id"))
    )
    distinct = hashed.filter("id = member").select("id", "embedding")
    centroids = _fit_centroids(distinct)

    @arrow_udf("cell int, angle double")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        normalised = to_normalised_matrix(embeddings)
        cells = np.concatenate(
            [
                (normalised[block] @ centroids.T).argmax(axis=1)
                for block in get_row_block_slices(normalised, centroids)
            ]
        )
        angles = np.arccos(np.clip((normalised * centroids[cells]).sum(axis=1), -1, 1))
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), angles], ["cell", "angle"]
        )

    members = checkpoint_dataframe(
        distinct.withColumn("_at", assign_cell("embedding")).select(
            "id", "embedding", "_at.*"
        )
    )
    radii = np.zeros(len(centroids))
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for cell, radius, size in (
        members.groupBy("cell").agg(F.max("angle"), count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    duplicates = hashed.filter("id != member").select("member", "id").toDF("id", "copy")
    return VectorIndex(
        members.drop("angle"), duplicates, CellStats(centroids, radii, sizes)
    )


def _fit_centroids(vectors: DataFrame) -> np.ndarray:
    num_vectors, num_dims = vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    if not num_vectors:
        return np.zeros((0, 0))
    # Initial centroids are sampled by row position, so the row order must be deterministic.
    ordered = vectors.repartition("id").sortWithinPartitions("id")
    points = ordered.select(array_to_vector("embedding").alias("point"))
    normalised = Normalizer(inputCol="point", outputCol="features").transform(points)
    num_cells = max(2, min(isqrt(num_vectors), MAX_CENTROID_BYTES // (8 * num_dims)))
    # Only the row solver handles having fewer distinct unit vectors than clusters.
    k_means = KMeans(
        k=num_cells, initMode="random", maxIter=_TRAINING_PASSES, seed=0, solver="row"
    )
    centroids = np.array(k_means.fit(normalised).clusterCenters())
    # Opposite vectors can average to a zero centroid; give it an arbitrary direction so it can be normalised.
    centroids[~centroids.any(axis=1)] = 1
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
