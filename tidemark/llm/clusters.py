"""K-means over integer vectors, with distances read from tables of squared differences.

Components become small integers, of which few occur.  For each dimension a table holds the squared
difference of every occurring value from every centroid's component; a vector's distances are
sums of table rows.  All sums are exact, so that results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096
LARGEST = 2 ** 27  # integers below this keep squared distances of up to 64 dimensions within 64 bits


def _occurring(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a column, ascending, and each row's place among them."""
    low, high = int(column.min()), int(column.max())
    if high - low > 8 * len(column):
        return np.unique(column, return_inverse=True)
    here = np.zeros(high - low + 1, bool)
    here[column - low] = True
    return np.flatnonzero(here) + low, (np.cumsum(here) - 1)[column - low]


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every integer row (n x d) to every centroid (k x d)."""
    total = np.zeros((len(rows), len(centroids)), np.int64)
    for column, centres in zip(np.ascontiguousarray(rows.T), centroids.T):
        values, at = _occurring(column)
        total += np.square(values[:, None] - centres)[at]
    return total


def _usable(vector: Column, dimensions: int, scale: int) -> Column:
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))


def _assigned(batches, centroids: np.ndarray, scale: int):
    """(ids, integer rows, nearest centroid, squared distance) of parts of the batches."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = np.floor(flat * scale).astype(np.int64).reshape(batch.num_rows, -1)
            distance = squared_distances(rows, centroids)
            nearest = distance.argmin(axis=1)  # the first of equals
            yield batch.column("vec_id"), rows, nearest, distance[np.arange(len(rows)), nearest]


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> list:
    """Rows, summed distance and summed components of every non-empty cluster: at most one row a centroid."""
    k, dimensions = centroids.shape

    def sums(batches):
        total = np.zeros((k, dimensions + 2), np.int64)
        for _, rows, nearest, distance in _assigned(batches, centroids, scale):
            order = np.argsort(nearest, kind="stable")
            clusters, first = np.unique(nearest[order], return_index=True)
            parts = np.column_stack([np.ones(len(rows), np.int64), distance, rows])[order]
            total[clusters] += np.add.reduceat(parts, first)
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(list(total[some]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.mapInArrow(sums, "cluster int, sums array<long>")
    return parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions + 2)]).alias("sums")).collect()


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 0) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has vec_id and embedding (array of numbers); other columns are ignored.  A component x counts
    as floor(scale * x).  Centroids start as the vectors with the smallest SHA-256 of "seed:vec_id"; each
    round moves them to the floored mean of their vectors, and a centroid without vectors stays where it is.
    Equally near centroids: the smaller number.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), with squared distances, their sums
    over the cluster and over everything, and a digest of the centroid's components.  One row per usable
    input row, repeated ids included.  Null vectors, those of another length and those with a component that is null,
    not finite or not below 2^27 / scale in size are left out.  With fewer vectors than ``clusters``, each starts
    a centroid; a vector with a null id starts none.  Without usable vectors the result is empty.
    """
    usable = vectors.where(_usable(F.col("embedding"), dimensions, scale)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = usable.where("vec_id is not null").orderBy(order, "vector").limit(clusters).collect()
    if not first:
        first = usable.orderBy("vector").limit(1).collect()  # ids are all null
    centroids = np.floor(np.array([r.vector for r in first], np.float64).reshape(len(first), dimensions) * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for r in _cluster_sums(usable, centroids, scale):
            moved[r.cluster] = [total // r.sums[0] for total in r.sums[2:]]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    inertia = np.zeros(len(centroids), np.int64)
    for r in _cluster_sums(usable, centroids, scale) if first else []:
        inertia[r.cluster] = r.sums[1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)
    total = int(inertia.sum())

    def assign(batches):
        for ids, _, nearest, distance in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nearest, pa.int32()), pa.array(distance), pa.array(inertia[nearest]),
                 pa.array(np.full(len(nearest), total)), pa.array(digests[nearest], pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return usable.mapInArrow(assign, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
