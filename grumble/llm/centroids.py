"""Clustering vectors around centroids by a tournament of bisectors.

Vectors are turned into whole numbers, so that every sum and comparison is exact and no order of
rows changes a result. Of two centroids a and b, the nearer one to x is told by the side on which
x lies of the plane halfway between them: the sign of 2 (b - a) x - (b² - a²). These normals and
thresholds are prepared for each pair of centroids. A vector then needs one test less than there
are centroids: the winner so far meets the next one, and on the plane itself the smaller number
wins. Only the distance to the last winner is computed.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grumble.sources.store import snapshot

#: Steps of a component between one whole number and the next.
SCALE = 64
#: Components must be smaller than this, or squared distances might exceed 64 bits.
LARGEST = 1 << 20


def whole_numbers(column: pa.ListArray, size: int) -> np.ndarray:
    """One row for each vector of ``size`` numbers, each number x as floor(64 x)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(column), size)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of the planes between all pairs of centroids."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(rows: np.ndarray, planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of the centroid nearest to each row; of equally near ones, the smallest."""
    normals, thresholds = planes
    winner = np.zeros(len(rows), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("ij,ij->i", rows, normals[winner, rival])
        winner[side > thresholds[winner, rival]] = rival
    return winner


def _summed(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each cluster, the number and the sum of all vectors of a partition."""
    planes, (k, size) = bisectors(centroids), centroids.shape
    counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
    for batch in batches:
        rows = whole_numbers(batch["vector"], size)
        cluster = nearest(rows, planes)
        counts += np.bincount(cluster, minlength=k)
        np.add.at(sums, cluster, rows)
    own = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))],
                                     ["cluster", "n", "sums"])


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    planes = bisectors(centroids)
    for batch in batches:
        rows = whole_numbers(batch["vector"], centroids.shape[1])
        cluster = nearest(rows, planes)
        distance = ((rows - centroids[cluster]) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 16, size: int = 64, rounds: int = 3, seed: int = 1) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every vector of
    ``vectors`` (id long, vector array of numbers) that has ``size`` components, none of them null,
    non-finite or of a magnitude of 2^20 or more. Other rows are left out.

    Centroids start as the k vectors whose ids, after ``seed`` and a colon, have the smallest
    SHA-256; there are fewer if there are fewer vectors. Each round moves every centroid to the
    mean of its vectors, rounded down; one without vectors stays. distance is squared Euclidean;
    cluster_inertia and inertia are its sums over the cluster and over all rows. centroid_sha256
    is that of the cluster's last centroid, its components joined by commas.

    Rows that repeat an id count each on their own. A row without id is clustered, but is no
    first centroid. A task sends one sum per cluster, and the driver holds k centroids.
    """
    sound = f"size(vector) = {size} and forall(vector, x -> x is not null and abs(x) < {LARGEST})"
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(sound)
    first = rows.where("id is not null").withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)).orderBy(
        "hash", "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        nothing = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return rows.select("id", F.from_json(F.lit("{}"), nothing).alias("x")).where("false").select("id", "x.*")
    centroids = whole_numbers(first, size)
    for _ in range(rounds):
        parts = rows.select("vector").mapInArrow(
            functools.partial(_summed, centroids=centroids), "cluster long, n long, sums array<long>")
        means = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")).collect()
        centroids = centroids.copy()
        for x in means:
            centroids[x.cluster] = np.array(x.sums) // x.n
    found = snapshot(rows.mapInArrow(
        functools.partial(_assigned, centroids=centroids), "id long, cluster int, distance long"), "clusters")
    names = F.array(*(F.lit(hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for x in centroids.tolist()))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(inertia), "cluster").crossJoin(F.broadcast(whole)).select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", names[F.col("cluster")].alias("centroid_sha256"))
