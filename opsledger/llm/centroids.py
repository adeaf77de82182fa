"""K-means over integer vectors, each round searching a vantage-point tree of the centroids.

A node of the tree is one centroid.  The others below it are halved by their distance to
it, and each half knows the range of these distances.  By the triangle inequality that
gives every half a least distance to a vector.  A vector visits the half with the
smallest such bound first and stops once no bound is as small as the nearest centroid's
distance; bounds that equal it are followed too, since a tie goes to the smaller number.

Squared distances are exact integers.  Only the bounds are rounded, and they are lowered
by more than their rounding.  A round reads the stored vectors once and returns one sum
for each centroid and component, so the data behind a busy centroid never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import prepare_workers
from opsledger.session import stored

ROUNDING = 1e-9
SEARCHED_AT_ONCE = 1 << 22
#: Squared distances between vectors below this length fit in a long.
LARGEST = 1.5e9


class VantageTree:
    """Centroids by number, as nodes with the bounds of their two halves."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.number: list[int] = []
        self.halves: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._grow(list(range(len(centroids))))
        self.order = np.array(self.number, np.int64)

    def _grow(self, members: list[int]) -> int:
        """Adds the tree of some centroids and returns its node."""
        node, top = len(self.number), members[0]
        self.number.append(top)
        self.halves.append([])
        rest = np.array(members[1:], np.int64)
        away = np.sqrt(((self.centroids[rest] - self.centroids[top]) ** 2).sum(axis=1).astype(float))
        near_first = np.argsort(away, kind="stable")
        for half in np.array_split(near_first, 2):
            if len(half):
                child = self._grow(rest[half].tolist())
                self.halves[node].append((child, float(away[half[0]]), float(away[half[-1]])))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each vector, all vectors searched side by side."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), -1, np.int32)
        waiting = np.full((len(vectors), len(self.number)), np.inf)  # bounds of the nodes that a vector may still visit
        waiting[:, :1] = 0
        active = np.arange(len(vectors))
        while len(active):
            nodes = waiting[active].argmin(axis=1)
            bounds = waiting[active, nodes]
            go = bounds <= np.sqrt(best[active].astype(float))
            active, nodes, bounds = active[go], nodes[go], bounds[go]
            waiting[active, nodes] = np.inf
            number = self.order[nodes]
            squared = ((vectors[active] - self.centroids[number]) ** 2).sum(axis=1)
            closer = (squared < best[active]) | ((squared == best[active]) & (number < found[active]))
            best[active[closer]], found[active[closer]] = squared[closer], number[closer]
            away = np.sqrt(squared.astype(float))
            for node in np.unique(nodes):
                here = nodes == node
                for child, low, high in self.halves[node]:
                    least = np.maximum(away[here] - high, low - away[here]) - ROUNDING * (away[here] + high)
                    waiting[active[here], child] = np.maximum(bounds[here], least)
        return found, best


def whole_numbers(vectors: DataFrame, scale: int = 1024, dims: int = 64) -> DataFrame:
    """Vectors of ``dims`` finite components as floor(scale * x): vec_id and vector; others are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where((F.size("embedding") == dims) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _assigned(vectors: DataFrame, centroids: np.ndarray, totals: bool) -> DataFrame:
    """Each vector's cluster and distance, or with ``totals`` the sums of each cluster's components."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    k, dims = centroids.shape
    rows_at_once = max(1, SEARCHED_AT_ONCE // (k + dims))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
                cluster, distance = tree.value.nearest(rows)
                if totals:
                    order = np.argsort(cluster, kind="stable")
                    met, first = np.unique(cluster[order], return_index=True)
                    sums[met] += np.add.reduceat(rows[order], first)
                    counts += np.bincount(cluster, minlength=k)
                else:
                    yield pa.record_batch([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                          names=["vec_id", "cluster", "distance"])
        if totals:
            met = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(np.repeat(met, dims)), pa.array(np.tile(np.arange(dims), len(met))),
                                   pa.array(sums[met].ravel()), pa.array(np.repeat(counts[met], dims))],
                                  names=["cluster", "place", "total", "n"])

    if totals:
        exact = "decimal(38,0)"  # the sums of all tasks may not fit in a long
        parts = vectors.select("vector").mapInArrow(run, "cluster long, place long, total long, n long")
        return parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast(exact)).alias("total"), F.sum("n").alias("n"))
    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` first vectors by ``order``, or all if there are fewer; equal ones by vec_id and components."""
    rows = vectors.orderBy(order, "vec_id", "vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster(spark: SparkSession, vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of whole numbers of one length; other
    columns are ignored.  The vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256
    start as centroids 0, 1, and so on; null ids come last.  With fewer than ``k`` vectors
    each is a centroid, and without any there are no rows.  Equal distances go to the
    smaller number, a centroid without vectors stays where it is, and repeated rows count
    as vectors of their own.  A vector longer than ``LARGEST`` is refused.

    Returns one row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over its cluster and over all), centroid (its cluster's).
    """
    prepare_workers(spark)
    kept = stored(vectors.select("vec_id", "vector"), "whole-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    if (longest := kept.agg(F.max(length)).first()[0] or 0) > LARGEST:
        raise ValueError(f"squared distances of vectors of length {longest:.0f} do not fit in a long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = first_centroids(kept, k, digest.asc_nulls_last())
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        nothing = spark.createDataFrame([], schema)
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(nothing, "cluster")
    for _ in range(rounds):
        for row in _assigned(kept, centroids, totals=True).collect():  # one row per centroid and component
            centroids[row.cluster, row.place] = int(row.total) // row.n
    found = stored(_assigned(kept, centroids, totals=False), "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    summary = spark.createDataFrame([(i, own, total, centroids[i].tolist()) for i, own in inertia.items()], schema)
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def sha256_text(numbers: str) -> Column:
    """Digest of an array column of numbers in decimal, joined by commas."""
    return F.sha2(F.array_join(F.col(numbers).cast("array<string>"), ",").cast("binary"), 256)
