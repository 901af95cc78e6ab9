"""Centroid clustering of embeddings with a table of pivot distances.

The distance of every vector to a few fixed pivots is computed once and stored
beside it. By the triangle inequality, a centroid is at least as far from a
vector as their distances to any pivot differ. So each round compares stored
numbers first, and only the centroids that may still be nearest get an exact
distance, in whole numbers. The driver holds nothing but the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import stored

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
# Scaled components stay below this, so that a squared distance of 64 of them fits into a long.
LIMIT = 1 << 27
# Covers the rounding of stored distances: a centroid is skipped only if it is farther by more than that.
SLACK = 1e-6


def whole_vectors(table: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): the usable vectors of ``table`` (vec_id, embedding) with components floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * F.lit(float(scale)))
    rows = table.filter(F.size("embedding") == size).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("x"))
    usable = F.forall("x", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return rows.filter(usable).select("vec_id", F.transform("x", lambda x: F.floor(x).cast("int")).alias("v"))


def _matrix(column: pa.Array, kind) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind, copy=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32)),
                                    pa.array(matrix.reshape(-1)))


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("v"), np.int64)
                far = np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), _lists(far)],
                                                 ["vec_id", "v", "far"])
    return run


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the smaller number), its squared distance, and the distances computed.

    ``far`` holds the distances of the vectors to the pivots.
    """
    of_centroids = np.sqrt(np.stack([squared(centroids, p) for p in pivots], axis=1).astype(np.float64))
    least = np.stack([np.abs(far - c).max(axis=1) for c in of_centroids], axis=1)
    first = least.argmin(axis=1)
    apart = vectors - centroids[first]
    distance, cluster = np.einsum("ij,ij->i", apart, apart), first.copy()
    computed = len(vectors)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((first != number) & (least[:, number] <= np.sqrt(distance) + SLACK * (1 + far.max(axis=1))))
        new = squared(vectors[open_], centroid)
        computed += len(open_)
        better = (new < distance[open_]) | ((new == distance[open_]) & (number < cluster[open_]))
        distance[open_[better]], cluster[open_[better]] = new[better], number
    return cluster, distance, computed


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("v"), np.int64)
                cluster, _, _ = nearest(vectors, _matrix(batch.column("far"), np.float64), centroids, pivots)
                for number in np.unique(cluster):
                    members = vectors[cluster == number]
                    totals[number, 0] += len(members)
                    totals[number, 1:] += members.sum(axis=0)
        cells = np.indices(totals.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(totals.reshape(-1))],
                                         ["cluster", "place", "total"])
    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance, _ = nearest(_matrix(batch.column("v"), np.int64), _matrix(batch.column("far"), np.float64),
                                               centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    return run


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; an empty cluster keeps its centroid."""
    sums = table.mapInArrow(_sums(centroids, pivots), "cluster int, place int, total long")
    totals = {(r.cluster, r.place): r.total for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
    return np.array([[totals[number, place + 1] // totals[number, 0] for place in range(len(old))]
                     if totals.get((number, 0)) else old for number, old in enumerate(centroids.tolist())], np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids come first in a random order that follows from ``seed``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(order.alias("key"), "v").orderBy(F.asc_nulls_last("key"), "v").limit(clusters).collect()
    return np.array([r.v for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` (vec_id long, v array<int>, all of one length) around moving centroids.

    Returns one row per input row: vec_id, cluster, distance (squared, to the
    final centroid), cluster_inertia and inertia (distances summed over the
    cluster and over all), and centroid_sha256, a digest of the centroid's
    components. Everything is whole-number arithmetic, so the result does not
    depend on how the rows are split. Equal vectors share a cluster. Fewer
    vectors than ``clusters`` give as many clusters as there are vectors, and
    none give no rows. Null ids are allowed and come last when the first
    centroids are drawn.
    """
    vectors = stored(vectors.select("vec_id", "v"))
    centroids = pivots = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    table = stored(vectors.mapInArrow(_with_pivots(pivots), "vec_id long, v array<int>, far array<double>"))
    for _ in range(rounds):
        moved = _moved(table, centroids, pivots)
        if np.array_equal(moved, centroids):
            # Later rounds would repeat this one.
            break
        centroids = moved
    assigned = stored(table.mapInArrow(_assign(centroids, pivots), "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(number, inertia.get(number, 0), sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for number, centroid in enumerate(centroids.tolist())]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
