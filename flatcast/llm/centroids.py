"""Exact k-means on whole numbers, with a cheap lower bound that spares most distances."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.session import materialize

#: Rotated coordinates that are stored of each vector; the others count with their length only.
LEADING = 8
#: Squared lengths stay below this, so that every squared distance fits 64 bits.
LARGEST = 1 << 60
#: What rounding can add to a bound, as a share of the squared lengths; far above what it does.
SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """vec_id and v, each component times `scale`, rounded down.

    Leaves out vectors that don't have `width` components, all finite.  Fails on vectors so long that a
    squared distance could exceed 64 bits; a smaller `scale` makes room for them.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    above = lambda x: F.abs(x.cast("double") * scale) + 1  # rounding down can add up to 1
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + above(x) * above(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    too_long = F.raise_error(F.concat(F.lit("distances of this vector could exceed 64 bits: "), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))))
    return vectors.where(usable).select("vec_id", F.when(usable & (length >= float(LARGEST)), too_long).otherwise(whole).alias("v"))


def matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(-1, width)


def moments(batches: Batches) -> Batches:
    """Sums of the components and of their products, as one row for each place."""
    total = None
    for batch in batches:
        if batch.num_rows:
            v = matrix(batch, "v", len(batch.column("v")[0])).astype(np.float64)
            v = np.column_stack([np.ones(len(v)), v])
            total = v.T @ v if total is None else total + v.T @ v
    if total is not None:
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The directions in which the vectors spread most, as columns.  The driver gets (width + 1)^2 sums."""
    sums = np.zeros((width + 1) ** 2)
    for row in vectors.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[row[0]] = row[1]
    sums = sums.reshape(width + 1, width + 1) / max(sums[0], 1)
    return np.linalg.eigh(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]))[1][:, :-LEADING - 1:-1]


def rotated(v: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates along the basis, and the length of what they leave out."""
    v = v.astype(np.float64)
    lead = v @ basis
    return lead, np.sqrt(np.maximum((v * v).sum(1) - (lead * lead).sum(1), 0))


def stored(batches: Batches, basis: np.ndarray) -> Batches:
    """Add the rotated coordinates of each vector, and the length of the rest at their end."""
    for batch in batches:
        if batch.num_rows:
            lead, rest = rotated(matrix(batch, "v", len(basis)), basis)
            rows = np.column_stack([lead, rest])
            places = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.record_batch([batch.column("vec_id"), batch.column("v"), pa.ListArray.from_arrays(places, pa.array(rows.ravel()))], names=["vec_id", "v", "rotated"])


def nearest(v: np.ndarray, coordinates: np.ndarray, centroids: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and its squared distance, both exact.

    The squared distance of the rotated coordinates plus the squared difference of the rests never exceeds
    the true one.  So a centroid whose bound is above a distance already known is out; the others are
    measured in whole numbers.
    """
    v = v.astype(np.int64)
    measured = lambda i, j: ((v[i] - centroids[j]) ** 2).sum(1)
    there = np.column_stack(rotated(centroids, basis))
    lengths = (coordinates ** 2).sum(1)[:, None] + (there ** 2).sum(1)
    bound = lengths - 2 * coordinates @ there.T - SLACK * (lengths + 1)
    known = measured(np.arange(len(v)), bound.argmin(1))
    i, j = np.nonzero(bound <= known[:, None])
    distance = measured(i, j)
    order = np.lexsort([j, distance, i])
    best = order[np.searchsorted(i, np.arange(len(v)))]
    return j[best].astype(np.int32), distance[best]


def sums_of_clusters(batches: Batches, centroids: np.ndarray, basis: np.ndarray) -> Batches:
    """Sums of the vectors assigned to each centroid, then their number, as far as one task sees them."""
    k, width = centroids.shape
    total = np.zeros((k, width + 1), np.int64)
    for batch in batches:
        if batch.num_rows:
            v = matrix(batch, "v", width).astype(np.int64)
            cluster, _ = nearest(v, matrix(batch, "rotated", basis.shape[1] + 1), centroids, basis)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            total[found] += np.add.reduceat(np.column_stack([v, np.ones(len(v), np.int64)])[order], first)
    yield pa.record_batch({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})


def assigned(batches: Batches, centroids: np.ndarray, basis: np.ndarray) -> Batches:
    for batch in batches:
        if batch.num_rows:
            cluster, distance = nearest(matrix(batch, "v", centroids.shape[1]), matrix(batch, "rotated", basis.shape[1] + 1), centroids, basis)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster), "distance": pa.array(distance)})


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Group vectors around `k` centroids, exactly and alike on every run.

    vectors: vec_id and v, as whole_vectors gives them.  The first centroids are the vectors whose
    `seed`:vec_id has the smallest SHA-256; equal ids go by their vectors, and a null id comes last.  With
    fewer than `k` vectors, each is a centroid.  Every round assigns all vectors to their nearest centroid,
    the first of equally near ones, and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays.  The vectors are read once for each round, and the driver gets `k` sums.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (sums of the distances of its
    cluster and of all) and centroid_sha256 (of the centroid's components, joined by commas).
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = np.array([r["v"] for r in vectors.orderBy(draw.asc_nulls_last(), "v").limit(k).collect()], np.int64)
    columns = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], columns + ", cluster_inertia long, inertia long, centroid_sha256 string")
    width = centroids.shape[1]
    basis = rotation(vectors, width)
    ready = materialize(vectors.mapInArrow(partial(stored, basis=basis), "vec_id long, v array<int>, rotated array<double>"))
    on_all: Callable[..., DataFrame] = lambda function, schema: ready.mapInArrow(partial(function, centroids=centroids, basis=basis), schema)
    for _ in range(rounds):
        sums = np.zeros(len(centroids) * (width + 1), np.int64)
        for row in on_all(sums_of_clusters, "place long, value long").groupBy("place").agg(F.sum("value")).collect():
            sums[row[0]] = row[1]
        sums = sums.reshape(-1, width + 1)
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
    found = materialize(on_all(assigned, columns))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return found.select("*", of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
