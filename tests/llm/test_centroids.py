"""Clustering against plain whole-number k-means, on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from flatcast.llm.centroids import cluster_vectors, whole_vectors

COLUMNS = "vec_id long, embedding array<double>"


def plain_clusters(rows, k, rounds, width):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, sum(x for o, x in found if o == c), sum(x for _, x in found), digest[c]) for (i, _), (c, d) in zip(kept, found)}


@pytest.mark.parametrize("spread", [0.2, 3.0, 1e5])
def test_clusters(spark, spread):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(9, 12)) * spread
    rows = [(i, (middle[i % 9] + rng.normal(size=12) * 0.3).tolist()) for i in range(700)]
    rows = [(i, rows[5][1]) if i % 3 == 0 else (i, v) for i, v in rows]  # a third are copies
    rows += [(700, None), (701, [1.0] * 11), (702, [None] * 12), (703, [float("nan")] * 12), (704, [float("inf")] * 12), (705, [])]
    found = cluster_vectors(whole_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), width=12))
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain_clusters(rows, 16, 3, 12)


def test_odd_rows(spark):
    whole = lambda rows: whole_vectors(spark.createDataFrame(rows, COLUMNS), width=2)
    assert cluster_vectors(whole([])).collect() == []
    few = [(1, [0.5, 0.1]), (1, [0.5, 0.1]), (None, [9.0, -9.0])]
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(whole(few)).collect()) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(Exception, match="could exceed 64 bits: 7"):
        whole([(7, [1e9, 0.0])]).collect()
