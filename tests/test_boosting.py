"""Boosted trees: the splits of an exhaustive search, whatever the partitioning."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from flatcast.operators.boosting import LEAF, BoostedTrees, bundles, nodes_of, sums_of

NAMES = ["a", "b", "c"]


def table(spark, n):
    """Made-up rows with a value that depends on all three columns."""
    a, b, c = F.col("id") % 23, (F.col("id") * 7919) % 101, F.xxhash64("id") % 1000
    rows = spark.range(n).select(a.cast("double").alias("a"), b.cast("double").alias("b"), c.cast("double").alias("c"))
    return VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows.withColumn("label", F.round(F.col("a") * 3 + F.col("b") * F.col("c") / 100, 2)))


def fitted(rows, **settings):
    return BoostedTrees(labelCol="label", seed=1, stepSize=0.1, **settings).fit(rows)


def exhaustive(x, y, depth):
    """Predictions of the regression tree that tries every split of every node."""
    best = (1e-9, None)
    for f in range(x.shape[1] if depth else 0):
        for v in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= v
            gain = y.var() * len(y) - y[left].var() * left.sum() - y[~left].var() * (~left).sum()
            best = max(best, (gain, (f, v)), key=lambda g: g[0])
    result = np.full(len(y), y.mean())
    if best[1]:
        left = x[:, best[1][0]] <= best[1][1]
        result[left], result[~left] = exhaustive(x[left], y[left], depth - 1), exhaustive(x[~left], y[~left], depth - 1)
    return result


def test_trees_equal_an_exhaustive_search(spark):
    rows = table(spark, 200)
    found = fitted(rows, maxIter=3, maxDepth=3, maxBins=256).transform(rows).select(*NAMES, "label", "prediction").toPandas().to_numpy()
    x, y = found[:, :3], found[:, 3]
    expected = exhaustive(x, y, 3)
    for _ in range(2):
        expected = expected + 0.1 * exhaustive(x, 2 * (y - expected), 3)
    assert np.allclose(found[:, 4], expected, rtol=1e-6)


def test_partitioning_does_not_change_the_model(spark):
    rows = table(spark, 40_000)
    one, other = (fitted(rows.repartition(n), maxIter=4, maxDepth=5, maxBins=64) for n in (1, 7))
    both = other.setPredictionCol("other").transform(one.transform(rows))
    assert both.where(F.col("prediction") != F.col("other")).count() == 0


def test_equal_values_make_a_single_leaf(spark):
    rows = table(spark, 50).withColumn("label", F.lit(7.0))
    model = fitted(rows, maxIter=2, maxDepth=4)
    assert model.totalNumNodes == 2 and {r.prediction for r in model.transform(rows).collect()} == {7.0}


def test_rows_reach_the_nodes_of_a_plain_walk():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 60, (4, 500)).astype(np.uint8)
    levels = [(rng.integers(0, 4, 1 << d), np.where(rng.random(1 << d) < 0.2, LEAF, rng.integers(0, 59, 1 << d)).astype(np.uint8)) for d in range(10)]
    for depth in range(11):
        expected = []
        for row in bins.T:
            node = 0
            for feature, cut in levels[:depth]:
                node = 2 * node + int(row[feature[node]] > cut[node])
            expected.append(node)
        assert nodes_of(bins, levels[:depth]).tolist() == expected


def test_sums_of_bundled_features_equal_those_of_single_features():
    rng = np.random.default_rng(4)
    widths = [5, 64, 3, 12, 200]
    assert sorted(map(sorted, bundles(widths, 1000))) == [[0, 4], [1, 3], [2]] and len(bundles(widths, 1)) == 5
    blocks = [(np.stack([rng.integers(0, w, n) for w in widths]).astype(np.uint8), rng.integers(-99, 99, n).astype(float)) for n in (700, 300)]
    levels = [(np.array([1]), np.array([30], np.uint8)), (np.array([0, 3]), np.array([2, LEAF], np.uint8))]
    for known, side in (([], np.zeros(1, np.int64)), (levels, np.array([1, 2]))):
        (total, rows), = sums_of(known, side, 2.0, widths)(iter(blocks))
        expected = np.zeros((2, len(widths), len(side), max(widths)))
        for bins, rest in blocks:
            for row, value, node in zip(bins.T, rest, nodes_of(bins, known)):
                if not known or node % 2 == side[node // 2]:
                    expected[:, range(len(widths)), node // 2, row] += [[2 * value], [1]]
        assert (total == expected[0].reshape(total.shape)).all() and (rows == expected[1].reshape(rows.shape)).all()
    assert list(sums_of(levels, side, 2.0, widths)(iter([]))) == []
