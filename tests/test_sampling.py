"""Seeded draws and weighted choice: exact probabilities, partition independence, hot choices."""

import math

from pyspark.sql import functions as F

from flatcast.functions import draws
from flatcast.operators.requests import sample_with_replacement


def _within(count, n, p, sds=4.0):
    return abs(count - n * p) <= sds * math.sqrt(n * p * (1 - p)) + 1


def test_sample_with_replacement_counts_copies(spark):
    # One row repeated to a third of the table, plus distinct rows.
    rows = [("hot", 1.0)] * 100 + [(f"r{i}", float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "town string, price double")
    n = 6000
    out = sample_with_replacement(df, n, seed=3)
    assert out.count() == n
    assert [r.draw for r in out.select("draw").orderBy("draw").collect()] == list(range(n))
    hot = out.where(F.col("town") == "hot").count()
    assert _within(hot, n, 100 / 300)
    again = sample_with_replacement(df.repartition(4), n, seed=3)
    assert out.exceptAll(again).count() == 0


def test_uniform_is_inside_unit_interval(spark):
    u = spark.range(50000).select(draws.uniform(42, "x", "id").alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 < stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.01
