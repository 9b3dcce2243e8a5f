"""Mixing by source: exact laws of the result, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from flatcast.llm.mixing import mix_by_source, source_targets

DOCS = "doc_id long, source string, text string, target string, p string"


def made_up_documents():
    sources = ["hot"] * 6 + ["a", "b", "B", "", None]
    return [(i, sources[i % len(sources)], "word " * (i * 37 % 90) + "\n x", "t", "p") for i in range(3000)]


def plain_targets(sizes, weights, most):
    """The rule as stated: share by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, excess = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while excess > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                excess, target[s] = excess + target[s] - most * sizes[s], most * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10}, {"a": 1, "b": 1000, "c": 3, "d": 5, None: 40}, {"a": 0, "b": 7}, {"x": 5, "": 1, "é": 2, "Z": 90}, {"a": 0}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    got = {r.source: r.target for r in found.collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))


def test_mixture_meets_its_targets(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, DOCS)
    rows = mix_by_source(frame.repartition(3)).collect()
    size = {i: len(text.split()) for i, _, text, *_ in docs}
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(docs)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        times = own[0].target / own[0].source_size
        assert own[0].source_size == sum(r.size for r in own)
        assert all(int(times) <= r.copies <= min(3, int(times) + 1) for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) < max(r.size for r in own)
    again = mix_by_source(frame.repartition(7, "source")).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}
    other = mix_by_source(frame, seed=9).collect()
    assert {r.doc_id: r.copies for r in other} != {r.doc_id: r.copies for r in rows}


def test_large_documents_are_taken_as_often_as_small_ones(spark):
    docs = spark.range(40000).select("id", F.when(F.col("id") % 2 == 0, "a").otherwise("b"), F.repeat(F.lit("w "), F.when(F.col("id") % 10 < 2, 40).otherwise(4))).toDF("doc_id", "source", "text")
    found = mix_by_source(docs, weights=(3, 2)).groupBy("source", "size").agg(F.avg("copies").alias("copies"), F.avg(F.col("target") / F.col("source_size")).alias("expected"))
    assert all(r.copies == pytest.approx(r.expected, abs=0.03) for r in found.collect())


def test_odd_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert mix_by_source(frame([])).collect() == []
    rows = mix_by_source(frame([(None, None, None), (1, "a", ""), (2, "a", "one two")] + [(3, "b", "x y z")] * 50)).collect()
    assert sorted((r.size, r.repeats) for r in rows) == [(0, 1), (0, 1), (2, 1), (3, 50)]
    assert {r.size: r.copies for r in rows if r.size} == {2: 3, 3: 49}  # a stops at three times its words, b takes the rest: 146 of 150
