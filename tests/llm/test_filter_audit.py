"""The filter audit against filters applied one after the other, on rows made up for the test."""

import random
from itertools import permutations

import numpy as np

from flatcast.llm.filter_audit import audit_filters, bit_counts


def fails(letter, row, docs):
    text = row[2] or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": any((other[2] or "") == text and other[0] < row[0] for other in docs)}[letter]


def plain_audit(docs, good, toxic):
    failed = {row[0]: {x for x in "ABCDE" if fails(x, row, docs)} for row in docs}
    out, total = {}, {}
    for part in {row[1] or "" for row in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [row[0] for row in docs if (row[1] or "") == part]
            everyone = list(left)
            for step, x in enumerate(order, 1):
                removed = [i for i in left if x in failed[i]]
                left = [i for i in left if x not in failed[i]]
                out[part, order, step] = [len(left), len(removed), sum(x in failed[i] for i in everyone) - len(removed), sum(failed[i] == {x} for i in everyone),
                                          len(good & set(removed)), len(toxic & set(removed))]
                total[part, x] = total.get((part, x), 0) + len(removed)
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Aa", "BB", "cé", "d", "e$", "f", "g"][:rng.randrange(2, 8)]) + str(rng.randrange(300)) for _ in range(rng.choice([0, 30, 49, 50, 80]))) for _ in range(60)]
    docs = [(i, rng.choice(["web", "books", "", None]), rng.choice([None, "", "a\tb\n", *texts, *texts[:3] * 9]), "x", 7) for i in range(300)]
    labels = [(i, rng.randrange(2), rng.randrange(2), 1) for i in range(0, 400, 2)]
    found = audit_filters(spark.createDataFrame(docs, "doc_id long, source string, text string, part string, failed int").repartition(4),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part int"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got == plain_audit(docs, {i for i, q, *_ in labels if q}, {i for i, _, t, _ in labels if t})
    assert len(got) == 3 * 600


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert audit_filters(frame([]), labels).count() == 0
    rows = frame([(1, "a", "same text")] * 3 + [(None, "a", "same text"), (None, "a", None)])
    last = audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed, last.good_lost, last.toxic_lost) == (2, 3, 3, 3)  # the row without an id is the first of the four equal texts


def test_bit_counts():
    words = np.random.default_rng(0).integers(0, 1 << 32, 1001, np.uint64).astype(np.uint32)
    for n in (0, 1, 2, 3, 4, 1001):
        assert bit_counts(words[:n]).tolist() == [int((words[:n] >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]
