"""What each text filter removes alone, after others, and on average over all orders."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Filters on a text alone, in the order of their bits; the last letter is the filter of copies.
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")
SUBSETS = 1 << len(LETTERS)
#: For each set of failed filters, a word with one bit for each subset of filters: whether the document survives it.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
#: Documents counted apart: all, those labelled good, those labelled toxic.
KINDS = 3
#: Parts that a task counts before it hands them on.
MOST_PARTS = 10_000


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails: short, repetitive, many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words), 100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]")]
    bits = F.lit(0)
    for place, failure in enumerate(fails):
        bits = bits + failure.cast("int") * (1 << place)
    return bits


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set.

    A carry-save adder turns three words of one weight into one of the same weight and one of twice it, so
    all bits are added up at once, and only a few words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        for word in words.tolist():
            counts += weight * (word >> np.arange(SUBSETS) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each part and kind that survive each subset, as far as one task sees them."""
    found: dict[str, np.ndarray] = {}

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array(found, pa.string()), "survivors": pa.array([c.ravel() for c in found.values()], pa.list_(pa.int64()))})

    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        failed, first, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("failed", "first", "good", "toxic"))
        # A first copy was counted as a copy too; it adds the subsets that it survives as a first one.
        words = np.where(first, SURVIVED[failed] & ~SURVIVED[failed | COPY], SURVIVED[failed | COPY])
        order = np.argsort(parts.indices.to_numpy(), kind="stable")
        cuts = np.flatnonzero(np.diff(parts.indices.to_numpy()[order])) + 1
        for rows_of_part in np.split(order, cuts) if len(order) else []:
            counts = found.setdefault(parts[int(rows_of_part[0])].as_py(), np.zeros((KINDS, SUBSETS), np.int64))
            for kind, chosen in enumerate((slice(None), good[rows_of_part], toxic[rows_of_part])):
                counts[kind] += bit_counts(words[rows_of_part][chosen])
        if len(found) > MOST_PARTS:
            yield rows()
            found.clear()
    if found:
        yield rows()


def every_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's counts for every step of every order of the filters."""
    orders = ["".join(o) for o in permutations(LETTERS)]
    filters = np.array([[LETTERS.index(x) for x in o] for o in orders])
    after = np.cumsum(1 << filters, axis=1)
    before, filters = (after - (1 << filters)).ravel(), filters.ravel()
    after, alone, everything = after.ravel(), 1 << filters, SUBSETS - 1
    for batch in batches:
        for part, survivors in zip(batch.column("part").to_pylist(), batch.column("survivors").to_pylist()):
            kept, good, toxic = np.array(survivors).reshape(KINDS, SUBSETS)
            removed = kept[before] - kept[after]
            yield pa.record_batch({
                "part": pa.array([part] * len(filters), pa.string()), "filter_order": pa.array(np.repeat(orders, len(LETTERS)).tolist()),
                "step": pa.array(np.tile(np.arange(1, len(LETTERS) + 1, dtype=np.int32), len(orders))),
                "kept": pa.array(kept[after]), "removed": pa.array(removed), "redundant": pa.array(kept[0] - kept[alone] - removed),
                "unique_fails": pa.array(kept[everything ^ alone] - kept[everything]), "good_lost": pa.array(good[before] - good[after]),
                "toxic_lost": pa.array(toxic[before] - toxic[after]), "shapley": pa.array(np.bincount(filters, removed)[filters].astype(np.int64))})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters to each source's documents in every order, and count what each step does.

    docs: doc_id, source and text (any may be null), and other columns, which are not read; labels: doc_id,
    quality and toxic.  A null text is empty, and a null source is the part named by the empty string.  A
    document without a label is neither good nor toxic; of several labels of an id, the largest counts.

    A text fails A with fewer than 50 words, B if fewer than 65% of its words are distinct, C if more than 5%
    of its characters are A-Z, D if it holds one of #$%&*|, and E if a smaller doc_id has the same text.  Of
    rows equal in id and text, one is the first and the others are copies; a null id is smaller than others.

    Each document becomes a word of 32 bits, one for each subset of the filters that it may survive.  How
    many documents survive each subset is all that the counts of any order need.

    Returns, per part, order and step: kept, removed, redundant (fail the step's filter, but were removed
    earlier), unique_fails (fail this filter only), good_lost and toxic_lost (removed here), and shapley (what
    the filter removes in all 120 orders together).
    """
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    judged = materialize(judged.join(known, "doc_id", "left").select("doc_id", "part", "failed", "digest", flag("good"), flag("toxic")))
    row = F.struct("doc_id", "part", "failed", "good", "toxic")
    firsts = judged.groupBy("digest").agg(F.min(row).alias("r")).select("r.part", "r.failed", "r.good", "r.toxic", F.lit(True).alias("first"))
    seen = judged.select("part", "failed", "good", "toxic", F.lit(False).alias("first")).union(firsts)
    counted = seen.mapInArrow(count_survivors, "part string, survivors array<long>").groupBy("part").agg(
        F.array(*(F.sum(F.col("survivors")[i]) for i in range(KINDS * SUBSETS))).alias("survivors"))
    return counted.mapInArrow(every_order, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                                           "good_lost long, toxic_lost long, shapley long")
