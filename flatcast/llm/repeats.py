"""Find which hashes occur at least twice in a table, without shuffling them.

Every task keeps two Bloom filters: hashes seen once and hashes seen again.  Merging two tasks'
filters keeps what either saw twice and what both saw once, so no repeated hash is ever missed.
Some others pass too; what follows must confirm the matches exactly.  Over more data more of them
pass a filter of the same size, so :func:`bits_for` gives a size that suits the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_WORDS = 1 << 13
LEAST_BITS, MOST_BITS = 27, 30
#: Parts of the filters that leave a task together, up to 8 MB.
PARTS_AT_ONCE = 64


def _places(hashes: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for shift in (0, 29):
        at = (hashes >> np.uint64(shift)) & np.uint64(size * 64 - 1)
        yield (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    found = np.ones(len(hashes), bool)
    for word, bit in _places(hashes, len(bits)):
        found &= (bits[word] & bit) != 0
    return found


def _put(bits: np.ndarray, hashes: np.ndarray) -> None:
    for word, bit in _places(hashes, len(bits)):
        np.bitwise_or.at(bits, word, bit)


def bits_for(docs: DataFrame, bytes_a_hash: int) -> int:
    """The filter_bits that leave 8 bits or more for each hash, one hash coming from so many bytes of text; 30 (128 MB) at most."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(max((8 * size // bytes_a_hash).bit_length(), LEAST_BITS), MOST_BITS)


def repeated_hashes(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                    filter_bits: int = LEAST_BITS) -> Broadcast:
    """Broadcast a filter of 2**filter_bits bits (16 MB by default) with all hashes that occur twice in `df`."""
    spark, size = df.sparkSession, 1 << (filter_bits - 6)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        for batch in batches:
            for hashes in hashes_of(batch):
                hashes = np.sort(hashes)
                again = np.zeros(len(hashes), bool)
                again[1:] = hashes[1:] == hashes[:-1]
                _put(twice, hashes[again])
                hashes = hashes[~again]
                _put(twice, hashes[contains(once, hashes)])
                _put(once, hashes)
        rows = []
        for part in range(0, size, PART_WORDS):
            one, two = once[part:part + PART_WORDS], twice[part:part + PART_WORDS]
            if one.any():
                rows.append({"part": part, **{k: pa.compress(x.tobytes(), codec="zstd", asbytes=True) for k, x in (("once", one), ("twice", two))}})
            if len(rows) == PARTS_AT_ONCE or rows and part + PART_WORDS >= size:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, twice = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                one, two = (np.frombuffer(pa.decompress(row[k], PART_WORDS * 8, codec="zstd"), np.uint64) for k in ("once", "twice"))
                if row["part"] != part:
                    if part is not None:
                        yield pa.RecordBatch.from_pydict({"part": [part], "twice": [twice.tobytes()]})
                    part, once, twice = row["part"], one.copy(), two.copy()
                else:
                    twice |= two | (once & one)
                    once |= one
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "twice": [twice.tobytes()]})

    noted = df.mapInArrow(note, "part long, once binary, twice binary")
    merged = noted.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, twice binary")
    bits = np.zeros(size, np.uint64)
    for row in merged.where(F.length("twice") > 0).toLocalIterator():
        bits[row["part"]:row["part"] + PART_WORDS] = np.frombuffer(row["twice"], np.uint64)
    return spark.sparkContext.broadcast(bits)
