"""Token ids in raw binary files, with an index that finds a document's ids by its key.

A store is a folder with one payload and one index file for each shard, and a small table that
lists the shards.  Shards follow one another in document order.  A payload is the plain ids, two
or four bytes each.  An index is a minimal perfect hash: it gives each key a number of its own
below the number of keys, where the key's fingerprint and its place in the payload stand.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.batches import groups
from flatcast.llm.tokens import encoder
from flatcast.llm.words import mix, stretches

NULL_KEY = -(1 << 63)


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, with a fingerprint for each.

    Each level marks the slots that exactly one of its keys hashes to; the other keys go on to the
    next level.  A key's number is the count of marked slots before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            slots = cls.slots(left, len(levels), 2 * len(left))
            marks = np.bincount(slots, minlength=2 * len(left)) == 1
            levels.append(marks)
            left = left[~marks[slots]]
        index = cls(levels, np.zeros(len(keys), np.uint32))
        index.fingerprints[index.numbers(keys)] = cls.fingerprint(keys)
        return index

    @staticmethod
    def fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where no level marks it."""
        found = np.full(len(keys), -1)
        for level, marks in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            slots = self.slots(keys[left], level, len(marks))
            hit = marks[slots]
            found[left[hit]] = self.before[level] + self.ranks[level][slots[hit]]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key that was indexed, and -1 for (all but 1 in 2**32) other keys."""
        found = self.numbers(keys)
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == self.fingerprint(keys[known])
        return np.where(known, found, -1)


def as_keys(ids: pa.Array) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(NULL_KEY).to_numpy(zero_copy_only=False).view(np.uint64)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode documents, end each with `end_id`, and write them to a new store in ascending id order.

    docs: doc_id (an integer; null comes first) and text (null counts as empty).  Rows of one id are
    written in the order of their texts.  `path` is a folder that all executors reach.  A task that
    runs twice writes files of its own each time, and the store lists those of the run that counts.

    Returns the table of shards: first_id, last_id, name, n_docs, n_tokens, width (bytes an id).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        system.create_dir(folder, recursive=True)
        words, name = encoder(tokenizer_path), f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        kind = np.dtype("<u2" if max(words.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4")
        end = np.array([end_id], "<u4").tobytes()
        keys, sizes = [], []
        with system.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                for i, j in stretches(batch.column("text")):
                    ids = words.encode([t or "" for t in batch.column("text")[i:j].to_pylist()])
                    keys.append(as_keys(batch.column("doc_id")[i:j]))
                    sizes.append(np.array([len(x) // 4 + 1 for x in ids], np.int64))
                    out.write(np.frombuffer(b"".join(x + end for x in ids), "<u4").astype(kind).tobytes())
        if not keys:
            return
        keys, ends = np.concatenate(keys), np.cumsum(np.concatenate([[0], *sizes]))
        distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
        index = KeyIndex.build(distinct)
        places = np.zeros((len(distinct), 2), np.int64)
        places[index.numbers(distinct)] = np.stack([first, rows], axis=1)
        packed = io.BytesIO()
        np.savez(packed, fingerprints=index.fingerprints, places=places, ends=ends,
                 sizes=np.array([len(x) for x in index.levels]), marks=np.packbits(np.concatenate(index.levels)))
        with system.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(packed.getvalue())
        ids = keys.view(np.int64)
        yield pa.RecordBatch.from_pydict({"first_id": [int(ids[0])], "last_id": [int(ids[-1])], "name": [name], "n_docs": [len(ids)],
                                          "n_tokens": [int(ends[-1])], "width": [kind.itemsize]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(write, "first_id long, last_id long, name string, n_docs long, n_tokens long, width long")
    shards.write.parquet(f"{path}/shards")
    return docs.sparkSession.read.parquet(f"{path}/shards")


def read_token_store(keys: DataFrame, path: str) -> DataFrame:
    """Look up the ids of documents by key.

    keys: doc_id.  Keys that the store lacks give no row; a key that the store holds several times
    gives one row for each of its documents, however often it is asked for.  The table of shards (under
    100 bytes for each) goes to all tasks.

    Returns doc_id, start (ids of all documents of the store before it) and ids (little-endian
    unsigned 32-bit).
    """
    spark = keys.sparkSession
    shards = sorted(spark.read.parquet(f"{path}/shards").collect(), key=lambda s: (s.first_id, s.last_id))
    before = np.cumsum([0, *(s.n_tokens for s in shards)])
    shared = spark.sparkContext.broadcast((shards, before))
    schema = f"shard long, doc_id {keys.schema['doc_id'].dataType.simpleString()}"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([s.last_id for s in shared.value[0]], np.int64)
        for batch in batches:
            at = np.searchsorted(last, as_keys(batch.column("doc_id")).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column("doc_id")], ["shard", "doc_id"]).filter(pa.array(at < len(last)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        for asked in groups(batches, "shard"):
            shard = asked["shard"][0].as_py()
            about, base = shared.value[0][shard], int(shared.value[1][shard])
            with system.open_input_stream(f"{folder}/{about.name}.index") as file:
                held = np.load(io.BytesIO(file.read()))
            marks = np.unpackbits(held["marks"], count=int(held["sizes"].sum())).astype(bool)
            index = KeyIndex(np.split(marks, np.cumsum(held["sizes"])[:-1]), held["fingerprints"])
            ids = asked["doc_id"].combine_chunks()
            found = index.find(as_keys(ids))
            known = np.flatnonzero(found >= 0)
            first, count = held["places"][found[known]].T
            asker = np.repeat(known, count)
            row = np.repeat(first, count) + np.arange(len(asker)) - np.repeat(np.cumsum(count) - count, count)
            start, end = held["ends"][row], held["ends"][row + 1]
            with system.open_input_file(f"{folder}/{about.name}.ids") as payload:
                for i in range(0, len(row), 500):
                    some = [np.frombuffer(payload.read_at(int(b - a) * about.width, int(a) * about.width), f"<u{about.width}").astype("<u4").tobytes()
                            for a, b in zip(start[i:i + 500], end[i:i + 500])]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(asker[i:i + 500])), pa.array(base + start[i:i + 500]), pa.array(some, pa.binary())],
                                                     ["doc_id", "start", "ids"])

    located = keys.select("doc_id").distinct().mapInArrow(locate, schema)
    # The rows are small, but what is read for them isn't: with a number given, adaptive execution leaves the tasks apart.
    placed = located.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "doc_id")
    return placed.mapInArrow(read, f"doc_id {keys.schema['doc_id'].dataType.simpleString()}, start long, ids binary")
