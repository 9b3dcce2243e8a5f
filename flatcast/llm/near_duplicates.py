"""Find groups of documents with nearly the same words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.llm.batches import groups, with_columns_apart, with_row_key
from flatcast.llm.components import connected_components
from flatcast.llm.repeats import contains, repeated_hashes
from flatcast.llm.words import SECOND_BASE, WHITE_SPACE, mix, range_hashes, runs, split_words, stretches
from flatcast.session import broadcast_if_small, materialize

CHUNKS, CHUNK_SIZE = 8, 5
SIGNATURE = CHUNKS * CHUNK_SIZE
#: The places of a chunk that a bucket holds; the other two may differ.
HELD = list(combinations(range(CHUNK_SIZE), CHUNK_SIZE - 2))
#: With so many differences, some chunk has two at most.  Signatures of sets with a similarity of 0.8 differ in 8
#: of 40 places on average, in more than this once in 30 million pairs.
MOST_DIFFERENCES = 3 * CHUNKS - 1
#: Up to so many signatures of one bucket are compared with each other.
SMALL_BUCKET = 256
#: So many sets, or sets with so many shingles in all, are compared in one go.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: About so many sets of a large cluster go to all of its blocks.
GUIDES = 32

FACTORS = np.random.default_rng(7).integers(1 << 32, 1 << 63, SIGNATURE, np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of `size` words, or of all words if it has fewer."""
    words = split_words(texts, WHITE_SPACE, lower=True)
    hashes = runs(words.hashes, size)
    short = np.diff(words.first) < size
    whole = range_hashes(words.hashes, words.first[:-1], words.first[1:], SECOND_BASE)
    for i, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        yield whole[i:i + (end > start)] if short[i] else np.unique(hashes[start:end - size + 1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of 40 orders of all shingles, 16 bits of the first one in the set."""
    least = np.full(SIGNATURE, ~np.uint64(0))
    for i in range(0, len(shingles), 2000):
        np.minimum(least, (shingles[i:i + 2000, None] * FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """The buckets of each signature: one for each chunk and each two places in it that may differ.

    Two signatures that differ in up to MOST_DIFFERENCES places have a chunk in which they differ in
    two places at most, so they share a bucket.
    """
    rows = signatures.reshape(-1, CHUNKS, CHUNK_SIZE).astype(np.uint64)
    keys = np.empty((len(rows), CHUNKS, len(HELD)), np.uint64)
    for n, held in enumerate(HELD):
        packed = np.zeros(rows.shape[:2], np.uint64)
        for place in held:
            packed = (packed << np.uint64(16)) | rows[:, :, place]
        number = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(len(HELD)) + np.uint64(n + 1)
        keys[:, :, n] = mix(mix(packed) + number * np.uint64(0x9E3779B97F4A7C15))
    return keys.reshape(len(rows), CHUNKS * len(HELD))


def signatures_of(batch: pa.RecordBatch) -> np.ndarray:
    raw = b"".join(batch.column("signature").to_pylist())
    return np.frombuffer(raw, np.uint16).reshape(-1, SIGNATURE)


def bucket_links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Link the rows of a bucket that may be similar, with fewer links than rows.

    In a small bucket signatures are compared; in a large one all rows are linked.  Links lead to
    the first row of those that they join.
    """
    ids = rows["set_id"].to_numpy()
    if len(ids) > SMALL_BUCKET:
        return ids[1:], np.repeat(ids[:1], len(ids) - 1)
    found, left, table = [], np.arange(len(ids)), np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)
    while len(left) > 1:
        first, frontier, left = ids[left[0]], [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = (table[left] != table[at]).sum(axis=1) <= MOST_DIFFERENCES
            found += [(ids[x], first) for x in left[near]]
            frontier += left[near].tolist()
            left = left[~near]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def similar_links(known: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from all groups that similar pairs connect to the first of them.

    known: the group that each set is in already.  Pairs are compared on their full sets.
    """
    shingles, items = np.unique(np.concatenate(sets), return_inverse=True)
    sizes, left, found = np.array([len(s) for s in sets]), np.arange(len(known)), []
    numbers, own = np.split(items, np.cumsum(sizes)[:-1]), np.zeros(len(shingles), bool)

    while len(left) > 1:
        first, joined = int(known[left[0]]), known[left] == known[left[0]]
        frontier = left[joined].tolist()
        items, left = items[np.repeat(~joined, sizes[left])], left[~joined]
        while frontier and len(left):
            at = frontier.pop()
            own[numbers[at]] = True
            common = np.add.reduceat(own[items], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            own[numbers[at]] = False
            linked = 100 * common >= percent * (sizes[left] + sizes[at] - common)
            if linked.any():
                linked = np.isin(known[left], known[left[linked]])
                found += [(x, first) for x in np.unique(known[left[linked]]).tolist()]
                frontier += left[linked].tolist()
                items, left = items[np.repeat(~linked, sizes[left])], left[~linked]
    return found


def blocks_for(sets: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(sets / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def links_in_blocks(keyed: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Link the groups of similar texts that share a task.  placed: node (a _row), known (its group so far) and task."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "task"):
            found = [s for i, j in stretches(rows["text"].combine_chunks()) for s in shingle_sets(rows["text"][i:j].combine_chunks(), words)]
            pairs = similar_links(rows["known"].to_numpy(), found, percent)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])

    texts = keyed.select("_row", "text").join(placed.withColumnRenamed("node", "_row"), "_row")  # equal rows may repeat a set, which does no harm
    return texts.repartition("task").sortWithinPartitions("task", "_row").mapInArrow(confirm, "a long, b long")


def links_in_clusters(keyed: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Find links that connect all similar sets of each cluster, and give each set the first one it reaches.

    members: node, component (its cluster) and n_shingles.  A large cluster is cut into blocks.  A few of its
    sets are in every block and join what each block finds, so a cluster of near copies is one group
    after each text was compared in one place.  Only where a cluster is still in parts, the sets outside its
    largest part are compared with all others.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), blocks_for(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    large = broadcast_if_small(materialize(sizes.where("blocks > 1")))
    # The first set of all is among them, so most links lead to it at once.
    everywhere = (F.pmod(F.xxhash64(F.lit("guide"), "node"), F.col("sets")) < GUIDES) | (F.col("blocks").isNotNull() & (F.col("node") == F.col("component")))
    placed = members.join(large, "component", "left").select("node", "component", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.coalesce(block_of(F.col("blocks")), F.lit(0))))).alias("block"))
    linked = connected_components(links_in_blocks(
        keyed, placed.select("node", F.col("node").alias("known"), F.xxhash64("component", "block").alias("task")), words, percent))
    if large.isEmpty():
        return linked

    parts = members.join(large.select("component"), "component").join(linked.select("node", F.col("component").alias("found")), "node", "left")
    parts = materialize(parts.select("node", "component", "n_shingles", F.coalesce("found", "node").alias("known")))
    sizes = parts.groupBy("component", "known").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.groupBy("component").agg(F.max(F.struct("sets", "shingles", "known")).alias("main"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
    split = materialize(sizes.where("sets > main.sets").select(
        "component", F.col("main.known").alias("main"), blocks_for(F.col("main.sets"), F.col("main.shingles")).alias("main_blocks"),
        blocks_for(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("blocks")))
    if split.isEmpty():
        return linked
    in_main, blocks = F.col("known") == F.col("main"), F.col("blocks")
    placed = parts.join(broadcast_if_small(split), "component").withColumn(
        "block", F.when(in_main, blocks + block_of(F.col("main_blocks"))).otherwise(block_of(blocks)))
    placed = placed.select("node", "known", F.explode(F.transform(
        F.sequence(F.lit(0), F.when(in_main, blocks - 1).otherwise(blocks + F.col("main_blocks") - 1)),
        lambda other: F.xxhash64("component", F.least("block", other), F.greatest("block", other)))).alias("task"))
    merged = connected_components(links_in_blocks(keyed, placed, words, percent))
    if merged.isEmpty():
        return linked
    merged = merged.select(F.col("node").alias("part"), F.col("component").alias("whole"))
    single = merged.select("part", "part")  # parts of one set have no links yet
    return linked.union(single).distinct().join(
        broadcast_if_small(merged), F.col("component") == F.col("part"), "left").select("node", F.coalesce("whole", "component").alias("component"))


def near_duplicate_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group rows that links connect: pairs that share at least `percent` of their distinct shingles.

    docs: doc_id (an integer) and text.  A shingle is `words` consecutive words, without the case of A
    to Z; a shorter text is one shingle.  Texts without words have no shingles and no links.

    Documents with equal sets are one set from here on.  A multi-index join over 40 small minhash
    values finds all sets whose signatures differ in up to MOST_DIFFERENCES places;
    links inside the clusters that this gives are then confirmed on the full sets, in blocks of
    bounded size.

    Returns _row (as with_row_key gives it), doc_id, n_shingles and first: doc_id and _row of the
    group's row with the smallest doc_id, where null comes last.  Without shingles, first is null.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in stretches(batch.column("text")):
                sets = list(shingle_sets(batch.column("text")[i:j], words))
                both = [np.array([f(s) for s in sets], np.uint64) for f in (np.sum, lambda s: np.bitwise_xor.reduce(mix(s * FACTORS[0])))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], batch.column("_row")[i:j], pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(x.view(np.int64)) for x in both),
                     pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "_row", "n_shingles", "sum", "xor", "signature"])

    keyed = with_row_key(docs.select("doc_id", "text"), "_row", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(keyed.mapInArrow(sign, f"doc_id {kind}, _row long, n_shingles long, sum long, xor long, signature binary"))
    same = ["n_shingles", "sum", "xor"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("_row").alias("set_id"), F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("least"), F.first("signature").alias("signature"))
    sets = materialize(sets)

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield bucket_keys(signatures_of(batch)).ravel()

    shared = repeated_hashes(sets.select("signature"), keys_of)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = bucket_keys(signatures_of(batch))
            row, place = np.nonzero(contains(shared.value, keys.ravel()).reshape(keys.shape))
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, place].view(np.int64)), batch.column("set_id").take(at), batch.column("signature").take(at)],
                                             ["key", "set_id", "signature"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "key"):
            if len(rows) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in bucket_links(rows)], ["a", "b"])

    rows = sets.select("set_id", "signature").mapInArrow(buckets, "key long, set_id long, signature binary")
    clusters = connected_components(rows.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(link, "a long, b long"))

    members = clusters.join(sets.select(F.col("set_id").alias("node"), "n_shingles"), "node")
    linked = links_in_clusters(keyed, materialize(members), words, percent)
    grouped = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("least").alias("first"))
    found = grouped.join(least, "component").select(*same, "first")
    return signed.join(found, same, "left").select("_row", "doc_id", "n_shingles", "first")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents as near_duplicate_rows does.

    Returns doc_id, n_shingles and component_id (smallest doc_id of the group).  A null doc_id gets
    its group's component_id but never is one; if it is alone, that is null too.
    """
    rows = near_duplicate_rows(docs, words, percent)
    return rows.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


@with_columns_apart
def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group, with the smallest id that the group has.

    Rows are judged by their own text, also where they share an id or have none.  Texts without
    words are in no group and stay.
    """
    rows = near_duplicate_rows(docs, words, percent).where("first is not null")
    judged = rows.groupBy("_row").agg(F.max(F.col("_row") == F.col("first._row")).alias("stays"), F.count("*").alias("n"))
    judged = materialize(judged.where("not stays or n > 1").select("_row", "stays"))
    keyed = with_row_key(docs, "_row", "doc_id", "text")
    kept = keyed.join(judged.select("_row"), "_row", "left_anti").drop("_row")
    repeated = judged.where("stays").select("_row")
    if repeated.isEmpty():
        return kept
    # Each task hands on one of the equal rows that it has, so a row may be repeated any number of times.
    one = keyed.join(repeated, "_row", "left_semi").groupBy("_row").agg(F.first(F.struct(*(f"`{c}`" for c in docs.columns))).alias("row"))
    return kept.union(one.select("row.*"))
