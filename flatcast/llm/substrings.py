"""Remove passages that occur earlier in the corpus, to the word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatcast.llm.batches import extended, with_columns_apart, with_row_key
from flatcast.llm.repeats import bits_for, contains, repeated_hashes
from flatcast.llm.words import (SECOND_BASE, SEQUENCE_BASE, WHITE_SPACE, Words, mix, range_hashes, runs, split_words,
                                stretches)

ANCHOR_WORDS = 8
#: Text that a block takes, about; short words and windows take less.
BYTES_A_BLOCK = 32
FIRST_ID = -(1 << 63)
#: A task gathers so many windows before it looks for equal ones among them and hands them on.
GATHERED = 1 << 22
SPAN = "id long, _row long, start long, count long, again boolean"
BLOCK_COLUMNS = ["id", "_row", "start", "count", "again", "one", "two", "anchor", "shift", "windows"]


def blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of each text into blocks by their content: first window, count, anchor, its hash.

    Each window picks the short run of words in it with the smallest hash as its anchor.  Windows
    on end with one anchor form a block.  Equal passages are thus cut in the same places, wherever
    they stand.
    """
    n = len(words.hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    short = min(ANCHOR_WORDS, window)
    anchors = runs(words.hashes, short)
    low = (anchors & ~np.uint64(0xFFFFFFFF)) | np.arange(len(anchors), dtype=np.uint64)  # ties go to the first
    width, done = window - short + 1, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.arange(n) + window <= words.last[:n]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:n]
    change = np.ones(n + 1, bool)
    change[1:n] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    start, count = edges[:-1], np.diff(edges)
    kept = inside[start]
    start, count = start[kept], count[kept]
    return start, count, anchor[start], anchors[anchor[start]]


def first_of_each(keys: list[np.ndarray], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows with equal keys, the one that starts earliest, and all that start after it."""
    order = np.lexsort([starts, ids, *keys])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = (ids[order] > ids[leader]) | (starts[order] > starts[leader])
    return order[~later], order[later]


def starts_later(keys: list[str]) -> Column:
    """Whether another row with equal keys starts earlier.  Each task sends one row a key at most, so no key is hot."""
    return F.struct("id", "start") > F.min(F.struct("id", "start")).over(Window.partitionBy(*keys))


def merged(rows: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[np.ndarray]:
    """Join spans of one text that touch: their rows, starts and counts."""
    order = np.lexsort([start, rows])
    rows, start, count = rows[order], start[order], count[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (start[1:] != start[:-1] + count[:-1])
    at = np.flatnonzero(new)
    yield order[at]
    yield np.add.reduceat(count, at) if len(at) else count


def found_spans(ids: np.ndarray, rows: np.ndarray, start: np.ndarray, count: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Windows known to start earlier elsewhere, as rows that pass through the next steps; their keys spread them evenly."""
    at, count = merged(rows, start, count)
    if len(at):
        known = {"id": ids[at], "_row": rows[at], "start": start[at], "count": count, "again": np.ones(len(at), bool),
                 "one": mix(rows[at].view(np.uint64) + start[at].astype(np.uint64)).view(np.int64)}
        kinds = {"windows": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array(known[n]) if n in known else pa.nulls(len(at), kinds.get(n, pa.int64())) for n in names], names)


def distinct_windows(parts: list[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Of gathered windows, one of each that are equal, to be compared with other tasks', and the later ones as found."""
    if not parts:
        return
    one, two, ids, rows, start = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    first, later = first_of_each([one, two], ids, start)
    for i in range(0, len(first), 100_000):
        at = first[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([*(pa.array(x[at]) for x in (ids, rows, start)), pa.array(np.ones(len(at), np.int64)), pa.array(np.zeros(len(at), bool)),
                                          pa.array(one[at]), pa.array(two[at])], names)
    yield from found_spans(ids[later], rows[later], start[later], np.ones(len(later), np.int64), names)


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split blocks that have no earlier equal into windows, keyed by their hashes; pass the others on."""
    names, parts, gathered = ["id", "_row", "start", "count", "again", "one", "two"], [], 0
    for batch in batches:
        again = batch.column("again")
        yield from found_spans(*(batch.filter(again).column(c).to_numpy() for c in names[:4]), names)
        batch = batch.filter(pc.invert(again))
        if batch.num_rows:
            ids, rows, start, count, anchor, shift = (batch.column(c).to_numpy() for c in ("id", "_row", "start", "count", "anchor", "shift"))
            row = np.repeat(np.arange(len(ids)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            windows = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint32).astype(np.int64)
            parts.append([anchor[row], windows | (shift[row] - step) << 32, ids[row], rows[row], start[row] + step])
            gathered += len(row)
            if gathered >= GATHERED:
                yield from distinct_windows(parts, names)
                gathered = 0
    yield from distinct_windows(parts, names)


def distinct_blocks(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Of gathered blocks, one of each that are equal, to be compared with other tasks', and the later ones as found."""
    if not parts:
        return
    one, two, hashes, ids, rows, start, count, shift, windows = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    begin = np.cumsum(count) - count
    first, later = first_of_each([one, two], ids, start)
    for i in range(0, len(first), 50_000):
        at = first[i:i + 50_000]
        own = [windows[a:a + n].tobytes() for a, n in zip(begin[at].tolist(), count[at].tolist())]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x[at].astype(np.int64)) for x in (ids, rows, start, count)), pa.array(np.zeros(len(at), bool)),
             *(pa.array(x[at].view(np.int64)) for x in (one, two, hashes)), pa.array(shift[at].astype(np.int64)), pa.array(own, pa.binary())], BLOCK_COLUMNS)
    yield from found_spans(ids[later], rows[later], start[later], count[later], BLOCK_COLUMNS)


@with_columns_apart
def drop_repeated_passages(docs: DataFrame, window: int = 20, filter_bits: int | None = None) -> DataFrame:
    """Remove every word inside a run of `window` words that also starts earlier in the corpus.

    docs: doc_id (an integer; null comes first) and text.  Earlier means in a document with a smaller id, or
    in the same document further up.  Rows of one id with different texts are equally early at equal
    places.  Runs are judged on the texts as given.  Words are separated by ASCII white space and kept
    as they are; what stays is joined by single spaces.  A null text has no words and becomes empty.

    Each document is parsed into blocks, cut by content.  A block that equals an earlier one is a
    repeated factor; where factors end, blocks only partly agree, so windows are compared there one by one.
    Bloom filters keep blocks away from the shuffle whose anchor words occur only once.  Their size follows
    the texts', unless given.

    Returns docs with the new text and with n_words, n_removed and spans (first and last word, from 0
    and exclusive, of each removed stretch in turn), which replace columns of these names.
    """
    def anchors_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for i, j in stretches(batch.column("text")):
            yield blocks(split_words(batch.column("text")[i:j], WHITE_SPACE), window)[3]

    shared = repeated_hashes(docs.select("text"), anchors_of, filter_bits or bits_for(docs, BYTES_A_BLOCK))
    keyed = with_row_key(docs, "_row", "doc_id", "text")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in batches:
            ids = batch.column("id").to_numpy()
            rows = batch.column("_row").to_numpy()
            for i, j in stretches(batch.column("text")):
                words = split_words(batch.column("text")[i:j], WHITE_SPACE)
                start, count, anchor, hashes = blocks(words, window)
                kept = contains(shared.value, hashes)
                start, count, anchor, hashes = (x[kept] for x in (start, count, anchor, hashes))
                shape = ((anchor - start) * (window + 1) + count).astype(np.uint64)
                end = start + count + window - 1
                text = np.searchsorted(words.first, start, "right") - 1
                one, two = (mix(range_hashes(words.hashes, start, end, base) + shape) for base in (SEQUENCE_BASE, SECOND_BASE))
                # 32 bits of each window's hash: with its anchor's hash and place they identify it.
                windows = (runs(words.hashes, window) >> np.uint64(32)).astype(np.uint32)
                places = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                parts.append([one, two, hashes, ids[i:j][text], rows[i:j][text], start - words.first[text], count, anchor - start, windows[places]])
                gathered += len(places)
                if gathered >= GATHERED:
                    yield from distinct_blocks(parts)
                    gathered = 0
        yield from distinct_blocks(parts)

    texts = keyed.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"), "_row", "text")
    parsed = texts.mapInArrow(parse, f"{SPAN}, one long, two long, anchor long, shift long, windows binary")
    factored = parsed.withColumn("again", F.col("again") | starts_later(["one", "two"]))
    windows = factored.mapInArrow(single_windows, f"{SPAN}, one long, two long")
    spans = windows.withColumn("again", F.col("again") | starts_later(["one", "two"])).where("again").groupBy("_row").agg(F.collect_set(F.struct("start", "count")).alias("_spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed, removed = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                words, kept, end, cut = (text or "").encode().split(), [], 0, []
                for start, stop in sorted((x["start"], x["start"] + x["count"] + window - 1) for x in found or ()):
                    if cut and start <= cut[-1]:
                        cut[-1] = max(cut[-1], stop)
                    else:
                        cut += [start, stop]
                for start, stop in zip(cut[::2], cut[1::2]):
                    kept += words[end:start]
                    end = stop
                kept += words[end:]
                texts.append(b" ".join(kept).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                removed.append(cut)
            found = {"text": pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "spans": pa.array(removed, pa.list_(pa.int64()))}
            names = [n for n in batch.schema.names if n not in ("_row", "_spans")] + ["n_words", "n_removed", "spans"]
            yield pa.RecordBatch.from_arrays([found[n] if n in found else batch.column(n) for n in names], names)

    schema = extended(keyed.drop("_row"), "n_words long, n_removed long, spans array<long>")
    return keyed.join(spans, "_row", "left").mapInArrow(remove, schema)
