"""Find benchmark passages in a training corpus, word for word, and remove documents that hold them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.batches import lists
from flatcast.llm.words import NOT_ALPHANUMERIC, Words, split_words, stretches
from flatcast.session import materialize

PLACE = ("longest_start", "longest_item", "item_start")
FOUND = ("n_words", "n_hit", "longest_match", *PLACE, "hits", "items")
UNKNOWN = 0xFFFFFFFF


class BenchmarkWords:
    """The words of benchmark items as small numbers, and every suffix that starts a window."""

    def __init__(self, ids: list[str | None], texts: list[str], window: int):
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        left = words.last - np.arange(len(codes))
        size = np.minimum(np.repeat(np.diff(words.first), np.diff(words.first)), window)
        starts = np.flatnonzero(left >= size)  # suffixes too short for a window of their item match nothing
        padded = np.concatenate([codes.astype(np.int64) + 1, np.zeros(window, np.int64)])
        rows = padded[starts[:, None] + np.arange(window)]
        inside = np.arange(window) < size[starts][:, None]
        owner = np.repeat(np.arange(len(ids)), np.diff(words.first))[starts]
        self.ids, self.window = ids, window
        # Equal windows are looked up once; `owners` lists the items of each.
        self.low, at, back = np.unique(as_keys(np.where(inside, rows, 0)), return_index=True, return_inverse=True)
        self.length = size[starts][at]
        self.short = np.flatnonzero(self.length < window)
        self.short_high = as_keys(np.where(inside, rows, 0xFFFFFFFF)[at[self.short]])
        order = np.lexsort((owner, back))
        self.owner, self.owners = owner[order], np.searchsorted(back[order], np.arange(len(self.low) + 1))
        self.shortest = int(size.min()) if len(size) else 0
        # All items with a zero after each, so that no match goes on into the next one.
        self.first = words.first + np.arange(len(words.first))
        spelled = np.zeros(len(codes) + len(ids), np.int64)
        spelled[np.arange(len(codes)) + np.repeat(np.arange(len(ids)), np.diff(words.first))] = codes + 1
        self.spelled, self.suffixes = spelled.astype(">u4"), suffix_array(spelled)
        self.raw = self.spelled.tobytes()

    def spell(self, hashes: np.ndarray) -> np.ndarray:
        """Words of a text as the items spell them."""
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[code] == hashes, code + 1, UNKNOWN).astype(">u4")

    def longest_match(self, part: np.ndarray, above: int) -> tuple[int, int, int] | None:
        """Length, start and place in `spelled` of the longest run of words that an item has too, if longer than `above`."""
        raw, start, best = part.tobytes(), 0, None
        while start + above < len(part):
            asked = raw[4 * start:4 * (start + above + 1)]
            at = bisect_left(self.suffixes, asked, key=lambda s: self.raw[4 * s:4 * s + len(asked)])
            place = int(self.suffixes[at]) if at < len(self.suffixes) else len(self.spelled)
            if self.raw[4 * place:4 * place + len(asked)] != asked:
                start += 1
                continue
            own, other = part[start:], self.spelled[place:place + len(part) - start]
            differs = np.flatnonzero(own[:len(other)] != other)
            above = int(differs[0]) if len(differs) else len(other)
            best = above, start, place
        return best


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, from ranks of prefixes that double in length."""
    rank, size, order = codes, 1, np.arange(len(codes))
    while len(codes):
        after = np.full(len(codes), -1)
        after[:-size] = rank[size:]
        order = np.lexsort((after, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
        rank = np.empty_like(order)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        size *= 2
        if new.all() or size >= len(codes):
            break
    return order


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort the same way."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def matched_windows(words: Words, bench: BenchmarkWords) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """The places of each benchmark window in the texts, its length, and the items that have it.

    The suffix array of the texts' words is sorted to the depth of one window and leaves out
    suffixes that can't start a match, as one of their next words is in no benchmark item.
    """
    n = len(words.hashes)
    if not n or not len(bench.low):
        return
    code = np.minimum(np.searchsorted(bench.vocabulary, words.hashes), len(bench.vocabulary) - 1)
    known = bench.vocabulary[code] == words.hashes
    stop = np.where(known, n, np.arange(n))  # becomes the end of the known words from each place on
    stop = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], words.last)
    suffixes = np.flatnonzero(stop - np.arange(n) >= bench.shortest)
    padded = np.concatenate([code + 1, np.zeros(bench.window, np.int64)])
    at = suffixes[:, None] + np.arange(bench.window)
    keys = as_keys(np.where(at < stop[suffixes][:, None], padded[at], 0))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    start, end = np.searchsorted(keys, bench.low, "left"), np.searchsorted(keys, bench.low, "right")
    end[bench.short] = np.searchsorted(keys, bench.short_high, "right")
    for window in np.flatnonzero(end > start):
        yield suffixes[start[window]:end[window]], int(bench.length[window]), bench.owner[bench.owners[window]:bench.owners[window + 1]]


def scan_texts(part: pa.RecordBatch, bench: BenchmarkWords) -> pa.RecordBatch:
    """Add the matches of one block of items to those that the rows have so far."""
    words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
    n, first = len(words.hashes), words.first
    items = [set(x or ()) for x in part.column("items").to_pylist()]
    steps = np.zeros(n + 1, np.int64)
    for text, spans in enumerate(part.column("hits").to_pylist()):
        for start, end in zip(spans[::2], spans[1::2]):
            steps[first[text] + start] += 1
            steps[first[text] + end] -= 1
    longest = part.column("longest_match").to_numpy().copy()
    place = [part.column(name).to_pylist() for name in PLACE]

    def note(text: int, length: int, *at) -> None:
        longest[text] = length
        for values, value in zip(place, at):
            values[text] = value

    for places, length, owners in matched_windows(words, bench):
        np.add.at(steps, places, 1)
        np.add.at(steps, places + length, -1)
        names = [bench.ids[i] for i in np.unique(owners) if bench.ids[i] is not None]
        texts, one = np.unique(np.searchsorted(first, places, "right") - 1, return_index=True)
        for text, at in zip(texts.tolist(), places[one].tolist()):
            items[text].update(names)
            if longest[text] < length < bench.window:  # a whole item
                note(text, length, at - int(first[text]), bench.ids[owners[0]], 0)
    hit = np.zeros(n + 2, bool)
    hit[1:-1] = np.cumsum(steps)[:n] > 0
    edges = np.zeros(n + 1, bool)
    edges[first] = True
    start = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edges[:-1]))
    end = np.flatnonzero(hit[1:-1] & (~hit[2:] | edges[1:])) + 1
    text = np.searchsorted(first, start, "right") - 1
    for t, i, j in zip(text.tolist(), start.tolist(), end.tolist()):
        above = max(int(longest[t]), bench.window - 1)
        if j - i > above and len(bench.low) and (best := bench.longest_match(bench.spell(words.hashes[i:j]), above)):
            item = int(np.searchsorted(bench.first, best[2], "right")) - 1
            note(t, best[0], i + best[1] - int(first[t]), bench.ids[item], best[2] - int(bench.first[item]))
    spans = np.stack([start - first[text], end - first[text]], axis=1).ravel().astype(np.int64)
    found = {"n_words": pa.array(np.diff(first), pa.int64()),
             "n_hit": pa.array(np.bincount(text, end - start, len(items)).astype(np.int64)),
             "longest_match": pa.array(longest),
             **{name: pa.array(values, part.schema.field(name).type) for name, values in zip(PLACE, place)},
             "hits": lists(spans, 2 * np.bincount(text, minlength=len(items))),
             "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays([found.get(n, c) for n, c in zip(part.schema.names, part.columns)], part.schema.names)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """Add to each document what it shares with benchmark items, word for word.

    docs needs text, benchmark item_id and text.  Words are runs of letters and digits, without
    case.  A match is `window` consecutive words of an item, or a whole shorter item; null and
    empty texts have no words and match nothing.  Items without an id match like others, but are not
    listed.  Items are broadcast in blocks of about `block_bytes` of text.  Further blocks, if there are any, each
    take one more pass over a written copy, so a benchmark of any size fits.

    Adds n_words, n_hit (words inside matches), longest_match (words on end that one item has too),
    longest_start (its first word in the document), longest_item and item_start (where the item has
    it), hits (start and end word of each stretch of matches, one after another) and items (ids as
    text, sorted); columns of these names are replaced.  Documents aren't shuffled.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    out = docs.drop(*FOUND).select("*", *(F.lit(0).cast("long").alias(c) for c in FOUND[:3]),
                                   *(F.lit(None).cast(kind).alias(c) for c, kind in zip(PLACE, ("long", "string", "long"))),
                                   F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        bench = BenchmarkWords([r.item_id for r in rows], [r.text for r in rows], window)
        shared = docs.sparkSession.sparkContext.broadcast(bench)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, j in stretches(batch.column("text")):
                    yield scan_texts(batch.slice(i, j - i), shared.value)

        out = (materialize(out) if block else out).mapInArrow(scan, out.schema)
    return out


def is_contaminated(share: float = 0.05):
    """Whether matches cover at least `share` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Keep the documents of which benchmark passages cover less than `share`."""
    return benchmark_matches(docs, benchmark, window).where(~is_contaminated(share)).select(*docs.columns)
