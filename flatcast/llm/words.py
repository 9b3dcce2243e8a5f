"""Words of many texts at once: their places and 64-bit hashes, computed on raw UTF-8 bytes.

The functions run inside tasks, on the string columns of Arrow batches, and work on stretches of
a few hundred kilobytes, so that their arrays stay in the processor's cache and memory stays
bounded for any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STRETCH_BYTES = 1 << 18
WORD_BASE, SEQUENCE_BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes outside words of letters and digits: all of ASCII but 0-9 and a-z, for text in lower case.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isdigit() and not "a" <= chr(b) <= "z" for b in range(256)])
LOWER_CASE = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of several texts: those of text i are first[i] to first[i + 1]."""
    first: np.ndarray
    hashes: np.ndarray

    @property
    def last(self) -> np.ndarray:
        """For each word, the end of its text's words."""
        return np.repeat(self.first[1:], np.diff(self.first))


def offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and the bytes of a string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], raw[ends[0]:ends[-1]]


def stretches(texts: pa.Array, most: int = STRETCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into ranges of about `most` bytes; a longer text stands alone."""
    ends, _ = offsets(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
        yield i, min(j, len(texts))
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for many ranges, from one running sum."""
    if base not in _powers or len(_powers[base][0]) <= len(values):
        size = max(len(values) + 1, 1 << 18)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            both.append(np.cumprod(row))
        _powers[base] = both[0], both[1]
    up, down = _powers[base]
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def split_words(texts: pa.Array, between: np.ndarray, lower: bool = False) -> Words:
    """The words of each text: longest runs of bytes that `between` doesn't mark."""
    ends, raw = offsets(texts)
    if lower:
        raw = LOWER_CASE[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~between[raw]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = ends[(ends > 0) & (ends < len(raw))]
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = range_hashes(raw.astype(np.uint64) + np.uint64(1), start, end, WORD_BASE)
    return Words(np.searchsorted(start, ends), hashes)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each `length` consecutive words, wherever they start."""
    n = max(0, len(hashes) - length + 1)
    return range_hashes(hashes, np.arange(n), np.arange(n) + length, SEQUENCE_BASE)
