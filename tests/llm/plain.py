"""The operators' results computed row by row in plain Python, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_lines(docs, min_docs=10):
    keys = {i: [line.encode().lower().strip(b" \t\n\v\f\r") for line in (t or "").split("\n")] for i, t in docs}
    found = Counter(k for own in keys.values() for k in set(own) if k)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [line for line, k in zip(lines, keys[i]) if found[k] < min_docs]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def nearest(vectors, k=5, every=50):
    import math
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores)}
    return out


def repeated_passages(docs, window=20):
    words = {i: (t or "").encode().split() for i, t in docs}
    seen, out = set(), {}
    for i in sorted(words):
        own, gone = words[i], set()
        for start in range(len(own) - window + 1):
            run = tuple(own[start:start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        kept = [w for n, w in enumerate(own) if n not in gone]
        out[i] = (len(own), len(gone), sha(b" ".join(kept).decode()))
    return out


def near_duplicates(docs, words=4, percent=80):
    sets = {}
    for i, t in docs:
        own = (t or "").encode().lower().split()
        sets[i] = {tuple(own[n:n + words]) for n in range(max(1, len(own) - words + 1))} if own else set()
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in sets.items():
        for j, common in Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def contamination(docs, items, window=13):
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    places = defaultdict(set)
    for item, text in items:
        own = split((text or "").encode().lower())
        size = min(window, len(own))
        for n in range(len(own) - size + 1 if own else 0):
            places[tuple(own[n:n + size])].add(str(item))
    sizes, out = {len(x) for x in places}, {}
    for i, t in docs:
        own, hit, found = split((t or "").encode().lower()), set(), set()
        for size in sizes:
            for n in range(len(own) - size + 1):
                if items_here := places.get(tuple(own[n:n + size])):
                    hit.update(range(n, n + size))
                    found |= items_here - {"None"}  # items without an id are not listed
        out[i] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
    return out


def token_ids(docs, tokenizer, end_id):
    """The ids of each document, with the end id."""
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in docs}


def crc(ids):
    return zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
