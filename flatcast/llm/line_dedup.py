"""Remove lines that many documents repeat, such as menus, notices and license text."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.batches import extended, with_columns_apart, with_row_key
from flatcast.llm.repeats import contains, repeated_hashes
from flatcast.session import broadcast_if_small, materialize


def line_keys(text: str | None) -> list[bytes]:
    """Each line without white space at its ends and without the case of A to Z."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


@with_columns_apart
def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, filter_bits: int = 27) -> DataFrame:
    """Drop every line whose key occurs in at least `min_docs` documents; join the others by line feeds.

    docs needs doc_id and text.  Blank lines always stay.  With `keep_first`, the document with the
    smallest id (null first) keeps a repeated line where it first has it.  A null text counts as one
    empty line and stays null.  Repeated rows count as documents of their own.

    Two Bloom filters first tell which keys may occur in two documents.  Only those are shuffled,
    as 128-bit digests, and counted.  Returns docs with the new text and with n_lines and n_dropped,
    which replace columns of these names.
    """
    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for i in range(0, batch.num_rows, 500):
            keys = [digest(k)[:8] for t in batch.column("text")[i:i + 500].to_pylist() for k in set(line_keys(t)) if k]
            yield np.frombuffer(b"".join(keys), np.uint64)

    repeated = repeated_hashes(docs.select("text"), hashes_of, filter_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows, found = [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    keys = [digest(k) for k in set(line_keys(text)) if k]
                    rows += [row] * len(keys)
                    found += keys
                kept = np.flatnonzero(contains(repeated.value, np.frombuffer(b"".join(k[:8] for k in found), np.uint64)))
                at = pa.array(np.array(rows, np.int64)[kept])
                yield pa.RecordBatch.from_arrays([part.column("_row").take(at), part.column("doc_id").take(at), pa.array([found[i] for i in kept], pa.binary())],
                                                 ["_row", "doc_id", "line"])

    keyed = with_row_key(docs, "_row", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = keyed.select("_row", "doc_id", "text").mapInArrow(suspects, f"_row long, doc_id {kind}, line binary")
    # Rows equal in id and text have equal keys, so it does no harm that they share what is dropped.
    frequent = lines.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "_row")).alias("first")).where(F.col("n") >= min_docs)
    # As a rule they are few and go to all tasks, so that the documents with one very common line needn't meet in one.
    frequent = broadcast_if_small(materialize(frequent.select("line", F.col("first._row").alias("first"))))
    dropped = (lines.join(frequent, "line").groupBy("_row")
               .agg(F.collect_set(F.struct("line", (F.col("first") == F.col("_row")).alias("first"))).alias("_lines")))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("_lines").to_pylist()):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if found:
                    left = {x["line"]: int(keep_first and x["first"]) for x in found}
                    kept = []
                    for line, key in zip(lines, map(digest, line_keys(text))):
                        if left.get(key, 1) > 0:
                            kept.append(line)
                        if key in left:
                            left[key] = 0
                    text, lines = "\n".join(kept), kept
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(text)
            columns = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            names = [n for n in batch.schema.names if n not in ("_row", "_lines")] + ["n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([columns[n] if n in columns else batch.column(n) for n in names], names)

    schema = extended(keyed.drop("_row"), "n_lines long, n_dropped long")
    return keyed.join(dropped, "_row", "left").mapInArrow(drop, schema)
