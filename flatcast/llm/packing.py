"""Pack tokenized documents into training sequences that never cross documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.tokens import encoder
from flatcast.llm.words import stretches


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Split a length into powers of two, the largest first, none above `longest`."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_by_length(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut each document's ids into pieces whose lengths are powers of two, each a full sequence.

    docs: doc_id and text; a null text counts as empty, and repeated ids or rows stay separate
    documents.  Each document's ids end with `end_id`.  Every sequence holds one piece and no
    padding, so equal lengths can be batched together: the rows come in buckets of one length each,
    and adaptive execution spreads a large bucket over many tasks.

    Returns doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens (with the end id), sequence_id and offset (in the sequence,
    always 0).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i, j in stretches(batch.column("text")):
                part = batch.slice(i, j - i)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows: dict[str, list] = {k: [] for k in ("row", "start", "length", "ids", "doc_tokens")}
                for row, ids in enumerate(encoder(tokenizer_path).encode(texts)):
                    ids, start = ids + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        for name, value in zip(rows, (row, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4)):
                            rows[name].append(value)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows["row"])), *(pa.array(rows[k], pa.int64()) for k in ("start", "length")),
                     pa.array(rows["ids"], pa.binary()), pa.array(rows["doc_tokens"], pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    pieces = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.hint("rebalance", "length").sortWithinPartitions("length")
