"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it; one key's rows may span batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if kept and kept[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*kept, batch.slice(start, end - start)])
            kept = []
        kept.append(batch.slice(cuts[-2]))
    if kept:
        yield pa.Table.from_batches(kept)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take `counts` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def with_row_key(docs: DataFrame, name: str, id_col: str, text_col: str) -> DataFrame:
    """Add a hash of id and text.  It tells rows apart even where ids are null or repeated."""
    return docs.withColumn(name, F.xxhash64(id_col, text_col))


def with_columns_apart(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on doc_id and text name its own columns freely, whatever else the documents hold.

    The other columns go through it under names of no meaning and get theirs back afterwards.  One that has
    the name of a column the operator adds is replaced by it.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        names = {c if c in ("doc_id", "text") else f"other column {i}": c for i, c in enumerate(docs.columns)}
        result = operator(docs.toDF(*names), *args, **kwargs)
        added = {c.lower() for c in result.columns if c not in names}
        kept = [c for c in result.columns if c not in names or names[c].lower() not in added]
        return result.select(*(f"`{c}`" for c in kept)).toDF(*(names.get(c, c) for c in kept))
    return run


def extended(df: DataFrame, columns: str) -> StructType:
    """The frame's schema with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
