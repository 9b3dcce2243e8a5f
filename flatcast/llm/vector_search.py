"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatcast.session import materialize

#: Queries and vectors that are multiplied in one go.
BLOCK = 1024
LISTS = 2
#: Components of queries that are broadcast at once (16 MB), and of vectors for each task.
QUERY_COMPONENTS = 1 << 21
TASK_COMPONENTS = 1 << 23
#: Squared lengths stay below this, so that every score fits 64 bits, also times LISTS.
LARGEST = 1 << 62


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and v, each component times `scale`, rounded down.

    Leaves out vectors that are null or hold a null, NaN or infinite component.  Fails on vectors so
    long that a score could exceed 64 bits; a smaller `scale` makes room for them.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    above = lambda x: F.abs(x.cast("double") * scale) + 1  # rounding down can add up to 1
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + above(x) * above(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    too_long = F.raise_error(F.concat(F.lit("scores of this vector could exceed 64 bits: "), F.col("vec_id").cast("string")))
    return vectors.where(usable).select("vec_id", F.when(usable & (length >= float(LARGEST)), too_long).otherwise(whole).alias("v"))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in floating point where that loses nothing, as it is faster."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width and float(np.abs(a).max()) * float(np.abs(b).max()) * width < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Each list's share of the scores of all pairs; a list is one range of the components."""
    part = max(1, -(-queries.shape[1] // LISTS))
    return np.stack([inner_products(queries[:, i * part:(i + 1) * part], vectors[:, i * part:(i + 1) * part]) for i in range(LISTS)])


def blocks(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Partial scores of a task's vectors with all queries, block by block: which queries, ids, scores."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(i, BLOCK)
            ids, vectors = rows.column("set_id").to_numpy(), matrix(rows.column("v"))
            for j in range(0, len(queries), BLOCK):
                yield slice(j, j + BLOCK), ids, partial_scores(queries[j:j + BLOCK], vectors)


def scored(query: np.ndarray, found: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query, found, score)], ["query", "found", "score"])


def leading_sets(each: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """For each query of a part that fits a broadcast, the k + 1 sets with the largest scores, itself included."""
    context, schema = each.sparkSession.sparkContext, "query long, found long, score long"
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    part = each.toArrow().sort_by("set_id")
    names = part["set_id"].to_numpy()
    sent = context.broadcast((names, matrix(part["v"].combine_chunks())))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = sent.value
        # Of each list and query: partial score, full score and id of the task's best entries.
        top = np.full((3, LISTS, len(names), k + 1), -(1 << 63), np.int64)
        for at, ids, shares in blocks(batches, queries):
            full = np.broadcast_to(shares.sum(axis=0), shares.shape)
            rows = [np.concatenate([old, new], axis=2) for old, new in zip(top[:, :, at], (shares, full, np.broadcast_to(ids, shares.shape)))]
            leaders = np.argpartition(rows[0], -(k + 1), axis=2)[:, :, -(k + 1):]
            top[:, :, at] = [np.take_along_axis(x, leaders, axis=2) for x in rows]
        query = np.broadcast_to(names[None, :, None], top.shape[1:])
        real = (top[0] != -(1 << 63)) & (top[2] != query)
        yield scored(query[real], top[2][real], top[1][real])

    gathered = sets.select("set_id", "v").mapInArrow(best, schema).distinct()
    kth = (gathered.withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k).select("query", "score")).toArrow()
    cutoffs = np.full(len(names), -LARGEST, np.int64)  # with fewer others than k, all count
    cutoffs[np.searchsorted(names, kth["query"].to_numpy())] = kth["score"].to_numpy()
    limits = context.broadcast(cutoffs)

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = sent.value
        for at, ids, shares in blocks(batches, queries):
            cutoff = limits.value[at]
            row, column = np.nonzero((shares >= -(-cutoff // LISTS)[:, None]).any(axis=0))
            score = shares[:, row, column].sum(axis=0)
            enough = score >= cutoff[row]
            row, found, score = row[enough], ids[column[enough]], score[enough]
            order = np.lexsort([found, -score, row])
            row, found, score = row[order], found[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) <= k
            yield scored(names[at][row[kept]], found[kept], score[kept])

    entries = sets.select("set_id", "v").mapInArrow(sufficient, schema)
    leading = materialize(entries.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1).drop("n"))
    sent.unpersist()
    limits.unpersist()
    return leading


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the k vectors with the largest inner products, itself excepted; ties go to smaller ids.

    queries: vec_id, rows of `vectors`; vectors: vec_id and v, as whole_vectors gives them.  Rows without an
    id take no part; of several vectors of an id, the smallest counts.  Equal vectors are searched as one, of
    which the k + 1 smallest ids can count.

    Vectors stay in their tasks, and queries come to them in broadcast parts of bounded size.  A score is the
    sum of partial scores from `LISTS` lists.  First, the best entries of each task's lists are gathered; a
    query's k-th best score among them is a cutoff that its results reach.  An entry that reaches it has at
    least an equal share of it in some list, so next, only such entries are looked at.  Last, their
    remaining partial scores are added, and those that do reach the cutoff are ranked.

    Returns query_id, rank (from 1), vec_id and score, with fewer ranks if there are fewer vectors.
    """
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    vectors = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("v"))
    rows, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows * (width or 0) // TASK_COMPONENTS))
    sets = materialize(vectors.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                       .groupBy("v").agg(F.min("vec_id").alias("set_id"), F.sort_array(F.collect_list("vec_id")).alias("ids")).repartition(tasks, "set_id"))
    asked = materialize(vectors.join(queries.select("vec_id").distinct(), "vec_id").join(sets, "v").select(F.col("vec_id").alias("query_id"), F.col("set_id").alias("query")))
    each = materialize(sets.join(asked.select(F.col("query").alias("set_id")).distinct(), "set_id").select("set_id", "v"))
    parts = max(1, -(-each.count() * (width or 0) // QUERY_COMPONENTS))
    found = [leading_sets(each.where(F.pmod(F.xxhash64("set_id"), F.lit(parts)) == part), sets, k) for part in range(parts)]
    leading = reduce(DataFrame.union, found)
    members = leading.join(sets.select(F.col("set_id").alias("found"), "ids"), "found").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(members, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
