"""Shuffle a corpus into shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_mb: int = 16) -> DataFrame:
    """Put rows in a random order that `seed` fixes, and deal them to shards whose counts differ by one at most.

    docs: doc_id and text (either may be null), and any other columns.  The first pass scatters
    rows over buckets by a seeded hash of id and text; there are so many that a bucket holds about
    `bucket_mb` MB of text.  The second shuffles each bucket in memory, by Fisher and Yates, and writes
    it.  Rows equal in id and text share a bucket.  The driver gets one count for each bucket.

    Writes Parquet to the new folder `path` in one subfolder for each shard, and returns it as a table
    with shard and slot (the row's place in its shard, from 0), which replace columns of these names.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shards, -(-total // (bucket_mb << 20)))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    before = spark.sparkContext.broadcast(np.cumsum(counts) - counts)

    def shuffle(rows: pa.Table) -> pa.Table:
        number = rows["bucket"][0].as_py()
        order = np.lexsort([rows[c].to_numpy() for c in ("tie", "hash")])  # the same whatever order rows arrive in
        rng = np.random.default_rng([seed, number])
        for i in range(len(order) - 1, 0, -1):
            j = rng.integers(i + 1)
            order[i], order[j] = order[j], order[i]
        place = pa.array(before.value[number] + np.arange(len(order)))
        return rows.select(["doc"]).take(pa.array(order)).append_column("place", place)

    # The row travels as one column, so that its own columns may have any names.
    keyed = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), bucket.alias("bucket"), F.xxhash64("doc_id", "text").alias("hash"), F.xxhash64(*_hashable(docs)).alias("tie"))
    schema = StructType([keyed.schema["doc"], StructField("place", LongType())])
    shuffled = keyed.groupBy("bucket").applyInArrow(shuffle, schema)
    dealt = shuffled.select("doc.*", F.expr(f"place div {shards}").alias("slot"), F.expr(f"int(place % {shards})").alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def _hashable(docs: DataFrame) -> list[str]:
    """Columns that Spark can hash: all but maps."""
    return [f"`{f.name}`" for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
