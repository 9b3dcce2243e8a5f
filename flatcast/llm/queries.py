"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.llm import centroids
from flatcast.llm.contamination import benchmark_matches, is_contaminated
from flatcast.llm.filter_audit import audit_filters
from flatcast.llm.line_dedup import drop_repeated_lines
from flatcast.llm.mixing import mix_by_source
from flatcast.llm.near_duplicates import near_duplicate_groups
from flatcast.llm.packing import pack_by_length
from flatcast.llm.quality import score_quality, train_quality_model
from flatcast.llm.sharding import write_shuffled_shards
from flatcast.llm.substrings import drop_repeated_passages
from flatcast.llm.token_store import read_token_store, write_token_store
from flatcast.llm.vector_search import largest_products, whole_vectors
from flatcast.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder of its own for one run, where all executors can write."""
    root = checkpoint_root(spark)
    return f"{root if ':' in root else 'file://' + root}/{kind}-{uuid.uuid4().hex}"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that ten documents or more repeat, dropped everywhere; a digest of what stays."""
    return drop_repeated_lines(table(spark, data_dir, "documents"), min_docs=10).select("doc_id", "n_lines", "n_dropped", text_digest())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    return largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words inside passages of 20 words or more that occur earlier, removed; a digest of what stays."""
    return drop_repeated_passages(table(spark, data_dir, "documents"), window=20).select("doc_id", "n_words", "n_removed", text_digest())


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token store and looked up in it again by key."""
    docs, path = table(spark, data_dir, "documents"), new_folder(spark, "tokens")
    write_token_store(docs, path, tokenizer_path(), end_id=2)
    return read_token_store(docs, path).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 40 shards, whose row counts differ by one at most."""
    shards = write_shuffled_shards(table(spark, data_dir, "documents"), new_folder(spark, "shards"), shards=40)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 80% common four-word shingles, and the one of each that stays."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which ones, and whether that is too much."""
    found = benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(0.05).alias("contaminated"), "longest_match")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into training sequences whose lengths are powers of two up to 2048."""
    packed = pack_by_length(table(spark, data_dir, "documents"), tokenizer_path(), end_id=1, longest=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """Whether a document belongs to the third whose labels no model learns from, so that it can be judged on them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out third."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that sources weighing 5, 2, 1 and so on share all words."""
    mixed = mix_by_source(table(spark, data_dir, "documents"), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters."""
    return centroids.cluster_vectors(centroids.whole_vectors(table(spark, data_dir, "embeddings"), width=64, scale=64), k=16, rounds=3)
