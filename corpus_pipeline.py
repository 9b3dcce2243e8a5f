"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with the columns
they came with; the last returns training sequences.  run() writes each stage's result as Parquet
before the next one reads it, so a lost executor never sets the work back by more than a stage.

A null text counts as empty everywhere, and a table without rows passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.llm.contamination import drop_contaminated
from flatcast.llm.line_dedup import drop_repeated_lines
from flatcast.llm.near_duplicates import drop_near_duplicates
from flatcast.llm.packing import pack_by_length
from flatcast.llm.quality import score_quality, train_quality_model
from flatcast.llm.queries import held_out, new_folder, table, tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the quality model finds likelier bad than good.

    Each row is judged by its own text, so repeated rows stay or go together.  Null and empty texts get the
    model's base rate, and without labels everything stays.
    """
    model = train_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten documents or more have in common, and count characters anew.

    Repeated rows count as documents of their own.  Blank lines stay, and so does a null text.
    """
    return drop_repeated_lines(docs, min_docs=10).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays.  Texts without words are no duplicates and all stay.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents of which benchmark passages cover a twentieth or more.

    Texts without words stay, and an empty benchmark removes nothing.
    """
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and cut them into sequences of up to 2048 ids.

    Every row is a document of its own; one without text is its end id.
    """
    return pack_by_length(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the training sequences."""
    folder, docs = new_folder(spark, "corpus"), table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
