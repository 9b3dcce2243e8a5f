"""Raw sale batches: reading, header normalization and union by name.

Sale exports come as headered CSV files whose header layouts differ between
batch families (column order, spelling such as ``Flat Type``, an extra
``remaining_lease``).  Each batch is read on its own with a declared all-string
schema, its header names are normalized, and batches are stacked by column
name, never by position.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a raw sale batch after header normalization, in output order.
RAW_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease", "resale_price",
]

# The two batch families of the sale history, as tables in a data folder.
BATCH_TABLES = ("resale_early", "resale_recent")


def normalize_header(name: str) -> str:
    """Lower case, strip, spaces to underscores: ``' Flat Type'`` -> ``flat_type``."""
    return name.lower().strip().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_header`; values are untouched."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _header_names(spark: SparkSession, path: str, sep: str) -> list[str]:
    # Reads only the first line of the batch to learn its header layout.
    first = spark.read.option("header", False).option("sep", sep).option("escape", '"').csv(path).limit(1).collect()
    if not first:
        raise ValueError(f"batch {path} has no header line")
    return [("" if v is None else v) for v in first[0]]


def read_csv_batch(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """One headered CSV batch as all-string columns with normalized names.

    The schema is declared from the batch's own header line, every column a
    nullable string, so nothing is inferred or parsed.  Values are kept byte
    for byte (no white-space trimming); an empty field reads as NULL.  Quotes
    inside quoted text are doubled, and a backslash is an ordinary character.
    ``multi_line`` handles quoted fields with embedded line breaks at the cost
    of reading each file in one task.
    """
    names = _header_names(spark, path, sep)
    df = (spark.read.schema(string_schema(names))
          .option("header", True).option("sep", sep).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", multi_line).option("mode", "PERMISSIVE")
          .csv(path))
    return normalize_headers(df)


def read_table_batches(spark: SparkSession, data_dir: str,
                       tables: Sequence[str] = BATCH_TABLES) -> list[DataFrame]:
    """Raw batches stored as Parquet tables ``<data_dir>/<table>.parquet``."""
    return [normalize_headers(spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet")) for t in tables]


def stream_table_batches(spark: SparkSession, data_dir: str, tables: Sequence[str] = BATCH_TABLES, max_files_per_trigger: int = 1000) -> DataFrame:
    """The raw batch tables as one stream of text columns; files added later are picked up."""
    streams = []
    for table in tables:
        path = f"{data_dir.rstrip('/')}/{table}.parquet"
        # A stream's path must be a folder or a pattern; this pattern matches the table's own name only.
        streams.append(normalize_headers(spark.readStream.schema(spark.read.parquet(path).schema)
                                         .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path[:-1] + "[t]")))
    return union_batches(streams)


def read_batches(spark: SparkSession, inputs: Sequence[str]) -> list[DataFrame]:
    """Batches from a mix of CSV (``.csv`` files, folders or globs) and Parquet paths."""
    out = []
    for path in inputs:
        if path.rstrip("/").endswith(".parquet"):
            out.append(normalize_headers(spark.read.parquet(path)))
        else:
            out.append(read_csv_batch(spark, path))
    return out


def union_batches(batches: Sequence[DataFrame], columns: Sequence[str] | None = RAW_COLUMNS) -> DataFrame:
    """Bag union aligned by column name; a column absent from a batch is NULL.

    With ``columns`` the result has those columns first, in that order, and
    every column is a string; other columns follow.  Duplicates stay.
    """
    if not batches:
        raise ValueError("no batches to union")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    if columns is None:
        return stacked
    present = set(stacked.columns)
    head = [(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in columns]
    tail = [F.col(c) for c in stacked.columns if c not in set(columns)]
    return stacked.select(*head, *tail)
