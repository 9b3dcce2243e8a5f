"""Cleaning raw sale batches into a typed sales table.

Every step is a column expression over the stacked batches, so cleaning is
one narrow, fully pipelined stage: no shuffle, no Python, and Parquet column
pruning reaches the scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatcast.functions.parsing import missing_to_null, parse_decimal, parse_month, parse_whole

# The typed sales table, in output order.
CLEAN_SCHEMA = T.StructType([
    T.StructField("month", T.DateType(), True),
    T.StructField("town", T.StringType(), True),
    T.StructField("flat_type", T.StringType(), True),
    T.StructField("block", T.StringType(), True),
    T.StructField("street_name", T.StringType(), True),
    T.StructField("storey_range", T.StringType(), True),
    T.StructField("floor_area_sqm", T.DoubleType(), True),
    T.StructField("flat_model", T.StringType(), True),
    T.StructField("lease_commence_date", T.IntegerType(), True),
    T.StructField("resale_price", T.DoubleType(), True),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Fields a sale must have to be kept.
REQUIRED_FIELDS = ["month", "resale_price", "town", "flat_type"]
# Raw text fields parsed as numbers.
NUMERIC_FIELDS = ["floor_area_sqm", "lease_commence_date", "resale_price"]
# Optional raw column that cleaning drops.
OPTIONAL_DROPPED = ["remaining_lease"]


def _raw(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def drop_optional(df: DataFrame, cols: Sequence[str] = OPTIONAL_DROPPED) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def typed_sales(raw: DataFrame) -> DataFrame:
    """Parse every raw field; keeps all rows (nothing is dropped yet).

    Text fields become NULL when missing and are otherwise kept byte for
    byte; month and numbers are parsed (NULL when unreadable).  A column
    absent from the input is all NULL.
    """
    return raw.select(
        parse_month(_raw(raw, "month")).alias("month"),
        missing_to_null(_raw(raw, "town")).alias("town"),
        missing_to_null(_raw(raw, "flat_type")).alias("flat_type"),
        missing_to_null(_raw(raw, "block")).alias("block"),
        missing_to_null(_raw(raw, "street_name")).alias("street_name"),
        missing_to_null(_raw(raw, "storey_range")).alias("storey_range"),
        parse_decimal(_raw(raw, "floor_area_sqm")).alias("floor_area_sqm"),
        missing_to_null(_raw(raw, "flat_model")).alias("flat_model"),
        parse_whole(_raw(raw, "lease_commence_date")).alias("lease_commence_date"),
        parse_decimal(_raw(raw, "resale_price")).alias("resale_price"),
    )


def project_columns(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``cols`` in that order, renaming those named in ``rename``."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows that meet a condition on parsed values, computing each value once.

    A plain filter on parsed columns is pushed below the parsing projection
    and parses the fields it tests again; here a generator emits one row for
    each row to keep and none for others, which the optimizer cannot move.
    Columns that nobody reads later are still pruned, down to the scan.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")).drop("_kept")


def keep_complete(typed: DataFrame, subset: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a NULL in any of ``subset``."""
    complete = F.lit(True)
    for c in subset:
        complete = complete & F.col(c).isNotNull()
    return keep_where(typed, complete)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw stacked batches to the typed sales table (repeats stay)."""
    return keep_complete(typed_sales(drop_optional(raw)))


def incomplete_counts(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, per unusable required field, plus ``any``.

    One pass with a single global aggregate; always five rows.
    """
    typed = typed_sales(raw)
    flags = [F.col(c).isNull() for c in REQUIRED_FIELDS]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    counts = typed.agg(
        *[F.count_if(flag).alias(name) for flag, name in zip(flags, REQUIRED_FIELDS)],
        F.count_if(any_flag).alias("any"),
    )
    names = REQUIRED_FIELDS + ["any"]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(n).cast("long").alias("rows")) for n in names
    ])).alias("r"))
    return stacked.select("r.field", "r.rows")


def month_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw month text with the date it names and its row count.

    Aggregates first and parses each distinct text once.
    """
    counts = raw.groupBy(F.col("month").alias("month_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("month_text", parse_month("month_text").alias("month"), "rows")


def numeric_parse_table(raw: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Each (field, distinct raw text) with the parsed number and its row count."""
    long_form = raw.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields
    ])).alias("r")).select("r.field", "r.text")
    counts = long_form.groupBy("field", "text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("field", "text", parse_decimal("text").alias("value"), "rows")


# Spark type names kept as they are by ``normalize_types``; others become text.
_KEPT_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType, T.BinaryType, T.NumericType)


def normalize_types(df: DataFrame) -> DataFrame:
    """Keep date, timestamp, string, binary and numeric columns; cast the rest to string."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _KEPT_TYPES):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)
