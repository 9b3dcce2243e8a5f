"""Table sinks.  Each write becomes the newest version of its path (see ``versions``), which replaces earlier ones.

All write in parallel unless asked otherwise.  ``single_file=True`` funnels the final result through one task;
use it only for small outputs such as metrics or reports.  Each returns the folder it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flatcast.sources.versions import new_version, newest


def _target(df: DataFrame, path: str, version: str | None, single_file: bool) -> tuple[DataFrameWriter, str]:
    return (df.coalesce(1) if single_file else df).write, f"{path.rstrip('/')}/{version or new_version()}"


def csv_format(writer):
    """Headered CSV; text is written as is, with quotes doubled inside quoted text."""
    return (writer.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_parquet(df: DataFrame, path: str, version: str | None = None, single_file: bool = False, partition_by: list[str] | None = None) -> str:
    writer, folder = _target(df, path, version, single_file)
    writer.partitionBy(*(partition_by or [])).parquet(folder)
    return folder


def write_csv(df: DataFrame, path: str, version: str | None = None, single_file: bool = False) -> str:
    writer, folder = _target(df, path, version, single_file)
    csv_format(writer).csv(folder)
    return folder


def write_json(df: DataFrame, path: str, version: str | None = None, single_file: bool = False) -> str:
    """JSON Lines, one object per row; NULL fields are written as ``null``."""
    writer, folder = _target(df, path, version, single_file)
    writer.option("ignoreNullFields", False).json(folder)
    return folder


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a Parquet output, or a plain Parquet table."""
    return spark.read.parquet(newest(spark, path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a CSV output, with its types inferred; for small reports."""
    return spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(newest(spark, path))
