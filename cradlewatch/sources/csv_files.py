"""Lossless reading and writing of UTF-8 CSV files with headers and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain line breaks, so each file is read by a single task. A header mismatch
# between files raises an error instead of mapping columns by position.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings."""
    return spark.read.options(**_READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory in parallel. Nulls become empty fields."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` with the given schema."""
    return spark.read.options(**_READ_OPTIONS, lineSep="\n").csv(path, schema=schema)


def write_summary_csv(
    summary: DataFrame, path: str, sort_col: str, columns: Sequence[str]
) -> None:
    """Write a small table, such as one with a row per model, as a single sorted CSV file."""
    write_csv(
        summary.repartition(1).sortWithinPartitions(sort_col).select(*columns), path
    )
