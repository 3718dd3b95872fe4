"""Read and validate visit files from health posts, each a CSV ``body`` with its own header."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradlewatch.functions import cells
from cradlewatch.functions.common import json_literal
from cradlewatch.operators.bounded import create_small_table
from cradlewatch.schema import REQUIRED_FIELDS
from cradlewatch.sources import csv_bodies
from cradlewatch.sources.filesystem import Folder
from cradlewatch.workspace import materialise

MISSING_FIELDS = "header lacks required fields"
TOO_MANY_FIELDS = "more fields than the header"
EMPTY_FILE = "file is empty"
HIDDEN_FILE = "name marks the file as hidden or unfinished"

_TASK_BYTES = 32 << 20
_OPEN_COST_BYTES = 8 << 10

# Paths that Spark's file readers ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read the text of a file, or of every file under a folder, as ``file_name`` and ``body``.

    Each file becomes one row, which scales to any number of uploads. For gigabyte-sized files use
    ``csv_files.read_csv``.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read many small files with ``read_bodies``, coalescing partitions based on data size.

    Spark assumes a 4 MB open cost per file, so each task and its output file would otherwise
    cover only a few uploads.
    """
    file_count, total_bytes = Folder(spark, path).extent()
    num_partitions = (total_bytes + file_count * _OPEN_COST_BYTES) // _TASK_BYTES
    return read_bodies(spark, path).coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def find_skipped_files(files: DataFrame, path: str) -> DataFrame:
    """Return ``file_name`` and ``reason`` for each empty or hidden file skipped under ``path``."""
    spark = files.sparkSession
    folder = Folder(spark, path)
    root, skipped_files = folder.qualified(), []
    loaded_paths = {
        unquote(row.file_name) for row in files.select("file_name").collect()
    }
    for file_path, size in folder.files(known=loaded_paths):
        if not size or _HIDDEN_PATH_PATTERN.search(file_path.removeprefix(root)):
            skipped_files.append((file_path, HIDDEN_FILE if size else EMPTY_FILE))
    return create_small_table(spark, skipped_files, "file_name string, reason string")


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the ``check_headers`` rows for files that fail validation, with a ``reason``."""
    return (
        check_headers(files)
        .filter("NOT accepted")
        .withColumn("reason", F.lit(MISSING_FIELDS))
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Report the missing required fields and the number of extra fields in each file's header."""
    required_fields = json_literal(REQUIRED_FIELDS, "array<string>")
    return csv_bodies.with_header(files, REQUIRED_FIELDS).select(
        *_file_columns(files),
        F.size("header").alias("n_columns"),
        F.size(
            F.filter("header", lambda name: ~F.array_contains(required_fields, name))
        ).alias("n_extra"),
        F.array_join(F.array_except(required_fields, "header"), ",").alias(
            "absent_fields"
        ),
        _header_is_complete().alias("accepted"),
    )


def parse_and_validate_records(
    files: DataFrame, *, keep_empty_files: bool = False
) -> DataFrame:
    """Parse files into records with file metadata, raw ``fields`` and a column per required field.

    ``accepted`` indicates whether the file's header has all required fields. ``refusal`` holds the
    rejection reason, or null if the record is valid.
    """
    header_mapping = {name: name for name in REQUIRED_FIELDS}
    required_columns = (
        (cells.identifier(name) if name == "babyid" else cells.text(name)).alias(name)
        for name in REQUIRED_FIELDS
    )
    rejection_reason = F.when(~_header_is_complete(), MISSING_FIELDS).when(
        F.size("fields") > F.size("header"), TOO_MANY_FIELDS
    )
    return csv_bodies.records(
        files, header_mapping, keep_empty_files=keep_empty_files
    ).select(
        *_file_columns(files),
        "record_no",
        *required_columns,
        _header_is_complete().alias("accepted"),
        rejection_reason.alias("refusal"),
        "fields",
    )


def materialise_records(validated_df: DataFrame) -> DataFrame:
    """Materialise validated records for reuse across outputs. Only rejected rows keep ``fields``."""
    rejected_fields = F.when(F.col("refusal").isNotNull(), F.col("fields"))
    return materialise(
        validated_df.withColumn("fields", rejected_fields), "parsed-uploads"
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_and_validate_records`` in the raw observations layout."""
    return validated_df.filter(F.col("refusal").isNull()).drop(
        "accepted", "refusal", "fields"
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return rows rejected by ``parse_and_validate_records`` with source, reason and raw fields."""
    rejected_df = validated_df.filter(
        F.col("refusal").isNotNull() & F.col("record_no").isNotNull()
    )
    return rejected_df.drop("accepted", *REQUIRED_FIELDS).withColumnRenamed(
        "refusal", "reason"
    )


def _header_is_complete() -> Column:
    return ~F.array_contains("positions", 0)


def _file_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]
