"""Read input tables stored as ``<name>.parquet`` files or folders under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.schema import TABLE_SCHEMAS
from cradlewatch.session import apply_preferred_settings
from cradlewatch.sources.filesystem import Folder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from file footers."""
    return (
        apply_preferred_settings(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 5_000
) -> DataFrame:
    """Read an input table as a stream that ingests new files as they arrive.

    A backlog is processed ``files_per_batch`` files at a time, so an interruption loses little work.
    """
    reader = apply_preferred_settings(spark).readStream.schema(
        TABLE_SCHEMAS[table_name]
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_folder = Folder(spark, f"{data_dir}/{table_name}.parquet")
    if table_folder.exists():
        return reader.parquet(table_folder.path)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
