"""Jobs that import published reference files and export records for other tools."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.operators.cleaning import nullify_missing_tokens
from cradlewatch.schema import REQUIRED_FIELDS, require_fields
from cradlewatch.sources import editions
from cradlewatch.sources.csv_files import read_written_csv, write_csv
from cradlewatch.sources.locations import read_records
from cradlewatch.sources.runs import publishing
from cradlewatch.workspace import write_table


def select_export_columns(records: DataFrame) -> DataFrame:
    """Select ``obs_id`` (if present) and the required fields, with missing values set to null."""
    require_fields(records.columns)
    id_columns = ["obs_id"] if "obs_id" in records.columns else []
    return nullify_missing_tokens(records.select(*id_columns, *REQUIRED_FIELDS))


def export_records(
    spark: SparkSession, records_path: str, output_dir: str
) -> DataFrame:
    """Export all visit records losslessly as CSV with a header row, for use in other tools.

    Publishes the ``observations`` directory and returns the data read back from it.
    """
    records = select_export_columns(read_records(spark, records_path))
    with publishing(spark, output_dir) as run_dir:
        write_csv(records, f"{run_dir}/observations")
    return read_written_csv(spark, f"{run_dir}/observations", records.schema)


def load_schedule(
    spark: SparkSession, editions_path: str, output_dir: str
) -> DataFrame:
    """Parse the schedule files in an editions table and publish the ``schedule`` table."""
    files = spark.read.parquet(editions_path).filter("kind = 'schedule'")
    with publishing(spark, output_dir) as run_dir:
        return write_table(editions.parse_schedule_files(files), f"{run_dir}/schedule")


def load_charts(spark: SparkSession, editions_path: str, output_dir: str) -> DataFrame:
    """Parse the growth chart files in an editions table and publish the ``charts`` table."""
    files = spark.read.parquet(editions_path).filter("kind = 'growth'")
    with publishing(spark, output_dir) as run_dir:
        return write_table(editions.parse_chart_files(files), f"{run_dir}/charts")
