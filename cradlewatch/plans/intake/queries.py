"""Ingestion, preparation and export of visit records."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs import exchange, preparation
from cradlewatch.operators.preparation import preview
from cradlewatch.plans.dataset import Dataset
from cradlewatch.sources import uploads


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table of complete visits with clinical flags and dose counts."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("observations", "vaccine_schedule")
    return preparation.prepare_records(
        spark, *input_paths, dataset.output("processed")
    ).drop("received_at")


def preview_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the processed table, along with the table size."""
    return preview(Dataset(spark, data_dir).prepared().drop("received_at"), "obs_id")


def read_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from all uploaded CSV files, mapping columns by header name."""
    dataset = Dataset(spark, data_dir)
    records = preparation.unpack_uploads(
        spark, *dataset.paths("upload_files"), dataset.output("uploads")
    )
    return records.drop("file_name", "received_at")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and report any missing required columns."""
    return uploads.check_headers(
        Dataset(spark, data_dir).table("upload_files")["file_id", "body"]
    )


def read_schedule_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published schedule files into typed rows."""
    dataset = Dataset(spark, data_dir)
    return exchange.load_schedule(
        spark, *dataset.paths("edition_files"), dataset.output("schedule")
    )


def read_growth_standard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published growth chart files into one long-format table."""
    dataset = Dataset(spark, data_dir)
    return exchange.load_charts(
        spark, *dataset.paths("edition_files"), dataset.output("charts")
    )


def export_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records to CSV and read them back."""
    dataset = Dataset(spark, data_dir)
    return exchange.export_records(
        spark, *dataset.paths("observations"), dataset.output("export")
    )
