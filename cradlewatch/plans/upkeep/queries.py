"""Incremental batch updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs import incremental
from cradlewatch.plans.dataset import Dataset

_READINGS = ("agedays", "weightkg", "lengthcm", "immunizationsdone", "risklevel")


def child_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each child's current status from batches of visits, in arrival order."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("observations", "vaccine_schedule")
    status = incremental.update_child_status(
        spark, *input_paths, dataset.output("child-status")
    )
    return status.select("babyid", "visits", "obs_id", *_READINGS, "past_due_doses")


def refresh_visit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed table in batches and report the contents of each monthly partition."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("observations", "vaccine_schedule")
    return incremental.load_visit_months(
        spark, *input_paths, dataset.output("visit-months")
    )


def merge_uploaded_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads into the observations, keeping the latest record per child and date."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("observations", "upload_files")
    merged = incremental.merge_visits(
        spark, *input_paths, dataset.output("merged-visits")
    )
    lineage_cols = ("obs_id", "file_id", "record_no")
    return merged.select(
        "babyid", "date", "outcome", "versions", *lineage_cols, *_READINGS
    )
