"""Data quality audits of the raw records."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs.preparation import quarantine_records
from cradlewatch.operators import quality
from cradlewatch.plans.dataset import Dataset


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unparseable values and the range of parsed values per numeric field."""
    return quality.audit_numeric_fields(Dataset(spark, data_dir).table("observations"))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct spelling in the categorical fields and whether the rules recognise it."""
    return quality.audit_category_spellings(
        Dataset(spark, data_dir).table("observations")
    )


def quarantine_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected by preparation, listing their missing and unparseable fields."""
    dataset = Dataset(spark, data_dir)
    quarantined = quarantine_records(
        spark, *dataset.paths("observations"), dataset.output("quarantine")
    )
    return quarantined.select("obs_id", "babyid", "missing_fields", "unreadable_fields")


def child_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child IDs with conflicting gender, birth weight or birth date across visits."""
    return quality.find_child_conflicts(Dataset(spark, data_dir).visits())


def reporting_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delays per month to show when its figures can be considered final."""
    return quality.compute_reporting_delays(Dataset(spark, data_dir).visits())
