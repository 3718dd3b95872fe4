"""Population-level surveillance of warning signs and risk ratings."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.operators import surveillance
from cradlewatch.plans.dataset import Dataset


def warning_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the four warning signs by age group and feeding type, including subtotals."""
    return surveillance.count_warning_signs(Dataset(spark, data_dir).flagged_visits())


def risk_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of a High rating for each clinical and vaccination flag."""
    return surveillance.compute_risk_by_flag(Dataset(spark, data_dir).flagged_visits())


def rolling_fever_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day fever rate per age group to detect outbreaks."""
    return surveillance.compute_rolling_fever_rate(
        Dataset(spark, data_dir).flagged_visits()
    )


def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each child's episodes of consecutive visits with fever or low oxygen."""
    return surveillance.find_warning_episodes(Dataset(spark, data_dir).flagged_visits())


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk-level transitions between each child's consecutive rated visits."""
    return surveillance.compute_risk_transitions(Dataset(spark, data_dir).visits())


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vital sign percentiles per age band to assess the warning thresholds."""
    return surveillance.estimate_vital_percentiles(Dataset(spark, data_dir).visits())
