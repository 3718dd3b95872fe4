"""Evaluation of screening models from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.functions.labels import RISK_CLASSES
from cradlewatch.operators import bootstrap, screening
from cradlewatch.plans.dataset import Dataset


def macro_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% macro-F1 confidence interval per model to assess the best model's lead."""
    return bootstrap.compute_macro_f1_intervals(_load_confusion_cells(spark, data_dir))


def best_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per month to show when the deployed model should be replaced."""
    dataset = Dataset(spark, data_dir)
    return screening.select_best_by_month(
        dataset.table("screening_log"), dataset.table("screening_models")
    )


def metrics_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's evaluation metrics by age group and gender."""
    dataset = Dataset(spark, data_dir)
    return screening.compute_metrics_by_subgroup(
        dataset.table("screening_log"), dataset.flagged_visits()
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise model agreement and which model is correct when predictions differ."""
    return screening.compare_model_pairs(
        Dataset(spark, data_dir).table("screening_log")
    )


def missed_high_risk_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-risk visits predicted as low risk, and whether the clinical rules flagged them."""
    dataset = Dataset(spark, data_dir)
    return screening.find_missed_high_risk(
        dataset.table("screening_log"), dataset.flagged_visits()
    )


def _load_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.count_confusion_cells(
        Dataset(spark, data_dir).table("screening_log")
    )
