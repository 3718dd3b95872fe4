"""Nearest-neighbour search and the queries that use it."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs.features import publish_oversampled
from cradlewatch.ml import neighbours
from cradlewatch.ml.comparison import Study
from cradlewatch.ml.examples import HEALTH
from cradlewatch.plans.dataset import Dataset


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the labelled cases with SMOTE so that all classes are the same size."""
    dataset = Dataset(spark, data_dir)
    balanced_cases = publish_oversampled(
        dataset.labelled_cases(), dataset.output("balanced-cases")
    )
    return balanced_cases.select(
        "label", "is_synthetic", "parent_id", "neighbour_id", "gap", "features"
    )
