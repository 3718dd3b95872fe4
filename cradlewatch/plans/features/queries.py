"""Labelled examples, train/test splits, class weights and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.functions.labels import health_risk
from cradlewatch.jobs import features
from cradlewatch.ml import encoding, examples, sampling
from cradlewatch.ml.examples import FUTURE_OVERDUE, HEALTH, VACCINATION
from cradlewatch.plans.dataset import Dataset
from cradlewatch.workspace import materialise


def health_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated visits with the 36 features used to train health-risk models."""
    dataset = Dataset(spark, data_dir)
    return features.publish_examples(
        dataset.prepared(), HEALTH, dataset.output("examples")
    )


def future_overdue_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with ten features, labelled by the risk of overdue doses by day 450."""
    return examples.build_examples(Dataset(spark, data_dir).prepared(), FUTURE_OVERDUE)


def vaccination_risk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with 15 features, labelled as good, medium or high vaccination risk."""
    return examples.build_examples(Dataset(spark, data_dir).prepared(), VACCINATION)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each of the three targets to show class imbalance."""
    return examples.target_distribution(Dataset(spark, data_dir).prepared())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rated visits 80/20 deterministically, preserving exact class proportions."""
    return sampling.stratified_split(_load_ratings(spark, data_dir), "obs_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each rated visit so that all risk classes contribute equally."""
    ratings = _load_ratings(spark, data_dir)
    return ratings.withColumn(
        "weight", sampling.balanced_class_weight(sampling.count_rows_by_class(ratings))
    )


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each visit's numeric health features and flags using training set statistics."""
    dataset = Dataset(spark, data_dir)
    return features.standardise(dataset.prepared(), HEALTH, dataset.output("scales"))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a one-hot indicator to each health category seen in the training set."""
    candidates = examples.candidates(Dataset(spark, data_dir).prepared(), HEALTH)
    return encoding.build_vocabulary(
        candidates, HEALTH.categories, examples.is_example(HEALTH)
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the health-risk feature vector for each scorable visit."""
    dataset = Dataset(spark, data_dir)
    return features.vectorise(dataset.prepared(), HEALTH, dataset.output("vectors"))


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = (
        Dataset(spark, data_dir).visits().select("obs_id", health_risk().alias("label"))
    )
    return materialise(ratings.filter("label IS NOT NULL"), "ratings")
