"""Jobs that publish a target's feature table and fitted encoding for other tools.

Jobs that take prepared visits first publish ``candidates`` (every visit with its label and
features) and then read from that table, so the raw values are parsed only once.
"""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.ml.encoding import Encoding, FeatureEncoder
from cradlewatch.ml.examples import (
    Target,
    all_present,
    candidates,
    is_example,
    get_excluded_rows,
)
from cradlewatch.ml.smote import class_balance, oversample
from cradlewatch.sources.filesystem import Folder
from cradlewatch.sources.runs import find_latest_run, publishing
from cradlewatch.workspace import write_table


def publish_examples(prepared: DataFrame, target: Target, output_dir: str) -> DataFrame:
    """Return the target's training examples and publish the excluded visits as ``set_aside``."""
    with publishing(prepared.sparkSession, output_dir) as run_dir:
        df = write_table(candidates(prepared, target), f"{run_dir}/candidates")
        get_excluded_rows(df, target).write.parquet(f"{run_dir}/set_aside")
    return df.filter(is_example(target))


def standardise(prepared: DataFrame, target: Target, output_dir: str) -> DataFrame:
    """Standardise every visit's numeric features and flags using training set statistics."""
    df, encoding = _publish_encoding(
        prepared, target, FeatureEncoder(target.scaled), output_dir
    )
    scaled_columns = (
        expr.alias(name) for name, expr in encoding.standardised().items()
    )
    return df.select("obs_id", is_example(target).alias("is_training"), *scaled_columns)


def vectorise(prepared: DataFrame, target: Target, output_dir: str) -> DataFrame:
    """Return feature vectors for all visits with no missing numeric features, labelled or not."""
    encoder = FeatureEncoder(target.scaled, target.categories)
    df, encoding = _publish_encoding(prepared, target, encoder, output_dir)
    scorable = df.filter(all_present(target.numbers))
    return encoding.transform(scorable).select("obs_id", "label", "features")


def load_encoding(spark: SparkSession, output_dir: str) -> Encoding:
    """Load the latest encoding fitted by ``standardise`` or ``vectorise``, for use on new data."""
    return Encoding(
        **Folder(spark, find_latest_run(spark, output_dir)).read_json("encoding.json")
    )


def publish_oversampled(df: DataFrame, output_dir: str) -> DataFrame:
    """Oversample labelled vectors with SMOTE and publish ``balanced`` and ``class_balance``."""
    with publishing(df.sparkSession, output_dir) as run_dir:
        balanced = write_table(oversample(df), f"{run_dir}/balanced")
        class_balance(balanced).write.parquet(f"{run_dir}/class_balance")
    return balanced


def _publish_encoding(
    prepared: DataFrame, target: Target, encoder: FeatureEncoder, output_dir: str
) -> tuple[DataFrame, Encoding]:
    """Fit on the training examples only, and save the encoding and feature names for reuse."""
    spark = prepared.sparkSession
    with publishing(spark, output_dir) as run_dir:
        df = write_table(candidates(prepared, target), f"{run_dir}/candidates")
        encoding = encoder.fit(df.filter(is_example(target)))
        Folder(spark, run_dir).write_json("encoding.json", encoding.as_dict())
        Folder(spark, run_dir).write_json("feature_names.json", encoding.feature_names)
    return df, encoding
