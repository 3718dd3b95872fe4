"""Risk model training, comparison and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cradlewatch.ml.comparison import Study, held_out_predictions, top_features
from cradlewatch.ml.examples import FUTURE_OVERDUE, HEALTH
from cradlewatch.ml.sampling import count_rows_by_class, stratified_split
from cradlewatch.ml.training import Learner
from cradlewatch.operators.bounded import create_small_table
from cradlewatch.plans.dataset import Dataset

_TRAINING_TABLES = ("observations", "vaccine_schedule")


def _predict_held_out(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    cases = Dataset(spark, data_dir).labelled_cases()
    return held_out_predictions(cases, learner).withColumnRenamed("id", "case_id")
