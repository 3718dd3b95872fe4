import numpy as np
import pytest
from pyspark.sql import functions as F

from cradlewatch.functions.common import title
from cradlewatch.operators import screening
from cradlewatch.operators.bootstrap import compute_macro_f1_intervals
from cradlewatch.operators.bounded import create_small_table
from tests.building import collect_column, make_dataframe

LABELS = [0, 0, 0, 1, 1, 2]
PREDICTIONS = [0, 0, 1, 1, 0, 0]


def test_leaderboard_breaks_ties_by_declared_order_with_unlisted_models_last(spark):
    log_rows = [
        {"obs_id": 1, "model": name, "label": 1, "prediction": 1} for name in "abcd"
    ]
    model_rows = [
        {"model": "d", "declared_order": 1},
        {"model": "c", "declared_order": 2},
    ]
    leaderboard_df = screening.build_leaderboard(
        make_dataframe(spark, "screening_log", log_rows),
        make_dataframe(spark, "screening_models", model_rows),
    )
    assert collect_column(leaderboard_df, "model", order="place") == list("dcab")


def test_title_treats_any_non_letter_as_word_boundary(spark):
    names = ["test_v1a", "k-NN", "__x", "o'NEIL 2b", "école_été", ""]
    df = create_small_table(spark, [(name,) for name in names], "name string")
    titles = [row[0] for row in df.select(title(F.col("name"))).collect()]
    assert titles == [name.replace("_", " ").title() for name in names]
