import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from cradlewatch.ml.comparison import Study
from cradlewatch.ml.examples import HEALTH
from cradlewatch.plans.dataset import Dataset
from cradlewatch.plans.models import queries
from tests.building import macro_f1, collect_tuples
from tests.comparing import query_views

CLASS_SIZES_SQL = "SELECT label, count(*) AS n FROM health_candidates WHERE is_training GROUP BY label"


@pytest.fixture(scope="module")
def inputs(small_dir):
    return f"{small_dir}/observations.parquet", f"{small_dir}/vaccine_schedule.parquet"


@pytest.fixture(scope="module")
def sizes(small_dir):
    return dict(
        sorted(
            (row["label"], row["n"]) for row in query_views(small_dir, CLASS_SIZES_SQL)
        )
    )


def macro_f1_from_confusion(confusion: list[int]) -> float:
    cell_indices = np.repeat(np.arange(len(confusion)), confusion)
    return macro_f1(*np.divmod(cell_indices, round(len(confusion) ** 0.5)))


def test_held_out_rows_do_not_leak_into_feature_encoding(spark, small_dir):
    prepared_df = Dataset(spark, small_dir).prepared()
    study = Study.of(prepared_df, HEALTH)
    is_held_out = F.col("obs_id").isin([row.id for row in study.test.collect()])
    overrides = {"temperature": F.col("temperature") * 100, "feedingtype": F.lit("New")}
    perturbed_df = prepared_df.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert collect_tuples(Study.of(perturbed_df, HEALTH).training) == collect_tuples(
        study.training
    )
