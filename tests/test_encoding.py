import json
import math

import numpy as np
import pytest

from cradlewatch.jobs.features import publish_examples, vectorise
from cradlewatch.ml.encoding import Encoding, FeatureEncoder
from cradlewatch.ml.examples import HEALTH
from cradlewatch.operators.bounded import create_small_table
from cradlewatch.operators.preparation import prepare
from cradlewatch.sources.runs import find_latest_run
from tests.building import collect_column, records, collect_tuples

SCHEMA = "rising double, constant double, kind string"


def test_transform_applies_fitted_encoding_to_new_rows(spark, tmp_path):
    train_df = create_small_table(
        spark, [(1, 0.1, "b"), (2, 0.1, None), (3, 0.1, "a")], SCHEMA
    )
    FeatureEncoder(["rising", "constant"], ["kind"]).fit(train_df).save(
        f"{tmp_path}/encoding"
    )
    encoding = Encoding.load(f"{tmp_path}/encoding")
    assert encoding.feature_names == [
        "rising",
        "constant",
        "kind_a",
        "kind_b",
        "kind_nan",
    ]
    test_df = create_small_table(
        spark, [(3, 2.1, "a"), (None, 0.1, "z"), (2, 0.1, None)], SCHEMA
    )
    assert [row.features for row in encoding.transform(test_df).collect()] == [
        [pytest.approx(math.sqrt(1.5)), 2, 1, 0, 0],
        [None, 0, 0, 0, 0],
        [0, 0, 0, 0, 1],
    ]


def test_one_hot_encodes_high_cardinality_column_unless_limit_is_exceeded(spark):
    df = spark.range(1_500).selectExpr(
        "id", "format_string('spelling %04d', id) AS kind"
    )
    encoded_df = FeatureEncoder([], ["kind"]).fit(df).transform(df)
    np.testing.assert_array_equal(
        collect_column(encoded_df, "features", order="id"), np.eye(1_500)
    )
    with pytest.raises(ValueError, match="at most 1,000"):
        FeatureEncoder([], ["kind"], max_indicators=1_000).fit(df)


def test_fit_error_lists_numeric_columns_with_nulls(spark):
    train_df = create_small_table(spark, [(1, None, "a"), (2, 5, "a")], SCHEMA)
    with pytest.raises(ValueError, match="for: constant$"):
        FeatureEncoder(["rising", "constant"]).fit(train_df)


def test_publish_examples_reports_excluded_rows(spark, schedule, tmp_path):
    raw_df = records(
        spark, {}, {"risklevel": "HIGH"}, {"lengthcm": "0", "stoolcount": "NA"}
    )
    assert collect_column(
        publish_examples(prepare(raw_df, schedule), HEALTH, str(tmp_path)), "obs_id"
    ) == [0]
    excluded_df = spark.read.parquet(
        f"{find_latest_run(spark, str(tmp_path))}/set_aside"
    )
    assert collect_tuples(excluded_df) == [
        (1, True, ""),
        (2, False, "bmi_like,stoolcount"),
    ]
