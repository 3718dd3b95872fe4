import numpy as np
import pytest

from cradlewatch.operators.bounded import create_small_table
from cradlewatch.operators.quantiles import compute_exact_quantiles
from cradlewatch.plans.growth.queries import cohort_growth_percentiles

QUANTILES = {"lowest": 0.0, "low": 0.023, "middle": 0.5, "highest": 1.0}


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(4)
    groups = {
        "single": [3.5],
        "two": [-1.0, 1e200],
        "constant": [2.0] * 50,
        "narrow": list(10 + rng.random(999) * 1e-9),
        "wide": list(rng.standard_cauchy(2000)),
        "ties": list(rng.integers(-2, 3, 500).astype(float)),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_small_table(
        spark, [*rows, ("blank", None)], "key string, value double"
    ).repartition(3)
    actual = {
        row.key: row
        for row in compute_exact_quantiles(df, ["key"], "value", QUANTILES).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = [len(values), *np.quantile(values, list(QUANTILES.values()))]
        assert list(actual[key][1:]) == pytest.approx(expected, rel=1e-13)


def test_growth_percentiles_scan_observations_once(spark, small_dir):
    result_df = cohort_growth_percentiles(spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("observations.parquet") == 1
