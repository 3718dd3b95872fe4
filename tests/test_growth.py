import math

import numpy as np
import pytest

from cradlewatch.jobs.growth import validate_growth
from cradlewatch.operators import growth
from cradlewatch.operators.cleaning import cast_fields, visits
from cradlewatch.plans.growth.queries import growth_curve_fit
from cradlewatch.schema import REQUIRED_FIELDS
from cradlewatch.sources.locations import read_records
from cradlewatch.sources.runs import find_latest_run
from tests.building import collect_column, make_dataframe, records, collect_tuples
from tests.comparing import query_views

CHART_ROW = {
    "gender": "Male",
    "measure": "weight_for_age",
    "x": 3,
    "l": 0,
    "m": 6,
    "s": 0.1,
}
BAND = {"p2": 5, "p50": 6, "p98": 8}


def test_targets_are_interpolated_between_knots_and_clamped_outside(spark):
    ages = [("Male", 0.5), ("Female", 3), ("Male", 6), ("Unknown", -1)]
    raw_df = records(
        spark, *({"gender": g, "agedays": str(years * 365.25)} for g, years in ages)
    )
    targets_df = growth.compute_target_ratios(visits(raw_df))[
        "target_weight", "target_length", "target_head"
    ]
    expected = [
        (6.55, 62.5, 36.5),
        (13.6, 91, 43.2),
        (18.5, 110, 50),
        (3.2, 49.5, 34.5),
    ]
    assert np.array(targets_df.collect()) == pytest.approx(np.array(expected))


def test_chart_cohort_uses_completed_months_up_to_day_730(spark):
    raw_df = records(spark, *({"agedays": str(age)} for age in (-45, 30, 31, 730, 731)))
    assert collect_column(
        growth.filter_chart_cohort(cast_fields(raw_df)), "month_no"
    ) == [0, 0, 1, 23]


def test_boundary_and_unmatched_readings_are_not_out_of_range(spark):
    standards_df = make_dataframe(spark, "growth_standards", [CHART_ROW | BAND])
    weights = [{"weightkg": weight} for weight in ("4.9", "5", "8", "8.1", None)]
    typed_df = cast_fields(records(spark, *weights, {"agedays": "0", "weightkg": "99"}))
    summary_df = growth.summarise_validation(typed_df, standards_df)
    assert collect_tuples(summary_df, "n_rows", "n_out_of_range", "n_unmatched") == [
        (6, 2, 1)
    ]
    alerts = collect_tuples(
        growth.find_growth_alerts(typed_df, standards_df), "obs_id", "side", "bound"
    )
    assert alerts == [(0, "low", 5), (3, "high", 8)]


def test_z_scores_use_log_formula_when_box_cox_power_is_zero(spark):
    standards_df = make_dataframe(spark, "growth_standards", [CHART_ROW])
    scores_df = growth.compute_z_scores(
        cast_fields(records(spark, {"weightkg": "12"}, {"weightkg": "0"})), standards_df
    )
    assert collect_column(scores_df, "weight_z") == [
        pytest.approx(10 * math.log(2)),
        None,
    ]
    assert collect_column(scores_df, "length_z") == [None, None]


def test_fitted_curves_match_least_squares_solution(spark, small_dir):
    rows = query_views(
        small_dir, "SELECT gender, agedays, weightkg, lengthcm FROM visits"
    )
    fits = growth_curve_fit(spark, small_dir).collect()
    assert len(fits) == 4
    for fit in fits:
        gender_rows = [row for row in rows if row["gender"] == fit.gender]
        years, readings = np.array(
            [(r["agedays"] / 365.25, r[fit.field]) for r in gender_rows]
        ).T
        basis = np.column_stack(
            [np.interp(years, [0, 1, 5], knot) for knot in np.eye(3)]
        )
        knot_values, [rss], *_ = np.linalg.lstsq(basis, readings)
        assert list(fit[2:]) == pytest.approx(
            [len(gender_rows), *knot_values, math.sqrt(rss / len(gender_rows))]
        )


@pytest.mark.parametrize(
    ("years", "unique"),
    [
        ([0.1, 0.2, 0.3, 1], False),
        ([0.5, 6, 7], False),
        ([0.5, 1, 2], True),
        ([0, 2, 3], True),
    ],
)
def test_curve_is_returned_only_when_fit_is_unique(spark, years, unique):
    raw_df = records(spark, *({"agedays": str(age * 365.25)} for age in years))
    assert growth.fit_growth_targets(visits(raw_df)).count() == (2 if unique else 0)


def test_validation_publishes_every_record_unchanged(spark, small_dir, tmp_path):
    input_paths = (
        f"{small_dir}/{name}.parquet" for name in ("observations", "growth_standards")
    )
    assert (
        validate_growth(spark, *input_paths, str(tmp_path), all_measures=True).count()
        == 6
    )
    published_df = read_records(
        spark, f"{find_latest_run(spark, str(tmp_path))}/observations"
    )
    assert published_df.columns == ["obs_id", *REQUIRED_FIELDS]
    assert (
        published_df.count()
        == spark.read.parquet(f"{small_dir}/observations.parquet").count()
    )
