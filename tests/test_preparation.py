import math

import pytest
from pyspark.sql import functions as F

from cradlewatch.functions import labels
from cradlewatch.functions.clinical import ClinicalLimits
from cradlewatch.jobs.preparation import prepare_records, prepare_uploads
from cradlewatch.operators.preparation import prepare
from cradlewatch.operators.quality import find_incomplete_records
from cradlewatch.operators.schedule import MAX_ENTRIES, Schedule
from cradlewatch.schema import REQUIRED_FIELDS, MissingFieldsError
from cradlewatch.sources.runs import find_latest_run
from tests.building import collect_column, make_csv_body, records, collect_tuples

# Inputs (age, vaccination status), then the expected age group, due and past-due dose counts,
# due and overdue flags for both milestones, and the two vaccination labels.
BOUNDARIES = [
    (-1, "No", "Neonate", 0, 0, 0, 0, 0, 0, 1, 1),
    (-1, None, "Neonate", 0, 0, 0, 0, 0, 0, 0, 1),
    (0, "Yes", "Neonate", 2, 0, 0, 0, 0, 0, 0, 0),
    (28, "Partial", "Neonate", 2, 1, 0, 0, 0, 0, 1, 1),
    (29, "No", "Infant", 2, 2, 0, 0, 0, 0, 1, 2),
    (47.5, "No", "Infant", 2, 2, 0, 0, 0, 0, 1, 2),
    (48, "No", "Infant", 6, 6, 0, 0, 0, 0, 1, 2),
    (269, "Partial", "Infant", 14, 7, 0, 0, 0, 0, 1, 1),
    (270, "No", "Infant", 15, 15, 1, 0, 0, 0, 1, 2),
    (271, None, "Infant", 15, 8, 1, 1, 0, 0, 1, 1),
    (365, "yes", "Infant", 15, 8, 1, 1, 0, 0, 1, 1),
    (366, "Yes", "Toddler", 15, 0, 1, 0, 0, 0, 0, 0),
    (450, "No", "Toddler", 16, 16, 1, 1, 1, 0, 1, 2),
    (451, "No", "Toddler", 16, 16, 1, 1, 1, 1, 0, 2),
    (720, "Partial", "Toddler", 17, 8, 1, 1, 1, 1, 0, 1),
    (1095, "Partial", "Toddler", 18, 9, 1, 1, 1, 1, 0, 1),
    (1096, "Yes", "Preschool", 18, 0, 1, 0, 1, 0, 0, 0),
]

# Flag column, source field, age in days, last unflagged reading (0) and first flagged reading (1).
LIMITS = [
    ("low_birth_weight", "birthweightkg", 100, "2.5", "2.499"),
    ("premature", "gestationalageweeks", 100, "37", "36.9"),
    ("fever_flag", "temperature", 100, "37.49", "37.5"),
    ("oxygen_low_flag", "oxygensaturation", 100, "95", "94.9"),
    ("tachycardia_flag", "heartratebpm", 30, "180", "181"),
    ("tachycardia_flag", "heartratebpm", 31, "170", "171"),
    ("tachycardia_flag", "heartratebpm", 365, "170", "171"),
    ("tachycardia_flag", "heartratebpm", 366, "160", "161"),
    ("tachypnea_flag", "respiratoryratebpm", 30, "60", "61"),
    ("tachypnea_flag", "respiratoryratebpm", 31, "50", "51"),
    ("tachypnea_flag", "respiratoryratebpm", 365, "50", "51"),
    ("tachypnea_flag", "respiratoryratebpm", 366, "40", "41"),
]


def test_age_and_vaccination_rules_at_boundary_values(spark, schedule):
    raw_df = records(
        spark, *({"agedays": str(b[0]), "immunizationsdone": b[1]} for b in BOUNDARIES)
    )
    prepared_df = prepare(raw_df, schedule).select(
        *("agedays", "immunizationsdone", "age_group"),
        *("due_vaccines_count", "past_due_vaccines_count"),
        *("mr1_due", "mr1_overdue", "mr2_due", "mr2_overdue"),
        labels.future_overdue_risk(),
        labels.vaccination_risk(),
    )
    assert [tuple(row) for row in prepared_df.collect()] == BOUNDARIES


def test_clinical_flags_at_thresholds_and_with_missing_readings(spark, schedule):
    cases = [
        (flag, {"agedays": str(age), field: reading}, expected)
        for flag, field, age, normal, abnormal in LIMITS
        for reading, expected in ((normal, 0), (abnormal, 1), (None, 0), ("NaN", 0))
    ]
    rows = prepare(
        records(spark, *(overrides for _, overrides, _ in cases)), schedule
    ).collect()
    assert [row[flag] for row, (flag, _, _) in zip(rows, cases)] == [
        case[2] for case in cases
    ]


def test_body_mass_index_is_null_at_zero_length(spark, schedule):
    raw_df = records(spark, {"weightkg": "4", "lengthcm": "50"}, {"lengthcm": "0"})
    assert collect_column(prepare(raw_df, schedule), "bmi_like") == [16, None]


def test_every_record_is_either_prepared_or_quarantined(spark, schedule):
    overrides = [
        {},
        {"weightkg": "1d", "gender": ""},
        {"temperature": "x"},
        {"babyid": None},
    ]
    raw_df = records(spark, *overrides)
    assert collect_column(prepare(raw_df, schedule), "obs_id") == [0, 2]
    reasons = collect_tuples(
        find_incomplete_records(raw_df), "obs_id", "missing_fields", "unreadable_fields"
    )
    assert reasons == [(1, "gender", "weightkg"), (3, "babyid", "")]


def test_numeric_columns_are_accepted_and_nan_becomes_null(spark, schedule):
    raw_df = records(spark, {}).withColumns(
        {"agedays": F.lit(48), "temperature": F.lit(math.nan)}
    )
    rows = collect_tuples(
        prepare(raw_df, schedule), "due_vaccines_count", "temperature", "fever_flag"
    )
    assert rows == [(6, None, 0)]


def test_limits_and_milestones_are_configurable(spark, schedule):
    milestones = {"first": 48}
    raw_df = records(spark, {"immunizationsdone": "No"})
    prepared_df = prepare(
        raw_df, schedule, limits=ClinicalLimits(fever_celsius=36), milestones=milestones
    )
    assert collect_tuples(prepared_df, "fever_flag", "first_overdue") == [(1, 1)]


def test_empty_schedule_has_no_doses_due_and_oversized_schedule_is_rejected(spark):
    assert collect_column(
        prepare(records(spark, {}), Schedule(())), "due_vaccines_count"
    ) == [0]
    oversized_df = spark.range(MAX_ENTRIES + 1).selectExpr(
        "id", "id in_days", "'x' vaccine", "1 dose"
    )
    with pytest.raises(ValueError, match="schedule entries"):
        Schedule.of(oversized_df)


def test_preparation_avoids_shuffles_and_prunes_unused_columns(
    spark, schedule, small_dir
):
    raw_df = spark.read.parquet(f"{small_dir}/observations.parquet")
    fever_df = prepare(raw_df, schedule).select("fever_flag")
    plan = fever_df._jdf.queryExecution().executedPlan().toString()
    assert not any(token in plan for token in ("Exchange", "Python", "stoolcount"))


def test_missing_fields_fail_fast_and_are_reported_in_order(
    spark, schedule_path, tmp_path
):
    records(spark, {}).drop("apgarscore", "name").write.parquet(f"{tmp_path}/in")
    with pytest.raises(MissingFieldsError) as exc_info:
        prepare_records(spark, f"{tmp_path}/in", schedule_path, f"{tmp_path}/out")
    assert exc_info.value.fields == ["name", "apgarscore"]
    assert not (tmp_path / "out").exists()


def test_csv_columns_are_resolved_by_name_and_extra_columns_are_kept(
    spark, schedule_path, tmp_path
):
    body = make_csv_body(
        {"babyid": "B-01", "agedays": "48"}, fields=REQUIRED_FIELDS[::-1]
    )
    header, line = body.split("\n")
    (tmp_path / "in.csv").write_text(
        f'\ufeff{header},post\r\n{line},"North, 2"\r\n', "utf-8"
    )
    args = (spark, f"{tmp_path}/in.csv", schedule_path, f"{tmp_path}/out")
    assert "name" not in prepare_records(*args).columns
    with_name_df = prepare_records(*args, keep_name=True)
    assert collect_tuples(
        with_name_df, "babyid", "name", "post", "due_vaccines_count"
    ) == [("B-01", "Test Child", "North, 2", 6)]


def test_uploads_are_split_into_processed_and_rejected_outputs(
    spark, schedule_path, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(
        make_csv_body({"risklevel": "a,b"}, {}, {"weightkg": "heavy"})
    )
    (tmp_path / "in/bad.csv").write_text(make_csv_body({}, fields=REQUIRED_FIELDS[1:]))
    for _ in range(2):
        prepare_uploads(spark, f"{tmp_path}/in", schedule_path, f"{tmp_path}/out")
    run_dir = find_latest_run(spark, f"{tmp_path}/out")
    assert collect_tuples(spark.read.parquet(f"{run_dir}/processed"), "record_no") == [
        (2,)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{run_dir}/refused_files"), "absent_fields"
    ) == [("babyid",)]
    assert collect_tuples(
        spark.read.parquet(f"{run_dir}/refused_records"), "record_no", "reason"
    ) == [
        (1, "header lacks required fields"),
        (1, "more fields than the header"),
        (3, "lacks critical fields: weightkg"),
    ]
