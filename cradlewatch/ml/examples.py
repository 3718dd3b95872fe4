"""Prediction targets, their features and their labelled examples."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.functions import labels
from cradlewatch.functions.common import map_lookup, concat_matching_names

CASE_DIMENSION = 16


@dataclass(frozen=True)
class Target:
    """A label and its feature columns from the processed table, in vector order."""

    name: str
    label: Callable[[], Column]
    class_names: tuple[str, ...]
    numbers: tuple[str, ...]
    flags: tuple[str, ...]
    categories: tuple[str, ...]

    @property
    def classes(self) -> tuple[int, ...]:
        return tuple(range(len(self.class_names)))

    def class_name(self, label: Column) -> Column:
        return map_lookup(label, dict(enumerate(self.class_names)), "string")

    @property
    def scaled(self) -> tuple[str, ...]:
        """The features to standardise. Flags are treated as numeric features."""
        return self.numbers + self.flags

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaled + self.categories


HEALTH = Target(
    name="health",
    label=labels.health_risk,
    class_names=labels.RISK_LEVELS,
    numbers=(
        "gestationalageweeks",
        "agedays",
        "age_months",
        "birthweightkg",
        "birthlengthcm",
        "birthheadcircumferencecm",
        "weightkg",
        "lengthcm",
        "headcircumferencecm",
        "bmi_like",
        "temperature",
        "heartratebpm",
        "respiratoryratebpm",
        "oxygensaturation",
        "feedingfrequencyperday",
        "urineoutputcount",
        "stoolcount",
        "jaundicelevelmgdl",
        "apgarscore",
        "due_vaccines_count",
        "past_due_vaccines_count",
    ),
    flags=(
        "low_birth_weight",
        "premature",
        "fever_flag",
        "tachycardia_flag",
        "tachypnea_flag",
        "oxygen_low_flag",
        "mr1_due",
        "mr1_overdue",
        "mr2_due",
        "mr2_overdue",
    ),
    categories=(
        "gender",
        "feedingtype",
        "reflexesnormal",
        "immunizationsdone",
        "age_group",
    ),
)

FUTURE_OVERDUE = Target(
    name="future_overdue",
    label=labels.future_overdue_risk,
    class_names=("On track", "At risk"),
    numbers=("agedays", "age_months", "gestationalageweeks", "due_vaccines_count"),
    flags=("premature", "low_birth_weight"),
    categories=("gender", "age_group", "immunizationsdone", "feedingtype"),
)

VACCINATION = Target(
    name="vaccination",
    label=labels.vaccination_risk,
    class_names=("Good", "Medium", "High"),
    numbers=(*FUTURE_OVERDUE.numbers, "past_due_vaccines_count"),
    flags=(*FUTURE_OVERDUE.flags, "mr1_due", "mr2_due", "mr1_overdue", "mr2_overdue"),
    categories=FUTURE_OVERDUE.categories,
)

TARGETS = {target.name: target for target in (HEALTH, FUTURE_OVERDUE, VACCINATION)}


def all_present(columns: Sequence[str]) -> Column:
    """True where all columns are non-null. Missing values are never imputed."""
    return F.expr(
        " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in columns)])
    )


def candidates(visits_df: DataFrame, target: Target) -> DataFrame:
    """Select the ``label`` and features of every visit, including those unusable for training."""
    return visits_df.select("obs_id", target.label().alias("label"), *target.features)


def is_example(target: Target) -> Column:
    """True for ``candidates`` whose label and numeric features are all non-null."""
    return all_present(["label", *target.numbers])


def build_examples(visits_df: DataFrame, target: Target) -> DataFrame:
    """Build the labelled dataset used to train the target's models."""
    return candidates(visits_df, target).filter(is_example(target))


def get_excluded_rows(candidates_df: DataFrame, target: Target) -> DataFrame:
    """Return the ``candidates`` excluded from the labelled dataset, with the reasons."""
    return candidates_df.filter(~is_example(target)).select(
        "obs_id",
        F.col("label").isNull().alias("unknown_label"),
        concat_matching_names(
            {name: F.col(name).isNull() for name in target.numbers}
        ).alias("null_features"),
    )


def class_distribution(df: DataFrame, group_col: str) -> DataFrame:
    """Return each label's count and percentage, and the number of classes, per ``group_col``."""
    counts_df = (
        df.dropna(subset="label")
        .groupBy(group_col, "label")
        .agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(group_col)
    return counts_df.withColumns(
        {
            "pct": 100 * F.col("n") / F.sum("n").over(group_window),
            "n_classes": F.count("*").over(group_window).cast("int"),
        }
    )


def target_distribution(visits_df: DataFrame) -> DataFrame:
    """Compute the class distribution of every target in a single pass over the visits."""
    labels_df = visits_df.select(
        *(target.label().alias(name) for name, target in TARGETS.items())
    )
    return class_distribution(
        labels_df.unpivot([], list(TARGETS), "target", "label"), "target"
    )


def select_valid_cases(
    cases_df: DataFrame, dimension: int = CASE_DIMENSION
) -> DataFrame:
    """Select ``id``, ``label`` and ``features`` for study cases with a complete, finite vector."""
    is_valid = (F.size("features") == dimension) & F.forall(
        "features", lambda x: F.abs(x) < math.inf
    )
    return cases_df.filter(is_valid).select(
        F.col("case_id").alias("id"), "label", "features"
    )
