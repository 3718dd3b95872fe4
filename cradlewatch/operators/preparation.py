"""Build the processed table of typed visits with clinical and vaccination features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cradlewatch.functions.clinical import (
    STANDARD_LIMITS,
    ClinicalLimits,
    clinical_features,
)
from cradlewatch.functions.immunisation import (
    MILESTONE_DAYS,
    milestone_features,
    past_due_doses,
)
from cradlewatch.operators.cleaning import visits
from cradlewatch.operators.schedule import Schedule
from cradlewatch.schema import require_fields


def prepare(
    records: DataFrame,
    schedule: Schedule,
    *,
    keep_name: bool = False,
    limits: ClinicalLimits = STANDARD_LIMITS,
    milestones: Mapping[str, int] = MILESTONE_DAYS,
) -> DataFrame:
    """Return one row per complete record, with 15 derived columns appended.

    This only filters and projects, so it needs no shuffle and supports batch and streaming input.
    Extra input columns pass through. The child's name is dropped unless ``keep_name`` is set.
    """
    require_fields(records.columns)
    visits_df = visits(records if keep_name else records.drop("name"))
    clinical_df = visits_df.withColumns(clinical_features(limits))
    return with_dose_counts(clinical_df, schedule).withColumns(
        milestone_features(milestones)
    )


def with_dose_counts(typed_visits: DataFrame, schedule: Schedule) -> DataFrame:
    """Add the due and past-due dose counts for the child's age at each visit."""
    due_df = typed_visits.withColumn("due_vaccines_count", schedule.due_count())
    past_due = past_due_doses(F.col("due_vaccines_count"), F.col("immunizationsdone"))
    return due_df.withColumn("past_due_vaccines_count", past_due)


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by a unique ``key``, with the full count as ``total_rows``.

    One scan of the key column finds the smallest keys and the row count. The remaining columns
    are computed only for the returned rows.
    """
    observation = Observation()
    keys_df = df.select(key).observe(observation, F.count("*").alias("rows"))
    first_keys = [row[key] for row in keys_df.orderBy(key).limit(num_rows).collect()]
    total_rows = F.lit(observation.get["rows"] if first_keys else 0).cast("bigint")
    preview_df = df.filter(F.col(key).isin(first_keys)).withColumn(
        "total_rows", total_rows
    )
    return preview_df.orderBy(key).limit(num_rows)
