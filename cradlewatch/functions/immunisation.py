"""Derive past-due doses and measles-rubella milestones from a child's age and reported status."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradlewatch.functions.common import flag

# Age in days at which each measles-rubella dose is due, independent of the vaccination schedule.
MILESTONE_DAYS = {"mr1": 270, "mr2": 450}


def not_fully_immunised(status: Column) -> Column:
    """Return true unless the status is exactly Yes. A null status counts as not fully immunised."""
    return ~status.eqNullSafe("Yes")


def reported_behind(status: Column) -> Column:
    return status.isin("No", "Partial")


def past_due_doses(doses_due: Column, status: Column) -> Column:
    """Estimate past-due doses: none for Yes, all for No, otherwise half (ties round to even)."""
    missed_fraction = (
        F.when(status == "Yes", 0.0).when(status == "No", 1.0).otherwise(0.5)
    )
    return F.rint(doses_due * missed_fraction).cast("int")


def milestone_due(agedays: Column, due_day: int | Column) -> Column:
    return agedays >= due_day


def milestone_overdue(agedays: Column, due_day: int | Column, status: Column) -> Column:
    """Check whether a child is strictly past the due day and not fully immunised."""
    return (agedays > due_day) & not_fully_immunised(status)


def milestone_features(
    milestones: Mapping[str, int] = MILESTONE_DAYS,
) -> dict[str, Column]:
    """Build the milestone features for typed visits: all due flags, then all overdue flags."""
    age = F.col("agedays")
    status = F.col("immunizationsdone")
    due_flags = {
        f"{name}_due": flag(milestone_due(age, day)) for name, day in milestones.items()
    }
    overdue_flags = {
        f"{name}_overdue": flag(milestone_overdue(age, day, status))
        for name, day in milestones.items()
    }
    return due_flags | overdue_flags
