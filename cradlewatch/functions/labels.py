"""Label expressions for the three risk model targets, derived from prepared visits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradlewatch.functions.common import flag, map_lookup
from cradlewatch.functions.immunisation import MILESTONE_DAYS, reported_behind
from cradlewatch.schema import CATEGORY_SPELLINGS

RISK_LEVELS = CATEGORY_SPELLINGS["risklevel"]
LOW, MEDIUM, HIGH = RISK_CLASSES = (0, 1, 2)

# Overdue risk is only forecast up to the last milestone.
FORECAST_HORIZON_DAYS = MILESTONE_DAYS["mr2"]


def health_risk() -> Column:
    """Encode the staff-assigned risk level as 0, 1 or 2; null for unrecognised values."""
    return map_lookup(F.col("risklevel"), dict(zip(RISK_LEVELS, RISK_CLASSES)), "int")


def risk_level(risk_class: Column) -> Column:
    """Map a health-risk class index to its name."""
    return map_lookup(risk_class, dict(zip(RISK_CLASSES, RISK_LEVELS)), "string")


def future_overdue_risk() -> Column:
    """Flag children within the forecast horizon who have past-due doses or are reported behind."""
    is_behind = (F.col("past_due_vaccines_count") > 0) | reported_behind(
        F.col("immunizationsdone")
    )
    return flag((F.col("agedays") <= FORECAST_HORIZON_DAYS) & is_behind)


def vaccination_risk() -> Column:
    """Return 0 if fully immunised, 2 if unimmunised with past-due doses, and 1 otherwise."""
    status = F.col("immunizationsdone")
    past_due = F.col("past_due_vaccines_count")
    return MEDIUM - flag(status == "Yes") + flag((status == "No") & (past_due > 0))
