"""Age groups, birth risks and warning signs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradlewatch.functions.common import bucketize, flag

DAYS_PER_MONTH = 30.4375

# Age groups and their inclusive upper bounds in days. The last group is unbounded.
AGE_GROUPS = ("Neonate", "Infant", "Toddler", "Preschool")
AGE_GROUP_MAX_DAYS = (28, 365, 1095)

# Age bands for heart and respiratory rate limits, with inclusive upper bounds for all but the last.
VITAL_BANDS = ("first_month", "first_year", "older")
VITAL_BAND_MAX_DAYS = (30, 365)

# Maps each warning sign to its flag column.
WARNING_SIGNS = {
    "fever": "fever_flag",
    "oxygen_low": "oxygen_low_flag",
    "tachycardia": "tachycardia_flag",
    "tachypnea": "tachypnea_flag",
}


@dataclass(frozen=True)
class ClinicalLimits:
    """Thresholds for the clinical flags. Heart and respiratory rates have one per age band."""

    low_birth_weight_kg: float = 2.5
    term_weeks: float = 37
    fever_celsius: float = 37.5
    low_oxygen_percent: float = 95
    heart_rate: tuple[float, float, float] = (180, 170, 160)
    breathing_rate: tuple[float, float, float] = (60, 50, 40)


STANDARD_LIMITS = ClinicalLimits()


def age_months(agedays: Column) -> Column:
    return agedays / DAYS_PER_MONTH


def age_group(agedays: Column) -> Column:
    return bucketize(agedays, AGE_GROUP_MAX_DAYS, AGE_GROUPS)


def vital_band(agedays: Column) -> Column:
    return bucketize(agedays, VITAL_BAND_MAX_DAYS, VITAL_BANDS)


def body_mass_index(weight_kg: Column, length_cm: Column) -> Column:
    """Compute BMI in kg/m^2; null if the length is zero."""
    length_m = length_cm / 100
    return F.try_divide(weight_kg, length_m * length_m)


def above_limit_for_age(
    rate: Column, agedays: Column, limits: tuple[float, ...]
) -> Column:
    return flag(rate > bucketize(agedays, VITAL_BAND_MAX_DAYS, limits))


def clinical_features(limits: ClinicalLimits = STANDARD_LIMITS) -> dict[str, Column]:
    """Build the nine clinical features for typed visits. Flags are 0 for missing measurements."""
    age = F.col("agedays")
    return {
        "age_months": age_months(age),
        "bmi_like": body_mass_index(F.col("weightkg"), F.col("lengthcm")),
        "low_birth_weight": flag(F.col("birthweightkg") < limits.low_birth_weight_kg),
        "premature": flag(F.col("gestationalageweeks") < limits.term_weeks),
        "fever_flag": flag(F.col("temperature") >= limits.fever_celsius),
        "oxygen_low_flag": flag(F.col("oxygensaturation") < limits.low_oxygen_percent),
        "tachycardia_flag": above_limit_for_age(
            F.col("heartratebpm"), age, limits.heart_rate
        ),
        "tachypnea_flag": above_limit_for_age(
            F.col("respiratoryratebpm"), age, limits.breathing_rate
        ),
        "age_group": age_group(age),
    }


def warning_sign_count() -> Column:
    """Count a visit's warning signs (0 to 4). Requires the clinical feature columns."""
    return sum(F.col(name) for name in WARNING_SIGNS.values())


def fever_or_low_oxygen() -> Column:
    return (F.col("fever_flag") == 1) | (F.col("oxygen_low_flag") == 1)


def warning_sign_totals() -> list[Column]:
    """Return aggregate expressions that count all visits and the visits with each warning sign."""
    return [
        F.count("*").alias("visits"),
        *(F.sum(column).alias(sign) for sign, column in WARNING_SIGNS.items()),
    ]
