"""Expressions for growth targets by age and for comparing measurements with growth charts."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradlewatch.functions.clinical import age_months
from cradlewatch.functions.common import flag
from cradlewatch.schema import CHART_LINES

DAYS_PER_YEAR = 365.25
MAX_CHART_DAY = 730
MAX_CHART_MONTH = 24

# Maps each age-based chart to its measurement column.
MEASURE_FIELDS = {
    "weight_for_age": "weightkg",
    "length_for_age": "lengthcm",
    "head_for_age": "headcircumferencecm",
}

# Targets in kg or cm by age in years. The first curve is for Male, the second for any other value.
TARGET_KNOTS = {
    "weightkg": ({0: 3.3, 1: 9.8, 5: 18.5}, {0: 3.2, 1: 9.2, 5: 18.0}),
    "lengthcm": ({0: 50.0, 1: 75.0, 5: 110.0}, {0: 49.5, 1: 73.0, 5: 109.0}),
    "headcircumferencecm": ({0: 35.0, 5: 50.0}, {0: 34.5, 5: 49.0}),
}


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [``low``, ``high``]. The value must not be null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def segment_fractions(x: Column, knots: Sequence[float]) -> list[Column]:
    """Return the relative position of ``x`` in each segment between knots, clamped to [0, 1]."""
    return [
        clamp((x - start) / (end - start), 0.0, 1.0) for start, end in pairwise(knots)
    ]


def piecewise_linear(x: Column, knots: Mapping[float, float]) -> Column:
    """Interpolate linearly between ``knots``, using the endpoint values outside their range."""
    y_values = list(knots.values())
    increments = (
        fraction * (end - start)
        for fraction, (start, end) in zip(
            segment_fractions(x, list(knots)), pairwise(y_values), strict=True
        )
    )
    return F.when(x.isNotNull(), sum(increments, F.lit(y_values[0])))


def growth_target(field: str, agedays: Column, gender: Column) -> Column:
    """Return the target weight, length or head circumference for the given age and gender."""
    male, other = (
        piecewise_linear(agedays / DAYS_PER_YEAR, k) for k in TARGET_KNOTS[field]
    )
    return F.when(gender == "Male", male).otherwise(other)


def chart_month(agedays: Column) -> Column:
    """Return the age in completed months, clamped to the range of the charts."""
    month = F.floor(clamp(age_months(agedays), 0, MAX_CHART_MONTH))
    return F.when(agedays.isNotNull(), month.cast("int"))


def chart_length(length_cm: Column) -> Column:
    """Round a length to the nearest 0.5 cm, rounding ties up."""
    doubled = length_cm * 2
    rounded = F.rint(doubled)
    return (rounded + flag(doubled - rounded == 0.5)) / 2


def out_of_range(value: Column, low: Column, high: Column) -> Column:
    """Check whether ``value`` is strictly outside the bounds. Null comparisons count as false."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def band_side(value: Column, low: Column, high: Column) -> Column:
    """Return ``low`` or ``high`` for an out-of-range value, otherwise null."""
    return F.when(value < low, "low").when(value > high, "high")


def z_score(value: Column, power: Column, median: Column, coeff_var: Column) -> Column:
    """Compute the LMS z-score (Cole, 1990).

    Returns null unless the value, median and coefficient of variation are all positive.
    """
    ratio = F.try_divide(value, median)
    box_cox = F.when(power == 0, F.log(ratio)).otherwise(
        F.try_divide(F.pow(ratio, power) - 1, power)
    )
    return F.when(
        (value > 0) & (median > 0) & (coeff_var > 0), F.try_divide(box_cox, coeff_var)
    )


def percentile_channel(value: Column) -> Column:
    """Count how many of the joined chart row's nine percentiles are at or below ``value``."""
    return sum(flag(F.col(percentile) <= value) for percentile in CHART_LINES)
