"""Compare growth measurements with reference charts and age-based targets.

``records`` are typed observations, which may be incomplete. ``visits`` are the complete records.
``charts`` has one row per gender, measure and ``x`` (age in months, or length).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions import growth
from cradlewatch.functions.calendar import month_start
from cradlewatch.functions.growth import MEASURE_FIELDS
from cradlewatch.operators import histories
from cradlewatch.operators.bounded import broadcast_if_small
from cradlewatch.operators.quantiles import compute_exact_quantiles
from cradlewatch.schema import CATEGORY_SPELLINGS

Check = tuple[str, str]

GENDERS = CATEGORY_SPELLINGS["gender"]

# The (gender, measure) pairs covered by routine validation.
ROUTINE_CHECKS: tuple[Check, ...] = (
    ("Male", "weight_for_age"),
    ("Female", "length_for_age"),
)
ALL_CHECKS: tuple[Check, ...] = tuple(
    (g, measure) for g in GENDERS for measure in MEASURE_FIELDS
)

# Quantiles corresponding to a chart's outer percentile lines and its median.
CHART_QUANTILES = {"p2": 0.023, "p50": 0.5, "p98": 0.977}

# Z-score threshold below which a child is underweight (weight) or stunted (length).
UNDERNUTRITION_Z = -2


def filter_chart_cohort(records: DataFrame) -> DataFrame:
    """Filter to the genders and ages covered by the charts, and add ``month_no``."""
    age = F.col("agedays")
    cohort_df = records.filter(
        F.col("gender").isin(*GENDERS) & (age <= growth.MAX_CHART_DAY)
    )
    return cohort_df.withColumn("month_no", growth.chart_month(age))


def unpivot_readings(
    records: DataFrame, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Unpivot the chart cohort to one ``measure`` and ``reading`` row per record and check."""
    readings_array = F.when(F.col("gender").isNull(), None)
    for gender in dict.fromkeys(gender for gender, _ in checks):
        reading_structs = (
            F.struct(F.lit(measure).alias("measure"), F.col(field).alias("reading"))
            for measure, field in MEASURE_FIELDS.items()
            if (gender, measure) in checks
        )
        readings_array = readings_array.when(
            F.col("gender") == gender, F.array(*reading_structs)
        )
    return filter_chart_cohort(records).select("*", F.inline(readings_array))


def join_charts(
    df: DataFrame, charts: DataFrame, x: str = "month_no", how: str = "left"
) -> DataFrame:
    """Join the charts on ``gender``, ``measure`` and the column named by ``x``."""
    keyed_df = df.withColumn("x", F.col(x).cast("double"))
    return keyed_df.join(
        broadcast_if_small(charts), ["gender", "measure", "x"], how
    ).drop("x")


def join_reading_bands(
    records: DataFrame, charts: DataFrame, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Join the output of ``unpivot_readings`` to the charts and add an ``out_of_range`` flag."""
    is_out_of_range = growth.out_of_range(F.col("reading"), F.col("p2"), F.col("p98"))
    return join_charts(unpivot_readings(records, checks), charts).withColumn(
        "out_of_range", is_out_of_range
    )


def summarise_validation(
    records: DataFrame, charts: DataFrame, checks: Sequence[Check] = ROUTINE_CHECKS
) -> DataFrame:
    """Count out-of-range and unmatched rows per check, and average readings and chart medians."""
    return (
        join_reading_bands(records, charts, checks)
        .groupBy("gender", "measure")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("out_of_range").alias("n_out_of_range"),
            F.count_if(F.col("p50").isNull()).alias("n_unmatched"),
            F.avg("reading").alias("mean_value"),
            F.avg("p50").alias("mean_median"),
        )
    )


def compute_band_flags(records: DataFrame, charts: DataFrame) -> DataFrame:
    """Return each weight, length and head reading up to age two with its band and range flag."""
    return (
        join_reading_bands(records, charts)
        .filter(F.col("reading").isNotNull())
        .select(
            "obs_id",
            "measure",
            "month_no",
            "reading",
            "p2",
            "p50",
            "p98",
            "out_of_range",
        )
    )


def find_growth_alerts(
    records: DataFrame, charts: DataFrame, checks: Sequence[Check] = ROUTINE_CHECKS
) -> DataFrame:
    """Return out-of-range readings with the side (low or high) and the percentile bound crossed."""
    side = growth.band_side(F.col("reading"), F.col("p2"), F.col("p98"))
    bound = F.when(side == "low", F.col("p2")).otherwise(F.col("p98"))
    return (
        join_reading_bands(records, charts, checks)
        .filter("out_of_range")
        .select(
            "obs_id",
            "babyid",
            "measure",
            "reading",
            side.alias("side"),
            bound.alias("bound"),
        )
    )


def flag_weight_for_length(records: DataFrame, charts: DataFrame) -> DataFrame:
    """Flag low or high weight-for-length in records of children under two."""
    measured_df = (
        filter_chart_cohort(records)
        .dropna(subset=["weightkg", "lengthcm"])
        .withColumn("measure", F.lit("weight_for_length"))
        .withColumn("chart_length", growth.chart_length(F.col("lengthcm")))
    )
    band = (
        growth.band_side(F.col("weightkg"), F.col("p2"), F.col("p98"))
        .when(F.col("p2").isNull(), "unmatched")
        .otherwise("within")
    )
    return join_charts(measured_df, charts, x="chart_length").select(
        "obs_id", "chart_length", "weightkg", "p2", "p98", band.alias("band")
    )


def compute_z_scores(records: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the chart cohort with ``weight_z``, ``length_z`` and ``head_z`` added."""
    lms_params = (
        F.max(F.when(F.col("measure") == measure, F.struct("l", "m", "s"))).alias(
            measure
        )
        for measure in MEASURE_FIELDS
    )
    # Pivot the LMS parameters by measure so that all three z-scores need only one join.
    lms_df = charts.groupBy("gender", "x").agg(*lms_params)
    z_scores = {
        f"{_measure_base_name(measure)}_z": growth.z_score(
            F.col(field), *(F.col(measure)[p] for p in "lms")
        )
        for measure, field in MEASURE_FIELDS.items()
    }
    return (
        filter_chart_cohort(records)
        .withColumn("x", F.col("month_no").cast("double"))
        .join(broadcast_if_small(lms_df), ["gender", "x"], "left")
        .withColumns(z_scores)
        .drop("x", *MEASURE_FIELDS)
    )


def summarise_undernutrition_by_month(
    visits: DataFrame, charts: DataFrame
) -> DataFrame:
    """Compute monthly underweight and stunting counts and prevalence for children under two."""
    indicators = {"underweight": F.col("weight_z"), "stunted": F.col("length_z")}
    child_flags_df = (
        compute_z_scores(visits, charts)
        .filter(F.col("date").isNotNull())
        .groupBy(month_start(F.col("date")).alias("month_start"), "babyid")
        .agg(
            *(
                F.bool_or(z < UNDERNUTRITION_Z).alias(name)
                for name, z in indicators.items()
            )
        )
    )
    return child_flags_df.groupBy("month_start").agg(
        F.count("*").alias("children"),
        *(F.count_if(name).alias(name) for name in indicators),
        *(F.avg(F.col(name).cast("int")).alias(f"{name}_share") for name in indicators),
    )


def compute_chart_change_impact(
    records: DataFrame, charts: DataFrame, draft_charts: DataFrame
) -> DataFrame:
    """Count readings whose flag would change under the draft charts, per gender and measure."""
    draft_bands_df = draft_charts.groupBy("gender", "measure", "x").agg(
        F.min("p2").alias("draft_p2"), F.max("p98").alias("draft_p98")
    )
    readings_df = join_reading_bands(records, charts).filter(
        F.col("reading").isNotNull()
    )
    current_flag = F.col("out_of_range")
    draft_flag = growth.out_of_range(
        F.col("reading"), F.col("draft_p2"), F.col("draft_p98")
    )
    return (
        join_charts(readings_df, draft_bands_df)
        .groupBy("gender", "measure")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(current_flag).alias("flagged_now"),
            F.count_if(draft_flag & ~current_flag).alias("newly_flagged"),
            F.count_if(current_flag & ~draft_flag).alias("no_longer_flagged"),
        )
    )


def compute_target_ratios(visits: DataFrame) -> DataFrame:
    """Compute each visit's age-based growth targets and its reading-to-target ratios."""
    fields_by_name = {
        _measure_base_name(measure): field for measure, field in MEASURE_FIELDS.items()
    }
    targets = {
        f"target_{name}": growth.growth_target(field, F.col("agedays"), F.col("gender"))
        for name, field in fields_by_name.items()
    }
    ratios = (
        (F.col(field) / F.col(f"target_{name}")).alias(f"{name}_ratio")
        for name, field in fields_by_name.items()
    )
    return visits.withColumns(targets).select("obs_id", *targets, *ratios)


def find_percentile_crossings(
    visits: DataFrame,
    charts: DataFrame,
    min_lines_crossed: int = 2,
    segment_rows: int = histories.SEGMENT_ROWS,
) -> DataFrame:
    """Find visits where a child's weight fell at least ``min_lines_crossed`` percentile lines."""
    weights_df = (
        visits.filter(F.col("agedays") <= growth.MAX_CHART_DAY)
        .withColumn("measure", F.lit("weight_for_age"))
        .withColumn("month_no", growth.chart_month(F.col("agedays")))
    )
    channels_df = join_charts(weights_df, charts, how="inner").withColumn(
        "channel", growth.percentile_channel(F.col("weightkg"))
    )
    return (
        histories.with_previous(
            channels_df, ["obs_id", "agedays", "channel"], segment_rows
        )
        .filter(F.col("previous_channel") - F.col("channel") >= min_lines_crossed)
        .select(
            "obs_id",
            "babyid",
            "previous_obs_id",
            "previous_channel",
            "channel",
            (F.col("agedays") - F.col("previous_agedays")).alias("days_between"),
        )
    )


def compute_cohort_percentiles(records: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute the cohort's exact percentiles by month of age, alongside the reference median."""
    keys = ["gender", "measure", "month_no"]
    percentiles_df = compute_exact_quantiles(
        unpivot_readings(records), keys, "reading", CHART_QUANTILES
    )
    medians_df = charts.select(
        "gender", "measure", "x", F.col("p50").alias("standard_p50")
    )
    return join_charts(percentiles_df, medians_df).select(
        *keys, "n", *CHART_QUANTILES, "standard_p50"
    )


def fit_growth_targets(visits: DataFrame) -> DataFrame:
    """Fit least-squares weight and length targets at birth, one and five years, per gender.

    The piecewise linear model is ``at_birth + first_rise * u + later_rise * v``, where ``u`` and
    ``v`` are the elapsed fractions of the child's first year and of the next four years. A single
    aggregation computes the covariances, and the two coefficients are solved in closed form.
    """
    years = growth.clamp(F.col("agedays") / growth.DAYS_PER_YEAR, 0.0, 5.0)
    u, v = growth.segment_fractions(F.col("years"), [0, 1, 5])
    points_df = (
        visits.filter(F.col("gender").isin(*GENDERS))
        .withColumn("years", years)
        .withColumns({"u": u, "v": v})
        .unpivot(["gender", "years", "u", "v"], ["weightkg", "lengthcm"], "field", "y")
    )
    age = F.col("years")
    age_ranges = (F.when(age < 1, age), F.when(age == 1, age), F.when(age > 1, age))
    moments_df = points_df.groupBy("gender", "field").agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in "uvy"),
        *(
            F.covar_pop(a, b).alias(a + b)
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        ),
        F.array(
            *(agg_fn(ages) for ages in age_ranges for agg_fn in (F.min, F.max))
        ).alias("ends"),
    )
    # A unique solution needs at least three distinct ages that do not all lie on one segment.
    has_unique_solution = (
        (F.size(F.array_distinct(F.array_compact("ends"))) >= 3)
        & (F.array_min("ends") < 1)
        & (F.array_max("ends") > 1)
    )
    return (
        moments_df.filter(has_unique_solution)
        .selectExpr(
            "*",
            "try_divide(uy * vv - vy * uv, uu * vv - uv * uv) AS first_rise",
            "try_divide(vy * uu - uy * uv, uu * vv - uv * uv) AS later_rise",
        )
        .selectExpr("*", "y - first_rise * u - later_rise * v AS at_birth")
        .selectExpr(
            "gender",
            "field",
            "n",
            "at_birth",
            "at_birth + first_rise AS at_one_year",
            "at_birth + first_rise + later_rise AS at_five_years",
            "sqrt(greatest(yy - first_rise * uy - later_rise * vy, 0)) AS rmse",
        )
    )


def _measure_base_name(measure: str) -> str:
    return measure.removesuffix("_for_age")
