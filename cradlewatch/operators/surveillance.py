"""Clinical surveillance metrics for visits enriched with clinical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.functions import clinical, labels
from cradlewatch.functions.common import map_lookup
from cradlewatch.operators import histories

RISK_FLAGS = (
    "low_birth_weight",
    "premature",
    *clinical.WARNING_SIGNS.values(),
    "mr1_overdue",
    "mr2_overdue",
)
VITALS = ("temperature", "heartratebpm", "respiratoryratebpm", "oxygensaturation")
VITAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def count_warning_signs(visits: DataFrame) -> DataFrame:
    """Count the four warning signs by age group and feeding type, including all subtotals."""
    breakdowns = {0b00: "both", 0b01: "age_group", 0b10: "feedingtype", 0b11: "total"}
    base_counts = visits.groupBy("age_group", "feedingtype").agg(
        *clinical.warning_sign_totals(),
        F.count_if(clinical.warning_sign_count() > 0).alias("any_sign"),
    )
    count_cols = base_counts.columns[2:]
    return (
        base_counts.cube("age_group", "feedingtype")
        .agg(
            map_lookup(F.grouping_id(), breakdowns, "string").alias("breakdown"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select("breakdown", "age_group", "feedingtype", *count_cols)
    )


def compute_risk_by_flag(
    visits: DataFrame, flags: Sequence[str] = RISK_FLAGS
) -> DataFrame:
    """Compute each flag's relative risk of a High staff rating, flagged vs. unflagged visits."""
    is_high_risk = F.col("label") == labels.HIGH

    def build_contingency_table(flag: str):
        is_flagged = F.col(flag) == 1
        return F.struct(
            F.lit(flag).alias("flag"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_flagged & is_high_risk).alias("high_flagged"),
            F.count_if(~is_flagged).alias("n_unflagged"),
            F.count_if(~is_flagged & is_high_risk).alias("high_unflagged"),
        )

    rated = visits.withColumn("label", labels.health_risk()).filter(
        F.col("label").isNotNull()
    )
    counts = rated.agg(
        F.array(*map(build_contingency_table, flags)).alias("tables")
    ).select(F.inline("tables"))
    risks = (
        F.try_divide(f"high_{group}", f"n_{group}")
        for group in ("flagged", "unflagged")
    )
    return counts.withColumn("relative_risk", F.try_divide(*risks))


def compute_rolling_fever_rate(visits: DataFrame) -> DataFrame:
    """Compute the trailing 7-day fever rate by age group and day, for visits with a temperature."""
    daily_counts = (
        visits.dropna(subset=["date", "temperature"])
        .groupBy("age_group", F.col("date").alias("visit_date"))
        .agg(F.count("*").alias("measured"), F.sum("fever_flag").alias("fevers"))
    )
    window = (
        Window.partitionBy("age_group")
        .orderBy(F.unix_date("visit_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "measured_7d": F.sum("measured").over(window),
            "fevers_7d": F.sum("fevers").over(window),
        }
    ).withColumn("fever_rate_7d", F.col("fevers_7d") / F.col("measured_7d"))


def find_warning_episodes(
    visits: DataFrame, segment_rows: int = histories.SEGMENT_ROWS
) -> DataFrame:
    """Find each child's episodes of consecutive visits with fever or low oxygen."""
    aggregations = {
        "max_temperature": (F.max, "temperature"),
        "min_oxygen": (F.min, "oxygensaturation"),
    }
    return histories.runs(
        visits, clinical.fever_or_low_oxygen(), aggregations, segment_rows
    ).select(
        F.col("first.obs_id").alias("first_obs_id"),
        "babyid",
        "visits",
        F.col("first.agedays").alias("start_agedays"),
        F.col("last.agedays").alias("end_agedays"),
        *aggregations,
        F.col("ended").alias("resolved"),
    )


def compute_risk_transitions(
    visits: DataFrame, segment_rows: int = histories.SEGMENT_ROWS
) -> DataFrame:
    """Aggregate risk-level transitions between each child's consecutive rated visits."""
    rated = visits.filter(F.col("risklevel").isin(*labels.RISK_LEVELS))
    transitions = (
        histories.with_previous(rated, ["risklevel", "agedays"], segment_rows)
        .filter(F.col("previous_risklevel").isNotNull())
        .withColumnsRenamed(
            {"previous_risklevel": "from_level", "risklevel": "to_level"}
        )
        .groupBy("from_level", "to_level")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("babyid").alias("children"),
            F.avg(F.col("agedays") - F.col("previous_agedays")).alias("mean_days"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_level")
    )
    return transitions.select(
        "from_level",
        "to_level",
        "transitions",
        "children",
        share.alias("share"),
        "mean_days",
    )


def estimate_vital_percentiles(
    visits: DataFrame,
    percentiles: Sequence[int] = VITAL_PERCENTS,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate vital sign percentiles per age band, with rank error at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_exprs = (
        F.struct(
            F.lit(vital).alias("vital"),
            F.count(vital).alias("n"),
            F.percentile_approx(vital, fractions, accuracy).alias("estimates"),
        )
        for vital in VITALS
    )
    return (
        visits.groupBy(clinical.vital_band(F.col("agedays")).alias("age_band"))
        .agg(F.array(*percentile_exprs).alias("vitals"))
        .select("age_band", F.inline("vitals"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), F.col("index")))
        .select("age_band", "vital", "pct", "n", "estimate")
    )
