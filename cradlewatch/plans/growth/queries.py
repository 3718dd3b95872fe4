"""Growth assessment against reference charts and targets."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs import growth as growth_jobs
from cradlewatch.operators import growth
from cradlewatch.plans.dataset import Dataset
from cradlewatch.sources.editions import parse_chart_files


def validate_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boys' weights and girls' lengths outside the chart range in the first two years."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("observations", "growth_standards")
    return growth_jobs.validate_growth(
        spark, *input_paths, dataset.output("growth-validation")
    )


def growth_band_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check weight, length and head circumference against chart bands for the first two years."""
    dataset = Dataset(spark, data_dir)
    return growth.compute_band_flags(dataset.records(), dataset.charts())


def weight_for_length_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low or high weight-for-length in children under two."""
    dataset = Dataset(spark, data_dir)
    return growth.flag_weight_for_length(dataset.records(), dataset.charts())


def growth_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight, length and head circumference z-scores for the first two years."""
    dataset = Dataset(spark, data_dir)
    z_scores = growth.compute_z_scores(dataset.records(), dataset.charts())
    return z_scores.select("obs_id", "month_no", "weight_z", "length_z", "head_z")


def growth_target_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each visit's measurements by their age targets, including ages beyond the charts."""
    return growth.compute_target_ratios(Dataset(spark, data_dir).visits())


def growth_percentile_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faltering growth: weights that dropped across two or more percentile lines."""
    dataset = Dataset(spark, data_dir)
    return growth.find_percentile_crossings(dataset.visits(), dataset.charts())


def cohort_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact growth percentiles for the observed cohort."""
    dataset = Dataset(spark, data_dir)
    return growth.compute_cohort_percentiles(dataset.records(), dataset.charts())


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weight and length targets at birth, one year and five years to the visit data."""
    return growth.fit_growth_targets(Dataset(spark, data_dir).visits())


def undernutrition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly prevalence of underweight and stunting in children under two."""
    dataset = Dataset(spark, data_dir)
    return growth.summarise_undernutrition_by_month(dataset.visits(), dataset.charts())


def chart_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the growth flags that the draft charts would raise or clear."""
    dataset = Dataset(spark, data_dir)
    draft_charts = parse_chart_files(
        dataset.table("edition_files").filter("kind = 'growth'")
    )
    return growth.compute_chart_change_impact(
        dataset.records(), dataset.charts(), draft_charts
    )
