"""Evaluate screening models from their prediction log.

A log has ``obs_id``, ``model``, ``label``, ``prediction`` and ``scored_at``. Rows with the same
``obs_id`` and ``model`` are duplicate deliveries and are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions import calendar, clinical
from cradlewatch.functions.labels import HIGH, LOW
from cradlewatch.operators import metrics
from cradlewatch.operators.bounded import broadcast_if_small


def get_labelled_predictions(log_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return deduplicated log rows that have a label and a prediction, with any ``extra_cols``."""
    labelled_df = log_df.filter(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return labelled_df.select(
        "obs_id", "model", "label", "prediction", *aliased_cols
    ).distinct()


def count_confusion_cells(log_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix counts for each model."""
    return metrics.confusion_cells(get_labelled_predictions(log_df))


def build_leaderboard(log_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return each model's summary metrics and rank. ``models_df`` gives the tie-break order."""
    ranked_df = _rank_models(metrics.summary(count_confusion_cells(log_df)), models_df)
    return ranked_df.withColumn("is_best", F.col("place") == 1)


def select_best_by_month(log_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the top-ranked model and the runner-up for each UTC month."""
    keys = ["month_start", "model"]
    monthly_df = get_labelled_predictions(
        log_df, month_start=calendar.month_start(calendar.utc_day(F.col("scored_at")))
    )
    ranked_df = _rank_models(
        metrics.summary(metrics.confusion_cells(monthly_df, keys), keys),
        models_df,
        keys[:1],
    )
    return ranked_df.groupBy("month_start").agg(
        *(F.min_by(name, "place").alias(name) for name in ("model", "n", "macro_f1")),
        F.max("place").alias("n_models"),
        F.max(F.when(F.col("place") == 2, F.col("model"))).alias("runner_up"),
    )


def compute_metrics_by_subgroup(
    log_df: DataFrame,
    visits: DataFrame,
    subgroup_cols: tuple[str, ...] = ("age_group", "gender"),
) -> DataFrame:
    """Compute each model's metrics for visits grouped by ``subgroup_cols``."""
    keys = ["model", *subgroup_cols]
    joined_df = get_labelled_predictions(log_df).join(
        visits.select("obs_id", *subgroup_cols), "obs_id"
    )
    high_recall = metrics.recall_of(HIGH).alias("high_recall")
    return metrics.summary(
        metrics.confusion_cells(joined_df, keys), keys, high_recall
    ).select(*keys, "n", "accuracy", "macro_f1", "high_recall")


def compare_model_pairs(log_df: DataFrame) -> DataFrame:
    """Compare agreement and correctness for each pair of models on the visits both scored.

    Visits are first counted by their pattern of predictions, at most one per model. Model pairs
    are then generated per distinct pattern rather than per visit.
    """
    is_correct = F.col("prediction") == F.col("label")
    prediction_struct = F.struct("model", "prediction", is_correct.alias("right"))
    patterns_df = (
        log_df.dropna(subset=["label", "prediction"])
        .groupBy("obs_id")
        .agg(F.sort_array(F.collect_set(prediction_struct)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("visits"))
    )
    remaining_predictions = F.slice("verdicts", F.col("index") + 2, F.size("verdicts"))
    pairs_df = patterns_df.select(
        "*", F.posexplode("verdicts").alias("index", "a")
    ).select("visits", "a", F.explode(remaining_predictions).alias("b"))
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    outcomes = {
        "n_agree": F.col("a.prediction") == F.col("b.prediction"),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs_df.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.sum("visits").alias("n_shared"),
        *(
            F.sum(F.when(condition, F.col("visits")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ),
    )


def find_missed_high_risk(log_df: DataFrame, visits: DataFrame) -> DataFrame:
    """Find high-risk visits that any model predicted as low risk, with their warning sign count."""
    missed_by = F.when(
        (F.col("label") == HIGH) & (F.col("prediction") == LOW), F.col("model")
    )
    scored_df = log_df.filter(F.col("prediction").isNotNull())
    # False negatives are rare, so filter to the affected visits before aggregating model sets.
    missed_ids_df = scored_df.filter(missed_by.isNotNull()).select("obs_id").distinct()
    false_negatives_df = (
        scored_df.join(missed_ids_df, "obs_id", "left_semi")
        .groupBy("obs_id")
        .agg(
            F.size(F.collect_set("model")).alias("n_scored"),
            F.sort_array(F.collect_set(missed_by)).alias("models"),
        )
    )
    warning_signs_df = visits.select(
        "obs_id", "babyid", clinical.warning_sign_count().alias("warning_signs")
    )
    return warning_signs_df.join(false_negatives_df, "obs_id").select(
        "obs_id",
        "babyid",
        "n_scored",
        F.size("models").alias("n_missed"),
        F.array_join("models", ",").alias("missed_by"),
        "warning_signs",
    )


def _rank_models(
    summary_df: DataFrame, models_df: DataFrame, partition_cols: list[str] | None = None
) -> DataFrame:
    joined_df = summary_df.join(broadcast_if_small(models_df), "model", "left")
    tie_breakers = (F.asc_nulls_last("declared_order"), F.col("model"))
    return metrics.ranked(joined_df, *tie_breakers, within=partition_cols or ()).drop(
        "declared_order"
    )
