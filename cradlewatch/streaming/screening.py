"""Streaming queries over the screening log, which has late, out-of-order and duplicate rows.

Deduplicating arbitrarily late rows requires state that grows with the log. The state is
partitioned by ``obs_id``, and ``session.apply_preferred_settings`` configures Spark to store it
on disk in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cradlewatch.functions import calendar
from cradlewatch.functions.labels import HIGH
from cradlewatch.operators import metrics, screening
from cradlewatch.operators.cleaning import visits
from cradlewatch.sources.stored_table import KeyedTable
from cradlewatch.streaming import sinks

REFERRAL_SECONDS = 24 * 60 * 60
_MICROS_PER_SECOND = 1_000_000
_MODEL_WEEK_KEYS = ["model", "week_start"]


def start_weekly_metrics(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting accuracy, macro-F1 and confusion matrix ``cells`` per model and UTC week."""
    week_start = calendar.week_start(calendar.utc_day(F.col("scored_at")))
    cells = metrics.confusion_cells(
        screening.get_labelled_predictions(log, week_start=week_start), _MODEL_WEEK_KEYS
    )
    return sinks.upsert_into_table(
        cells, _group_cells_by_week, _open_weekly_table, folder, every
    )


def read_weekly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _open_weekly_table(spark, folder).read().drop("year")


def find_referrals(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return High predictions scored within a day of their visit's arrival (batch or streaming)."""
    visits_df = visits(records).select("obs_id", "babyid", "agedays", "received_at")
    high_risk_df = log.filter(F.col("prediction") == HIGH).select(
        "obs_id", "model", "scored_at"
    )
    wait_seconds = (
        F.unix_micros("scored_at") - F.unix_micros("received_at")
    ) / _MICROS_PER_SECOND
    return (
        visits_df.join(high_risk_df.distinct(), "obs_id")
        .filter(wait_seconds.between(0, REFERRAL_SECONDS))
        .select(
            "obs_id",
            "model",
            "babyid",
            "agedays",
            F.floor(wait_seconds).alias("wait_seconds"),
        )
    )


def start_referrals(
    records: DataFrame, log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each referral once both its visit and prediction have arrived."""
    return sinks.append_to_table(find_referrals(records, log), folder, every)


def _open_weekly_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", "year", _recompute_metrics)


def _group_cells_by_week(cells: DataFrame) -> DataFrame:
    cells_array = F.collect_list(F.struct("label", "prediction", "n")).alias("cells")
    return (
        cells.groupBy(*_MODEL_WEEK_KEYS)
        .agg(cells_array)
        .withColumn("year", F.year("week_start"))
    )


def _recompute_metrics(weeks: DataFrame) -> DataFrame:
    # Cell counts only increase, so the maximum across batches is the latest value.
    cells = (
        weeks.select(*_MODEL_WEEK_KEYS, F.inline("cells"))
        .groupBy(*_MODEL_WEEK_KEYS, "label", "prediction")
        .agg(F.max("n").alias("n"))
    )
    return metrics.summary(cells, _MODEL_WEEK_KEYS).join(
        _group_cells_by_week(cells), _MODEL_WEEK_KEYS
    )
