"""Streaming jobs, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from cradlewatch.plans.dataset import Dataset
from cradlewatch.streaming import screening, uploads


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload stream and return the ledger of record outcomes for each file."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("live-uploads")
    uploads.start_ingestion(
        dataset.stream("upload_files"), output_dir
    ).awaitTermination()
    return uploads.read_ingested(spark, output_dir, "ledger")


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly accuracy and macro-F1 from the screening log stream."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("live-model-metrics")
    screening.start_weekly_metrics(
        dataset.stream("screening_log"), output_dir
    ).awaitTermination()
    weekly_metrics = screening.read_weekly_metrics(spark, output_dir)
    return weekly_metrics.select("model", "week_start", "n", "accuracy", "macro_f1")
