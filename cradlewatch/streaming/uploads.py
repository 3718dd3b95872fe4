"""Streaming ingestion of visit files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cradlewatch.functions import calendar
from cradlewatch.operators import intake
from cradlewatch.sources import uploads
from cradlewatch.sources.stored_table import StoredTable
from cradlewatch.streaming import sinks

_PARTITION_COLUMN = "received_year"


def start_ingestion(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``records``, rejects to ``quarantine`` and a row per file to ``ledger``.

    Parsing never fails on malformed content, so a bad file cannot stop the stream. The ledger is
    written last, so a file appears in it only after all its records are stored.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_year_df = batch_df.withColumn(
            _PARTITION_COLUMN, F.year(calendar.utc_day(F.col("received_at")))
        )
        validated_df = uploads.materialise_records(
            intake.validate_upload_records(with_year_df)
        )
        outputs = {
            "records": uploads.get_accepted_records(validated_df),
            "quarantine": uploads.get_rejected_records(validated_df),
            "ledger": intake.build_file_ledger(
                validated_df, ["file_id", _PARTITION_COLUMN]
            ),
        }
        for table_name, output_df in outputs.items():
            table = _table(batch_df.sparkSession, folder, table_name)
            table.append(output_df, batch_id)
            table.compact()

    return sinks.start(files.writeStream.foreachBatch(ingest_batch), folder, every)


def read_ingested(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``records``, ``quarantine`` or ``ledger`` table."""
    return _table(spark, folder, table_name).read().drop(_PARTITION_COLUMN)


def _table(spark: SparkSession, folder: str, table_name: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/{table_name}", _PARTITION_COLUMN)
