"""Jobs that transform raw visit records into the processed table and report rejected records."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.operators import intake, quality
from cradlewatch.operators.preparation import prepare
from cradlewatch.operators.schedule import Schedule
from cradlewatch.schema import require_fields
from cradlewatch.sources import uploads
from cradlewatch.sources.locations import read_records, read_schedule
from cradlewatch.sources.runs import publishing
from cradlewatch.workspace import cached, repartition_if_needed, write_table


def prepare_records(
    spark: SparkSession,
    records_path: str,
    schedule_path: str,
    output_dir: str,
    keep_name: bool = False,
) -> DataFrame:
    """Derive clinical and vaccination features from a table of visit records.

    Publishes and returns the ``processed`` table. Fails fast if required fields are missing.
    """
    records = read_records(spark, records_path)
    require_fields(records.columns)
    schedule = Schedule.of(read_schedule(spark, schedule_path))
    with publishing(spark, output_dir) as run_dir:
        processed = prepare(
            repartition_if_needed(records), schedule, keep_name=keep_name
        )
        return write_table(processed, f"{run_dir}/processed")


def prepare_uploads(
    spark: SparkSession,
    uploads_dir: str,
    schedule_path: str,
    output_dir: str,
    keep_name: bool = False,
) -> DataFrame:
    """Derive clinical and vaccination features from a directory of CSV files, each with a header.

    Publishes and returns the ``processed`` table. Invalid files and records do not fail the job:
    they are written to ``refused_files`` or ``refused_records`` with a rejection reason. Empty and
    hidden files are also listed in ``refused_files``.
    """
    schedule = Schedule.of(read_schedule(spark, schedule_path))
    files = uploads.read_uploads(spark, uploads_dir)
    with publishing(spark, output_dir) as run_dir, cached(files):
        skipped = uploads.find_skipped_files(files, uploads_dir)
        records = uploads.materialise_records(intake.validate_upload_records(files))
        rejected = uploads.find_rejected_files(files).drop("accepted")
        rejected.unionByName(skipped, allowMissingColumns=True).write.parquet(
            f"{run_dir}/refused_files"
        )
        uploads.get_rejected_records(records).write.parquet(
            f"{run_dir}/refused_records"
        )
        processed = prepare(
            uploads.get_accepted_records(records), schedule, keep_name=keep_name
        )
        return write_table(processed, f"{run_dir}/processed")


def unpack_uploads(spark: SparkSession, files_path: str, output_dir: str) -> DataFrame:
    """Parse a table of CSV file contents into one table of raw records with named columns.

    Publishes and returns ``records``. A record is written to ``refused_records`` instead if its
    file is missing required fields or it has more fields than the header.
    """
    files = repartition_if_needed(read_records(spark, files_path))
    validated = uploads.materialise_records(uploads.parse_and_validate_records(files))
    with publishing(spark, output_dir) as run_dir:
        uploads.get_rejected_records(validated).write.parquet(
            f"{run_dir}/refused_records"
        )
        return write_table(
            uploads.get_accepted_records(validated), f"{run_dir}/records"
        )


def quarantine_records(
    spark: SparkSession, records_path: str, output_dir: str
) -> DataFrame:
    """Quarantine the records dropped during preparation so that staff can correct them.

    Publishes and returns ``quarantine``, which contains the raw values and rejection reasons.
    """
    records = read_records(spark, records_path)
    require_fields(records.columns)
    with publishing(spark, output_dir) as run_dir:
        return write_table(
            quality.find_incomplete_records(records), f"{run_dir}/quarantine"
        )
