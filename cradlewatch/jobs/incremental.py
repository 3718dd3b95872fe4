"""Jobs that incrementally update stored tables as records arrive.

Each job processes the rows not yet in its ledger, regardless of their received timestamp. Jobs are
idempotent: they can be stopped, restarted or rerun at any time and still match a single full load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradlewatch.functions import calendar
from cradlewatch.operators.cleaning import visits
from cradlewatch.operators.preparation import prepare
from cradlewatch.operators.schedule import Schedule
from cradlewatch.schema import REQUIRED_FIELDS, VISIT_ORDER
from cradlewatch.sources import uploads
from cradlewatch.sources.ledger import Ledger
from cradlewatch.sources.locations import read_records, read_schedule
from cradlewatch.sources.stored_table import KeyedTable, StoredTable, hash_bucket

UNDATED = "undated"

_STATUS_COLUMNS = (
    *VISIT_ORDER,
    "weightkg",
    "lengthcm",
    "immunizationsdone",
    "risklevel",
    "past_due_doses",
)
_DAY_KEY = ("babyid", "date", "visit_month")
_DAY_FIELDS = tuple(name for name in REQUIRED_FIELDS if name not in ("name", *_DAY_KEY))

# Sort order for selecting the latest version of a visit. Nulls sort first, so an upload takes
# precedence over an observation with the same received_at.
_VERSION_ORDER = ("received_at", "file_id", "record_no", "obs_id")


def update_child_status(
    spark: SparkSession,
    records_path: str,
    schedule_path: str,
    table_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Upsert one row per child with the visit count and the status at the latest visit.

    Visits are ordered by the child's age, so late-arriving records never overwrite a newer status.
    """
    table = child_status_table(spark, table_dir)
    records = read_records(spark, records_path)
    schedule = Schedule.of(read_schedule(spark, schedule_path))
    for batch_id, batch in Ledger(table, "obs_id").new_batches(records, batches):
        count_columns = {
            "past_due_doses": F.col("past_due_vaccines_count"),
            "visits": F.lit(1),
        }
        table.upsert(prepare(batch, schedule).withColumns(count_columns), batch_id)
    table.compact()
    return table.read().drop("bucket")


def child_status_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, "bucket", _aggregate_child_status)


def _aggregate_child_status(statuses: DataFrame) -> DataFrame:
    return (
        statuses.groupBy("babyid")
        .agg(
            F.sum("visits").alias("visits"),
            F.max(F.struct(*_STATUS_COLUMNS)).alias("latest"),
        )
        .select("babyid", "visits", "latest.*", hash_bucket("babyid"))
    )


def load_visit_months(
    spark: SparkSession,
    records_path: str,
    schedule_path: str,
    table_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Append processed records to a table partitioned by visit month, and summarise each month.

    Late-arriving records go to the partition for their visit month, not their arrival month.
    """
    table = StoredTable(spark, table_dir, "visit_month")
    schedule = Schedule.of(read_schedule(spark, schedule_path))
    records = read_records(spark, records_path)
    for batch_id, batch in Ledger(table, "obs_id").new_batches(records, batches):
        table.append(prepare(batch, schedule).select("*", _visit_month()), batch_id)
    table.compact()
    is_late = calendar.month_start(calendar.utc_day(F.col("received_at"))) > F.col(
        "date"
    )
    return (
        table.read()
        .groupBy("visit_month")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("babyid").alias("children"),
            F.sum("past_due_vaccines_count").alias("past_due_doses"),
            F.count_if(is_late).alias("late_rows"),
        )
    )


def merge_visits(
    spark: SparkSession, records_path: str, files_path: str, table_dir: str
) -> DataFrame:
    """Merge observations and uploaded files, keeping the latest record per child and date.

    ``versions`` counts the records per key. ``outcome`` shows whether an observation was ``kept``
    or ``updated``, or an upload was ``inserted``. Each file is merged once, even if resubmitted.
    """
    table = merged_visits_table(spark, table_dir)
    for batch_id, batch in Ledger(table, "obs_id").new_batches(
        read_records(spark, records_path), 1
    ):
        table.upsert(_to_visit_versions(batch, "kept"), batch_id)
    for batch_id, files in Ledger(table, "file_id").new_batches(
        read_records(spark, files_path), 1
    ):
        records = uploads.get_accepted_records(
            uploads.parse_and_validate_records(files)
        )
        table.upsert(_to_visit_versions(records, "inserted"), batch_id)
    table.compact()
    return table.read().drop("visit_month")


def merged_visits_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/visits", "visit_month", _get_latest_versions)


def _to_visit_versions(records: DataFrame, outcome: str) -> DataFrame:
    id_types = {"obs_id": "bigint", "file_id": "bigint", "record_no": "int"}
    null_ids = {
        c: F.lit(None).cast(t) for c, t in id_types.items() if c not in records.columns
    }
    audit_columns = {"outcome": F.lit(outcome), "versions": F.lit(1).cast("bigint")}
    return (
        visits(records)
        .filter(F.col("date").isNotNull())
        .withColumns({**null_ids, **audit_columns, "visit_month": _visit_month()})
        .select(*_DAY_KEY, *audit_columns, *_VERSION_ORDER, *_DAY_FIELDS)
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_versions = versions.groupBy(*_DAY_KEY).agg(
        F.sum("versions").alias("versions"),
        F.bool_or(F.col("outcome") != "inserted").alias("observed"),
        F.max(F.struct(*_VERSION_ORDER, *_DAY_FIELDS)).alias("winner"),
    )
    outcome = (
        F.when(F.col("winner.file_id").isNull(), "kept")
        .when(F.col("observed"), "updated")
        .otherwise("inserted")
    )
    return latest_versions.select(
        *_DAY_KEY, outcome.alias("outcome"), "versions", "winner.*"
    )


def _visit_month() -> Column:
    return F.coalesce(calendar.month_name(F.col("date")), F.lit(UNDATED)).alias(
        "visit_month"
    )
