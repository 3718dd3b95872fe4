"""Read job inputs by path, from Parquet tables or raw CSV files from health posts and publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradlewatch.schema import TABLE_SCHEMAS
from cradlewatch.session import apply_preferred_settings
from cradlewatch.sources import editions
from cradlewatch.sources.csv_files import read_csv
from cradlewatch.sources.filesystem import Folder
from cradlewatch.sources.uploads import read_bodies
from cradlewatch.workspace import materialise, repartition_if_needed


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw visit records without enforcing a schema.

    CSV columns other than ``obs_id`` remain strings, so child ids need not be numeric.
    """
    if not _is_csv(apply_preferred_settings(spark), path):
        return spark.read.parquet(path)
    records = read_csv(spark, path)
    if "obs_id" in records.columns:
        return records.withColumn("obs_id", F.col("obs_id").cast("bigint"))
    return records


def with_record_ids(records: DataFrame) -> DataFrame:
    """Generate ``obs_id`` if the column is missing, materialising the result to keep ids stable."""
    if "obs_id" in records.columns:
        return records
    records_with_ids = records.select(
        F.monotonically_increasing_id().alias("obs_id"), "*"
    )
    return materialise(repartition_if_needed(records_with_ids), "numbered-records")


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read a schedule from a Parquet table or a published CSV file."""
    if _is_csv(spark, path):
        return editions.parse_schedule_files(read_bodies(spark, path))
    return spark.read.parquet(path)


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    """Read growth charts from Parquet or a folder of published CSVs named by gender and measure."""
    if _is_csv(spark, path):
        files = editions.label_chart_files(read_bodies(spark, path))
        return editions.parse_chart_files(files).drop("file_name")
    return spark.read.schema(TABLE_SCHEMAS["growth_standards"]).parquet(path)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.lower().endswith(".csv") or Folder(spark, path).has_match(
        "*.[cC][sS][vV]"
    )
