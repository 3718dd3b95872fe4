"""Job that validates visit records against the growth charts."""

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs.exchange import select_export_columns
from cradlewatch.operators import growth
from cradlewatch.operators.cleaning import cast_fields
from cradlewatch.sources.csv_files import write_csv
from cradlewatch.sources.locations import read_charts, read_records
from cradlewatch.sources.runs import publishing
from cradlewatch.workspace import write_table


def validate_growth(
    spark: SparkSession,
    records_path: str,
    charts_path: str,
    output_dir: str,
    all_measures: bool = False,
) -> DataFrame:
    """Report how many boys' weights and girls' lengths fall outside the growth chart ranges.

    Publishes and returns ``growth_summary``. No records are filtered out: all of them are also
    published as CSV in the ``observations`` directory.
    """
    records = read_records(spark, records_path)
    charts = read_charts(spark, charts_path)
    exported = select_export_columns(records)
    checks = growth.ALL_CHECKS if all_measures else growth.ROUTINE_CHECKS
    summary = growth.summarise_validation(
        cast_fields(records.select(exported.columns)), charts, checks
    )
    with publishing(spark, output_dir) as run_dir:
        write_csv(exported, f"{run_dir}/observations")
        return write_table(summary, f"{run_dir}/growth_summary")
