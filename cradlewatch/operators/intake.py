"""Validate uploaded records to determine which to load and which to reject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions.common import concat_matching_names
from cradlewatch.operators.cleaning import parse_fields
from cradlewatch.schema import CRITICAL_FIELDS
from cradlewatch.sources import uploads

INCOMPLETE_REASON_PREFIX = "lacks critical fields: "


def validate_upload_records(files_df: DataFrame) -> DataFrame:
    """Run ``uploads.parse_and_validate_records`` and also reject records missing critical fields.

    A file with no records produces one row with a null ``record_no``.
    """
    parsed_df = uploads.parse_and_validate_records(files_df, keep_empty_files=True)
    values = parse_fields(parsed_df, CRITICAL_FIELDS)
    missing_fields = concat_matching_names(
        {name: value.isNull() for name, value in values.items()}
    )
    incomplete_reason = F.concat(
        F.lit(INCOMPLETE_REASON_PREFIX), F.nullif(missing_fields, F.lit(""))
    )
    return parsed_df.withColumn("refusal", F.coalesce("refusal", incomplete_reason))


def build_file_ledger(validated_df: DataFrame, file_key: list[str]) -> DataFrame:
    """Summarise each file's header validation status and its record counts by outcome."""
    is_record = F.col("record_no").isNotNull()
    reason = F.col("refusal")
    return validated_df.groupBy(*file_key, "accepted").agg(
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_record & ~reason.startswith(INCOMPLETE_REASON_PREFIX)).alias(
            "n_refused"
        ),
        F.count_if(is_record & reason.startswith(INCOMPLETE_REASON_PREFIX)).alias(
            "n_incomplete"
        ),
        F.count_if(reason.isNull()).alias("n_loaded"),
    )
