"""Parse a column of CSV text into records and fields using built-in Spark string functions.

Spark's CSV reader applies one header to every file in a directory and cannot number records.
Here each body has its own header, so column order may differ between files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions.common import json_literal, with_pushdown_barrier

# A quote is special only at the start of a field. Possessive quantifiers keep matching
# linear-time and non-recursive regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AFTER_COMMA = rf",({_FIELD})"


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain split for the common no-quotes case."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(body: Column) -> Column:
    """Return the column names in the first record, or an empty array for a null or empty body."""
    first_record = F.regexp_extract(body, _RECORD, 1)
    return F.when(first_record != "", fields(first_record)).otherwise(
        F.array().cast("array<string>")
    )


def with_header(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each body's ``header`` and the 1-based ``positions`` of ``names`` (0 if missing)."""
    expected_names = json_literal(names, "array<string>")
    positions = F.transform(
        expected_names, lambda name: F.array_position("header", name)
    )
    files_with_header = files.withColumn("header", parse_header(F.col("body")))
    return files_with_header.withColumn("positions", positions.cast("array<int>"))


def records(
    files: DataFrame, column_map: Mapping[str, str], *, keep_empty_files: bool = False
) -> DataFrame:
    """Explode each file into one row per data record, including its ``with_header`` columns.

    Each row has a 1-based ``record_no``, the full ``fields`` array and a raw value for each entry
    in ``column_map``, which maps header names to output columns. Missing headers and fields past
    the end of a short record yield null. With ``keep_empty_files``, a file with no records yields
    one row of nulls.
    """
    raw_records = F.regexp_extract_all("body", F.lit(_RECORD), 1)
    data_records = F.slice(raw_records, 2, F.octet_length("body"))
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    field_exprs = (
        f"get(fields, positions[{i}] - 1) AS `{name}`"
        for i, name in enumerate(column_map.values())
    )
    return (
        with_header(files, list(column_map))
        .select("*", explode(data_records).alias("record_no", "record"))
        .withColumn("record_no", F.col("record_no") + 1)
        .withColumn("fields", with_pushdown_barrier(fields(F.col("record"))))
        .drop("body", "record")
        .selectExpr("*", *field_exprs)
    )
