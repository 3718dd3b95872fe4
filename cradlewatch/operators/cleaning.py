"""Parse and clean raw records into typed visits."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions import cells
from cradlewatch.functions.common import with_pushdown_barrier
from cradlewatch.schema import CRITICAL_FIELDS, NUMERIC_FIELDS, REQUIRED_FIELDS

_CRITICAL_NUMERIC_FIELDS = tuple(
    field for field in CRITICAL_FIELDS if field in NUMERIC_FIELDS
)


def parse_number(name: str, sql_type: str) -> Column:
    """Parse a string or numeric column as a finite double."""
    return cells.number(name) if sql_type == "string" else cells.to_finite_double(name)


def parse_fields(
    records: DataFrame, names: Iterable[str] = REQUIRED_FIELDS
) -> dict[str, Column]:
    """Return a typed column expression for each named field present in ``records``."""
    dtypes = dict(records.dtypes)

    def parse_field(name: str) -> Column:
        if name in NUMERIC_FIELDS:
            return parse_number(name, dtypes[name])
        if dtypes[name] != "string":
            return F.col(name)
        return cells.day(name) if name == "date" else cells.text(name)

    return {name: parse_field(name) for name in names if name in dtypes}


def cast_fields(records: DataFrame) -> DataFrame:
    """Cast required fields, with null for missing or invalid values. Other columns pass through."""
    return records.withColumns(parse_fields(records))


def visits(records: DataFrame) -> DataFrame:
    """Parse records and drop those with a null in any critical field."""
    fields = parse_fields(records)
    numeric_struct = F.struct(
        *(fields.pop(name).alias(name) for name in _CRITICAL_NUMERIC_FIELDS)
    )
    return (
        records.withColumns(fields)
        .withColumn("_critical", with_pushdown_barrier(numeric_struct))
        .withColumns(
            {name: F.col(f"_critical.{name}") for name in _CRITICAL_NUMERIC_FIELDS}
        )
        .drop("_critical")
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in CRITICAL_FIELDS))
    )


def nullify_missing_tokens(records: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null. Other strings, even numeric ones, are unchanged."""
    string_fields = (
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name in REQUIRED_FIELDS
    )
    return records.withColumns({name: cells.text(name) for name in string_fields})
