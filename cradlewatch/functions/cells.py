"""Parse manually entered text, numbers and dates, returning null for invalid values.

Each function takes a column name. The rules are written in SQL because nearly every query applies
them to about twenty fields, and passing Spark one expression string is far cheaper than building
the same expression with many Column API calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values in any field. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than a plain cast, which also accepts values such as "1d", "0x1p3" and "2024-3".
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def is_missing(column: str) -> Column:
    return F.expr(f"coalesce(string(`{column}`) IN ({_MISSING_TOKENS_SQL}), true)")


def text(column: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.expr(f"if(`{column}` IN ({_MISSING_TOKENS_SQL}), NULL, `{column}`)")


def number(column: str) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; null if invalid."""
    # Fast path: most values start with 1-9 and end with a digit. The cast is strict enough for
    # those, so they skip the much slower regex.
    col = f"`{column}`"
    fast_path = (
        f"{col} >= '1' AND {col} < ':' AND contains('0123456789', substr({col}, -1))"
    )
    return F.expr(
        f"if(({fast_path}) OR {_rlike_sql(column, _NUMBER_PATTERN)}, {_finite_double_sql(column)}, NULL)"
    )


def to_finite_double(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_double_sql(column))


def parse_integer(column: str, sql_type: str) -> Column:
    """Parse an integer of ``sql_type``; null if the value is fractional or out of range."""
    value = number(column)
    int_value = F.coalesce(F.col(column).try_cast(sql_type), value.try_cast(sql_type))
    return F.when(value == F.rint(value), int_value)


def identifier(column: str) -> Column:
    """Parse a child ID consisting only of 1 to 18 digits; null if invalid."""
    return F.expr(
        f"if({_rlike_sql(column, _IDENTIFIER_PATTERN)}, try_cast(`{column}` AS bigint), NULL)"
    )


def day(column: str) -> Column:
    """Parse a YYYY-MM-DD date; null if invalid."""
    return F.expr(
        f"if({_rlike_sql(column, _DATE_PATTERN)}, try_cast(`{column}` AS date), NULL)"
    )


def _rlike_sql(column: str, pattern: str) -> str:
    return f"`{column}` RLIKE r'{pattern}'"


def _finite_double_sql(column: str) -> str:
    # Modulo infinity leaves finite values unchanged and maps non-finite values to NaN, so the
    # column is cast only once.
    return f"nanvl(try_cast(`{column}` AS double) % double('inf'), NULL)"
