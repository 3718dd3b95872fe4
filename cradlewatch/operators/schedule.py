"""Vaccine schedule lookups by age."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cradlewatch.functions.common import json_literal
from cradlewatch.operators.bounded import collect_bounded
from cradlewatch.operators.cleaning import parse_number

MAX_ENTRIES = 2_000
_ENTRIES_TYPE = "array<struct<id: bigint, in_days: double, vaccine: string, dose: int>>"


def filter_postnatal_entries(df: DataFrame) -> DataFrame:
    """Filter to entries due at or after birth. Duplicates are kept, since each counts as a dose."""
    in_days = parse_number("in_days", dict(df.dtypes)["in_days"])
    return df.select("id", in_days.alias("in_days"), "vaccine", "dose").filter(
        "in_days >= 0"
    )


@dataclass(frozen=True)
class Schedule:
    """Postnatal vaccine schedule entries, sorted by due age.

    Matching visits to the entries due by their age would require a range join. A schedule has
    only a few dozen entries, so it is inlined into the query plan instead. This avoids shuffling
    visits or comparing them with every entry, and works for both batch and streaming queries.
    """

    entries: tuple[Row, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Schedule":
        entries = collect_bounded(
            filter_postnatal_entries(df), MAX_ENTRIES, "schedule entries"
        )
        return cls(tuple(sorted(entries, key=lambda entry: entry.in_days)))

    def due_count(self, age_days_col: str = "agedays") -> Column:
        """Return the number of entries due by the age in ``age_days_col``."""
        counts_by_age = {
            entry.in_days: count for count, entry in enumerate(self.entries, start=1)
        }
        return F.expr(
            _build_step_function_sql(
                age_days_col, list(counts_by_age), [0, *counts_by_age.values()]
            )
        )

    def due(self, age_days_col: str = "agedays") -> Column:
        """Return an array of the entries due by the given age."""
        return F.slice(self._array(), 1, self.due_count(age_days_col))

    def coming(self, age_days_col: str = "agedays") -> Column:
        """Return an array of the entries not yet due at the given age, earliest first."""
        return F.slice(
            self._array(), self.due_count(age_days_col) + 1, len(self.entries)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame, with a 1-based ``entry_no`` ordered by due age."""
        exploded_df = spark.range(1).select(F.posexplode(self._array()))
        return exploded_df.select((F.col("pos") + 1).alias("entry_no"), "col.*")

    def _array(self) -> Column:
        return json_literal([entry.asDict() for entry in self.entries], _ENTRIES_TYPE)


def _build_step_function_sql(
    col_name: str, thresholds: list[float], values: list[int]
) -> str:
    """Build a SQL expression that performs a binary search over ascending ``thresholds``.

    It evaluates to ``values[i]``, where i is the number of thresholds at or below the column value.
    """
    if not thresholds:
        return str(values[0])
    middle = len(thresholds) // 2
    upper_sql = _build_step_function_sql(
        col_name, thresholds[middle + 1 :], values[middle + 1 :]
    )
    lower_sql = _build_step_function_sql(
        col_name, thresholds[:middle], values[: middle + 1]
    )
    return f"if(`{col_name}` >= {thresholds[middle]!r}D, {upper_sql}, {lower_sql})"
