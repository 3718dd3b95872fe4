"""Data quality audits of raw records: data dropped by cleaning and likely data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions import cells
from cradlewatch.functions.calendar import month_start, shifted, utc_day
from cradlewatch.functions.common import flag, concat_matching_names
from cradlewatch.operators.bounded import create_small_table
from cradlewatch.operators.cleaning import parse_fields
from cradlewatch.operators.quantiles import compute_exact_quantiles
from cradlewatch.schema import CATEGORY_SPELLINGS, CRITICAL_FIELDS, NUMERIC_FIELDS


def audit_numeric_fields(records: DataFrame) -> DataFrame:
    """Profile each numeric field: missing, unparseable and valid counts, plus min, max and mean."""
    # Readings have low cardinality, so aggregate first and parse each distinct value only once.
    grouped = records.unpivot([], list(NUMERIC_FIELDS), "field", "cell").groupBy(
        "field", "cell"
    )
    default_rows = [(field, None, 0) for field in NUMERIC_FIELDS]
    all_fields_df = create_small_table(
        records.sparkSession, default_rows, "field string, cell string, n bigint"
    )
    value = F.col("value")
    is_missing = cells.is_missing("cell")

    def count_where(condition: Column) -> Column:
        return F.sum(F.col("n") * flag(condition))

    return (
        all_fields_df.union(grouped.count())
        .withColumn("value", cells.number("cell"))
        .groupBy("field")
        .agg(
            count_where(is_missing).alias("n_missing"),
            count_where(~is_missing & value.isNull()).alias("n_unreadable"),
            count_where(value.isNotNull()).alias("n_numeric"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(
                F.sum(value * F.col("n")), count_where(value.isNotNull())
            ).alias("mean_value"),
        )
    )


def audit_category_spellings(records: DataFrame) -> DataFrame:
    """Report the frequency of each categorical value and whether its spelling is recognised."""
    spellings_df = records.unpivot([], list(CATEGORY_SPELLINGS), "field", "spelling")
    counts_df = spellings_df.groupBy(
        "field", cells.text("spelling").alias("spelling")
    ).agg(F.count("*").alias("n"))
    valid_pairs = [
        f"{field}={value}"
        for field, values in CATEGORY_SPELLINGS.items()
        for value in values
    ]
    return counts_df.withColumns(
        {
            "share": F.col("n") / records.agg(F.count("*")).scalar(),
            "recognised": F.concat_ws("=", "field", "spelling").isin(valid_pairs),
        }
    )


def check_critical_fields(records: DataFrame) -> dict[str, Column]:
    """Return column expressions listing a raw record's missing and unparseable critical fields."""
    values = parse_fields(records, CRITICAL_FIELDS)
    missing = {name: cells.is_missing(name) for name in CRITICAL_FIELDS}
    unparseable = {
        name: ~missing[name] & values[name].isNull()
        for name in CRITICAL_FIELDS
        if name in NUMERIC_FIELDS
    }
    return {
        "missing_fields": concat_matching_names(missing),
        "unreadable_fields": concat_matching_names(unparseable),
    }


def is_incomplete(records: DataFrame) -> Column:
    """Return a predicate matching exactly the raw records that preparation drops."""
    has_null = F.lit(False)
    for value in parse_fields(records, CRITICAL_FIELDS).values():
        has_null = has_null | value.isNull()
    return has_null


def find_incomplete_records(records: DataFrame) -> DataFrame:
    """Return the records that preparation drops, with their raw values and rejection reasons."""
    return records.filter(is_incomplete(records)).withColumns(
        check_critical_fields(records)
    )


def find_child_conflicts(visits: DataFrame) -> DataFrame:
    """Find children with inconsistent gender, birth weight or derived birth date across visits."""
    birth_date = shifted(F.col("date"), -F.floor("agedays").cast("double"))
    # Most visits repeat these values, so pre-aggregate to shrink the input to the distinct counts.
    versions_df = visits.groupBy(
        "babyid", "gender", "birthweightkg", birth_date.alias("birth_date")
    ).agg(F.count("*").alias("visits"))
    children_df = versions_df.groupBy("babyid").agg(
        F.sum("visits").alias("visits"),
        F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("birthweightkg").alias("n_birth_weights"),
        F.count_distinct("birth_date").alias("n_birth_dates"),
        F.min("birth_date").alias("first_birth_date"),
        F.max("birth_date").alias("last_birth_date"),
    )
    return children_df.filter(
        F.greatest("n_genders", "n_birth_weights", "n_birth_dates") > 1
    )


def compute_reporting_delays(visits: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 reporting delay in days for each visit month."""
    delays_df = visits.select(
        month_start(F.col("date")).alias("month_start"),
        F.datediff(utc_day(F.col("received_at")), "date").cast("double").alias("days"),
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return compute_exact_quantiles(delays_df, ["month_start"], "days", quantiles)
