"""Parse published editions of the vaccine schedule and growth charts from CSV text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.functions import cells
from cradlewatch.sources import csv_bodies

# Header names in a published schedule. Output columns use the same names in lower case.
SCHEDULE_HEADINGS = ("id", "Age", "In_days", "Vaccine", "Dose", "Notes")

# Header-to-column mapping for chart axes. Each published chart is keyed by one of them.
CHART_AXES = {"Month": "month", "Length": "length"}

# Header-to-column mapping for the remaining chart columns.
CHART_HEADINGS = {
    "L": "l",
    "M": "m",
    "S": "s",
    "2nd (2.3rd)": "p2",
    "5th": "p5",
    "10th": "p10",
    "25th": "p25",
    "50th": "p50",
    "75th": "p75",
    "90th": "p90",
    "95th": "p95",
    "98th (97.7th)": "p98",
}

# Patterns for inferring gender and measure from a chart's file name, matched case-insensitively.
_GENDER_PATTERNS = {"Female": "girl|female", "Male": "boy|male"}
_MEASURE_PATTERNS = {
    "weight_for_length": "weight.for.length",
    "weight_for_age": "weight.for.age",
    "length_for_age": "length.for.age",
    "head_for_age": "head.(circumference.)?for.age",
}


def parse_schedule_files(files: DataFrame) -> DataFrame:
    """Parse schedule files into typed rows. ``postnatal`` marks entries due at or after birth."""
    entries = csv_bodies.records(
        files, {name: name.lower() for name in SCHEDULE_HEADINGS}
    ).select(
        "file_name",
        "record_no",
        cells.parse_integer("id", "bigint").alias("id"),
        cells.text("age").alias("age"),
        cells.number("in_days").alias("in_days"),
        cells.text("vaccine").alias("vaccine"),
        cells.parse_integer("dose", "int").alias("dose"),
        cells.text("notes").alias("notes"),
    )
    return entries.withColumn(
        "postnatal", F.coalesce(F.col("in_days") >= 0, F.lit(False))
    )


def parse_chart_files(files: DataFrame) -> DataFrame:
    """Parse chart files into one long-format table keyed by ``gender``, ``measure`` and ``x``."""
    records = csv_bodies.records(files, CHART_AXES | CHART_HEADINGS)
    return records.withColumn("x", F.coalesce(*CHART_AXES.values())).select(
        "file_name",
        "gender",
        "measure",
        *(cells.number(name).alias(name) for name in ("x", *CHART_HEADINGS.values())),
    )


def label_chart_files(files: DataFrame) -> DataFrame:
    """Infer gender and measure from names like ``Boys-Weight-for-age.csv``; drop other files."""
    basename = F.replace(
        F.substring_index("file_name", "/", -1), F.lit("%20"), F.lit(" ")
    )

    def find_first_match(patterns: dict[str, str]) -> Column:
        return F.coalesce(
            *(
                F.when(basename.rlike(f"(?i){p}"), label)
                for label, p in patterns.items()
            )
        )

    labels = {
        "gender": find_first_match(_GENDER_PATTERNS),
        "measure": find_first_match(_MEASURE_PATTERNS),
    }
    return files.withColumns(labels).dropna(subset=list(labels))
