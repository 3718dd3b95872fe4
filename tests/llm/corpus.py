"""Builders for small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null and empty texts, a duplicate row, a duplicate id, null ids, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one row that stands in the table twice over, word for word"),
    (9004, "one row that stands in the table twice over, word for word"),
    (9005, "two texts under the same id"),
    (9005, "the second of them is this one"),
    (None, "a text that has no id at all"),
    (None, None),
    (-7, "ÉCOLE école İstanbul ſ K 😀 x y \x00 \x1c\x85 end"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    row_dicts = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, pa.schema(column_types))
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_pages(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_conflicting_columns(df: DataFrame, extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal names, plus one needing quoting."""
    conflicting_names = {
        "row",
        "id_key",
        "text_key",
        "count",
        "sieve_word",
        "a.b",
        *extra_names.split(),
    }
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in sorted(conflicting_names)}
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ré", "su", "ta")
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with enough English stop words to pass the quality rules."""
    words = generate_words(rng, num_words)
    words[::4] = rng.choices(("the", "of", "and", "with"), k=len(words[::4]))
    return " ".join(words)


def collect_multiset(rows: Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-independent comparison, converting lists to tuples."""
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
