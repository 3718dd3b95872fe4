import datetime
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cradlewatch.functions import cells
from cradlewatch.operators.bounded import create_small_table


def read(spark, parser, texts):
    df = create_small_table(spark, [(text,) for text in texts], "cell string")
    return [row[0] for row in df.select(parser("cell")).collect()]


def test_parses_padded_signed_and_scientific_notation_numbers(spark):
    texts = [" 3.5 ", "1e2", "+.5", "-7.", "1E-2", "007"]
    assert read(spark, cells.number, texts) == [3.5, 100, 0.5, -7, 0.01, 7]


def test_invalid_numbers_parse_to_null(spark):
    texts = [
        None,
        "",
        " ",
        "NA",
        "3,4",
        "1d",
        "1f",
        "1_0",
        "0x1p3",
        "inf",
        "1e999",
        "1\n",
        "３７",
    ]
    assert read(spark, cells.number, texts) == [None] * len(texts)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eEdx \t", max_size=6), min_size=100, unique=True))
def test_number_parsing_matches_python_reference(spark, texts):
    pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    values = [float(text) if pattern.fullmatch(text) else math.nan for text in texts]
    assert read(spark, cells.number, texts) == [
        v if math.isfinite(v) else None for v in values
    ]


def test_missing_tokens_match_exactly(spark):
    non_missing = [" NA", "na", "none", " "]
    texts = [*non_missing, *cells.MISSING_TOKENS]
    assert read(spark, cells.text, texts) == non_missing + [None] * len(
        cells.MISSING_TOKENS
    )


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "2024-02",
        "2024-02-09 ",
        "0000-01-01",
        "09/02/2024",
    ]
    dates = read(spark, cells.day, ["2024-02-29", *invalid_dates])
    assert dates == [datetime.date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_identifiers_are_up_to_eighteen_digits(spark):
    texts = ["007", "9" * 18, "1" * 19, " 1", "-1", "1.0"]
    assert read(spark, cells.identifier, texts) == [
        7,
        10**18 - 1,
        None,
        None,
        None,
        None,
    ]


def test_parses_integers_without_precision_loss(spark):
    texts = ["9007199254740993", "2.0", "1e2", "2.5", "1e30", "x"]
    numbers = read(spark, lambda name: cells.parse_integer(name, "bigint"), texts)
    assert numbers == [2**53 + 1, 2, 100, None, None, None]
