"""Shared column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark regexes, whitespace is exactly the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"

# The most common function words in each language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = tuple(sorted(set(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference, and for every element inside
    a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
