"""Find identifier mentions in text and label those whose format alone marks them as PII.

The patterns use possessive quantifiers and only match from the start of a character run. They match
the same text as their backtracking forms, but in linear time and without recursion on long runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.llm.columns import ascii_lower, let, extract_matches
from cradlewatch.llm.joins import DOC_KEY, document_key

SEED_PATTERNS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(SEED_PATTERNS)

# Candidate identifiers: an email address obfuscated with "at", a number in digit groups, or a
# token containing a digit or "@".
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w.@+/-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|\+?\(?[0-9]++(?:(?:\) ?| \(|[ ./-])[0-9]++)*+(?![\p{L}\w@])"
    r"|(?=[\p{L}_.+/-]*+[0-9@])[\p{L}\w@]++(?:[.+/-][\p{L}\w@]++)*+)"
)
_PREFILTER_PATTERN = r"[0-9@\[(]"
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


def context_words(name: str) -> Column:
    """Extract runs of letters from a text column, lowercasing ASCII letters."""
    return extract_matches(ascii_lower(F.col(name)), r"\p{L}+")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate match in each distinct document.

    The columns are ``DOC_KEY``, ``start`` and ``end`` in code points, ``value``, the seed ``kind``
    (null for a candidate), and the lowercased words ``before`` and ``after`` it, nearest first.
    """
    text = F.col("text")

    def scan(kind: str | None, pattern: str) -> Column:
        """Return each match with the length of the preceding gap and its left and right context."""

        def build_mentions(values: Column, gaps: Column) -> Column:
            def build_mention(value: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(kind).cast("string").alias("kind"),
                    index.alias("index"),
                    value.alias("value"),
                    F.length(gaps[index]).alias("gap"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("left"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("right"),
                )

            return F.transform(values, build_mention)

        def add_context(values: Column) -> Column:
            with_gaps = let(
                F.split(text, pattern), lambda gaps: build_mentions(values, gaps)
            )
            return F.when(F.size(values) > 0, with_gaps).otherwise(F.array())

        return let(extract_matches(text, pattern), add_context)

    scans = (
        scan(kind, pattern)
        for kind, pattern in {**SEED_PATTERNS, None: _CANDIDATE_PATTERN}.items()
    )
    keyed_docs = docs.filter(text.rlike(_PREFILTER_PATTERN)).select(
        *document_key(), "text"
    )
    matches = keyed_docs.select(*DOC_KEY, F.inline(F.concat(*scans))).distinct()
    window = Window.partitionBy(*DOC_KEY, "kind").orderBy("index")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(window)
    )
    return with_offsets.filter(
        _is_valid_identifier(F.col("kind"), F.col("value"))
    ).select(
        *DOC_KEY,
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        "kind",
        F.slice(F.reverse(context_words("left")), 1, 2).alias("before"),
        F.slice(context_words("right"), 1, 2).alias("after"),
    )


def _is_valid_identifier(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(kind.isNotNull() | (F.length(value) >= _MIN_CANDIDATE_CHARS))
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(extract_matches(F.reverse(digits), "[0-9]"), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
