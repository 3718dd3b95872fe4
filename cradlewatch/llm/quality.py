"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
Lines are split on line feeds, and blank lines are ignored. There is no shuffle and no Python runs
on the executors. Worst-case complexity is O(n log n) for a text of n words.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.llm.columns import (
    STOP_WORDS,
    WORD_PATTERN,
    let,
    extract_matches,
    text_or_empty,
)
from cradlewatch.operators.bounded import collect_bounded

REPEAT_WINDOW = 5
_MAX_RULES = 1_000


class Rule(NamedTuple):
    """Require ``count``, divided by ``per`` if set, to be between ``low`` and ``high`` inclusive.

    Ratios are unreliable on short texts, so a ratio rule applies only when ``per`` >= ``least``.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    least: int = 1


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
)

# Based on Rae et al. (2021), "Scaling Language Models", relaxed to support four languages.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=2, high=14),
    Rule("symbols", "n_symbols", "n_words", high=0.25),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02, least=50),
    Rule("few_letters", "n_letterless_words", "n_words", high=0.5),
    Rule("shouting", "n_capital_runs", "n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5, least=4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, least=4),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3, least=4),
)


def read_rules(table: DataFrame) -> list[Rule]:
    """Load rules from a table whose columns are ``Rule`` fields; nulls use the field defaults."""
    rows = collect_bounded(table, _MAX_RULES, "quality rules")
    return [
        Rule(**{k: v for k, v in row.asDict().items() if v is not None}) for row in rows
    ]


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts available to rules, ``failed_rules`` and ``kept`` per row.

    All counts are zero for null or empty text. Rows are evaluated independently, so duplicates and
    null ids are preserved, and empty input returns no rows. Thresholds are inclusive.
    """
    return docs.select("doc_id", _assessment_expr(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    assessed = docs.select(
        F.struct("*").alias("row"), _assessment_expr(rules, stop_words)
    )
    return assessed.filter("kept").select("row.*")


def _assessment_expr(rules: Sequence[Rule], stop_words: Iterable[str]) -> Column:
    """Build one expression that expands to all result columns, so filters do not recompute it."""
    text = text_or_empty("text")
    stop_word_variants = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    names: list[str] = []

    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = _quality_counts(text, words, lines, stop_word_variants)
        names.extend(counts)
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = (F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(
            *(counts[name].alias(name) for name in names),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda x: build_counts_struct(words, x)),
    )
    unknown = {name for rule in rules for name in (rule.count, rule.per)} - {
        None,
        *names,
    }
    if unknown:
        raise ValueError(
            f"Rules name unknown counts {sorted(unknown)}; there are {names}"
        )
    return F.inline(F.transform(F.array(counts), evaluate_rules))


def _quality_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_letterless_words": F.size(words) - count_matches(r"\p{L}\S*"),
        "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}+"),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value, applies = counts[rule.count], F.lit(True)
    if rule.per is not None:
        value = F.try_divide(value, counts[rule.per])
        applies = counts[rule.per] >= rule.least
    return applies & ((value < F.lit(rule.low)) | (value > F.lit(rule.high)))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by duplicate sliding windows (n-grams), compared by 64-bit hash."""

    def build_window_hashes(word_hashes: Column) -> Column:
        def hash_window(first_hash: Column, start: Column) -> Column:
            return F.xxhash64(
                first_hash,
                *(F.get(word_hashes, start + i) for i in range(1, REPEAT_WINDOW)),
            )

        return F.transform(
            F.slice(word_hashes, 1, F.size(word_hashes) - (REPEAT_WINDOW - 1)),
            hash_window,
        )

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window_hash, start: F.struct(
                window_hash.alias("code"), start.alias("at")
            ),
        )
        starts = let(F.sort_array(indexed), _duplicate_window_starts)
        all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_unique, 0).otherwise(let(starts, _count_covered_words))

    windows = let(
        F.transform(words, lambda word: F.xxhash64(word)), build_window_hashes
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_repeated_words)
    ).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(ordered, index - 1)
        next_window = F.get(ordered, index + 1)
        return (window["code"] == prev_window["code"]) | (
            window["code"] == next_window["code"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda total, n: total + n
    )
