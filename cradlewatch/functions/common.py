"""Shared helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value: Any, sql_type: str) -> Column:
    """Build an array or struct literal of any size from a JSON string that Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression. Use at most once per ``select``.

    Pushdown inlines the expression into the filter, re-evaluating it for every reference. Filters
    on a generator's output are not pushed down, so this passes the value through one unchanged.
    """
    return F.explode(F.array(expr))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bucketize(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of the first bucket whose inclusive upper bound is at least ``value``.

    There must be one more label than bounds, because the last bucket is unbounded.
    """
    *bounded_labels, last_label = labels
    case_expr = F.when(value > upper_bounds[-1], last_label)
    for bound, label in zip(upper_bounds, bounded_labels, strict=True):
        case_expr = case_expr.when(value <= bound, label)
    return case_expr


def map_lookup(key: Column, mapping: Mapping[Any, Any], sql_type: str) -> Column:
    """Look up ``key`` in a small mapping; null if not found."""
    case_expr = F.when(key.isNull(), None)
    for map_key, value in mapping.items():
        case_expr = case_expr.when(key == map_key, value)
    return case_expr.cast(sql_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def title(name: Column) -> Column:
    """Convert an identifier to title case: ``test_v1a`` becomes ``Test V1A``."""
    words = F.split(F.translate(name, "_", " "), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
