"""Class counts, balanced class weights and exact stratified train/test splitting."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cradlewatch.functions.common import map_lookup
from cradlewatch.functions.draws import DEFAULT_SEED, KeyedRandom
from cradlewatch.operators.bounded import collect_bounded

MAX_CLASSES = 100
TEST_FRACTION = Fraction(1, 5)
MAX_SORT_ROWS = 1_000_000
_BITS_PER_PASS = 8


def count_rows_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count for each non-null label, sorted by label."""
    counts_df = df.dropna(subset="label").groupBy("label").count()
    return dict(sorted(collect_bounded(counts_df, MAX_CLASSES, "classes")))


def balanced_class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return row weights that give each class the same total weight and sum to the row count."""
    weight_per_class = sum(class_counts.values()) / max(len(class_counts), 1)
    return map_lookup(
        F.col("label"),
        {label: weight_per_class / n for label, n in class_counts.items()},
        "double",
    )


def allocate_test_quotas(
    class_counts: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows across the classes.

    Uses the largest remainder method, with ties broken by the smaller label.
    """
    total = sum(class_counts.values())
    n_test = math.ceil(test_fraction * total)
    quotas = {label: n_test * size // total for label, size in class_counts.items()}
    labels_by_remainder = sorted(
        class_counts, key=lambda label: (-(n_test * class_counts[label] % total), label)
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_column: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    sorted_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Add an ``is_test`` flag that randomly selects exactly each class's quota of test rows.

    The test rows of a class are those with the smallest hashes of their unique id. Ranking a whole
    class would put most of the table in one task, so only the cutoff hash is computed: histograms
    narrow it down to a bucket of at most ``sorted_rows`` rows, and that bucket is sorted. The full
    rows are never shuffled, but the id and label columns are scanned several times, so the input
    should be materialised.
    """
    id_hash = F.shiftrightunsigned(KeyedRandom([id_column], seed).bits("split"), 1)
    hashed_df = df.dropna(subset="label").select(
        "label", id_hash.alias("draw"), id_column
    )

    shift = 63 - _BITS_PER_PASS
    histogram = _collect_histogram(hashed_df, shift)
    class_counts = Counter()
    for label, _, count in histogram:
        class_counts[label] += count
    if singleton_labels := sorted(
        label for label, size in class_counts.items() if size == 1
    ):
        raise ValueError(
            f"A class of one row cannot be split: label {singleton_labels[0]}"
        )
    quotas = allocate_test_quotas(class_counts, test_fraction)
    boundaries = {
        label: _find_quota_boundary(histogram, label, quota)
        for label, quota in quotas.items()
        if quota
    }

    while shift >= _BITS_PER_PASS and any(
        boundary.size > sorted_rows for boundary in boundaries.values()
    ):
        histogram = _collect_histogram(
            _filter_boundary_buckets(hashed_df, boundaries, shift),
            shift - _BITS_PER_PASS,
        )
        boundaries = {
            label: _find_quota_boundary(histogram, label, boundary.rank)
            for label, boundary in boundaries.items()
        }
        shift -= _BITS_PER_PASS

    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", id_column))
    cutoff_rank = map_lookup(
        F.col("label"),
        {label: boundary.rank for label, boundary in boundaries.items()},
        "bigint",
    )
    cutoffs_df = (
        _filter_boundary_buckets(hashed_df, boundaries, shift)
        .withColumn("rank", rank)
        .filter(F.col("rank") == cutoff_rank)
    )
    within_quota = {
        label: (id_hash < cutoff_hash)
        | ((id_hash == cutoff_hash) & (F.col(id_column) <= cutoff_id))
        for label, cutoff_hash, cutoff_id, _ in collect_bounded(
            cutoffs_df, MAX_CLASSES, "classes"
        )
    }
    is_test = map_lookup(F.col("label"), within_quota, "boolean")
    return df.withColumn("is_test", F.coalesce(is_test, F.lit(False)))


@dataclass(frozen=True)
class _QuotaBoundary:
    """Position of a class's last test row: its ``rank`` among the ``size`` rows in ``bucket``."""

    bucket: int
    size: int
    rank: int


def _collect_histogram(hashed_df: DataFrame, shift: int) -> list[Row]:
    counts_df = hashed_df.groupBy("label", F.shiftright("draw", shift)).count()
    return sorted(
        collect_bounded(counts_df, MAX_CLASSES << _BITS_PER_PASS, "class buckets")
    )


def _find_quota_boundary(histogram: list[Row], label: int, rank: int) -> _QuotaBoundary:
    for _, bucket, size in (row for row in histogram if row.label == label):
        if rank <= size:
            return _QuotaBoundary(bucket, size, rank)
        rank -= size
    raise RuntimeError("The rows changed while they were being split")


def _filter_boundary_buckets(
    hashed_df: DataFrame, boundaries: Mapping[int, _QuotaBoundary], shift: int
) -> DataFrame:
    buckets = {label: boundary.bucket for label, boundary in boundaries.items()}
    return hashed_df.filter(
        F.shiftright("draw", shift) == map_lookup(F.col("label"), buckets, "bigint")
    )
