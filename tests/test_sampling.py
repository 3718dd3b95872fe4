from collections import Counter

import pytest
from pyspark.sql import functions as F

from cradlewatch.ml.sampling import (
    balanced_class_weight,
    count_rows_by_class,
    allocate_test_quotas,
    stratified_split,
)
from cradlewatch.operators.bounded import create_small_table
from tests.building import collect_tuples


def make_labelled_df(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_small_table(spark, list(enumerate(labels)), "id bigint, label int")


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([75, 20, 5], [15, 4, 1]),
        ([4, 4, 4], [1, 1, 1]),
        ([3, 3, 3], [1, 1, 0]),
        ([2, 99], [0, 21]),
    ],
)
def test_quotas_are_allocated_by_largest_remainder_then_lowest_label(sizes, quotas):
    assert list(allocate_test_quotas(dict(enumerate(sizes))).values()) == quotas


def test_stratified_split_is_exact_uniform_and_deterministic(spark):
    df = make_labelled_df(spark, 7_501, 2_000, 499, 2)
    test_rows = collect_tuples(
        stratified_split(df, "id").filter("is_test"), "id", "label"
    )
    assert Counter(label for _, label in test_rows) == +Counter(
        allocate_test_quotas(count_rows_by_class(df))
    )
    counts_by_id_range = Counter(
        row_id // 2_500 for row_id, label in test_rows if row_id < 7_500
    )
    assert all(440 < count < 560 for count in counts_by_id_range.values())

    shuffled_df = df.orderBy(F.desc("id")).repartition(5)
    split_df = stratified_split(shuffled_df, "id", sorted_rows=1)
    assert collect_tuples(split_df.filter("is_test"), "id", "label") == test_rows
    assert (
        collect_tuples(
            stratified_split(df, "id", seed=1).filter("is_test"), "id", "label"
        )
        != test_rows
    )


def test_stratified_split_rejects_single_row_class_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="label 1"):
        stratified_split(make_labelled_df(spark, 9, 1), "id")
    assert stratified_split(make_labelled_df(spark), "id").count() == 0


def test_balanced_weights_give_each_class_the_same_total(spark):
    df = make_labelled_df(spark, 75, 20, 5)
    weights_df = df.select(
        "label", balanced_class_weight(count_rows_by_class(df)).alias("weight")
    ).distinct()
    assert dict(collect_tuples(weights_df)) == pytest.approx(
        {0: 4 / 9, 1: 5 / 3, 2: 20 / 3}
    )
