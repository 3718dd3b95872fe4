"""Tests for the model training queries, run on enough rows to give meaningful scores."""

import numpy as np
import pytest
from cradlewatch.plans.models import queries
from cradlewatch.plans.neighbours.queries import smote_oversample
from tests.building import macro_f1


def f1_gain_over_baseline(labels, predictions) -> float:
    majority_class = np.bincount(labels).argmax()
    return macro_f1(labels, predictions) - macro_f1(
        labels, [majority_class] * len(labels)
    )


def f1_gain_from_confusion(row) -> float:
    return f1_gain_over_baseline(*np.divmod(np.repeat(np.arange(9), row.confusion), 3))


def test_smote_oversamples_each_class_to_majority_class_size(spark, small_dir):
    rows = smote_oversample(spark, small_dir).collect()
    majority_size = np.bincount(
        [row.label for row in rows if not row.is_synthetic]
    ).max()
    assert np.bincount([row.label for row in rows]) == pytest.approx(
        [majority_size] * 3
    )
