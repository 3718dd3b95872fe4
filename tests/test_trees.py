import numpy as np
import pytest
from cradlewatch.ml.binning import bin_edges
from cradlewatch.ml.sampling import balanced_class_weight, count_rows_by_class
from cradlewatch.ml.training import TrainingSet
from tests.building import collect_column, vectors

FEATURE_NAMES = ["x", "y", "noise", "more noise"]


def collect_predictions(model, df):
    return collect_column(model.transform(df), "prediction", order="id")


def test_bin_edges_match_global_quantiles_despite_outliers(spark):
    values = np.append(
        1e6 + np.random.default_rng(0).normal(size=5_000) / 1e3, [-1e30, 1e200]
    )
    near_constant = np.append(np.ones(5_000), [0, 2])
    with TrainingSet(
        vectors(spark, np.c_[values, near_constant], [0] * 5_002), partitions=3
    ) as training_set:
        continuous_edges, near_constant_edges = bin_edges(
            training_set.value_spans(), 10
        )
    fractions_below = [(values < edge).mean() for edge in continuous_edges]
    assert fractions_below == pytest.approx(
        np.arange(1, 10) / 10, abs=0.003
    ) and near_constant_edges == [0.5, 1.5]


def reference_boosting_losses(features, labels, iterations):
    """Yield the mean log loss after each boosting iteration, fitting one tree and node at a time."""

    def compute_tree_output(node_mask, gradient, hessian, depth):
        def compute_gain(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        if not depth:
            return (
                node_mask * gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        splits = [
            values <= threshold
            for values in features.T
            for threshold in np.unique(values)
        ]
        left = max(
            splits,
            key=lambda split: compute_gain(node_mask & split)
            + compute_gain(node_mask & ~split),
        )
        return sum(
            compute_tree_output(node_mask & branch, gradient, hessian, depth - 1)
            for branch in (left, ~left)
        )

    one_hot = np.arange(3)[:, None] == labels
    probs = np.ones(one_hot.shape) * one_hot.mean(axis=1, keepdims=True)
    for _ in range(iterations):
        tree_outputs = [
            compute_tree_output(labels >= 0, y - p, p * (1 - p), 3)
            for y, p in zip(one_hot, probs, strict=True)
        ]
        probs = probs * np.exp(0.1 * 2 / 3 * np.array(tree_outputs))
        probs /= probs.sum(axis=0)
        yield -np.log(probs[one_hot]).mean()
