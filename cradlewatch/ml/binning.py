"""Quantize features to one byte each for histogram-based tree split finding.

Bin thresholds are computed from exact counts over all training rows, so they do not depend on
partitioning, and even rare values get a threshold.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from cradlewatch.ml.batches import Batch, Batches

MAX_BINS = 256

_SPANS_PER_CUT = 32
_SPAN_BYTES = 3 * 8

Edges = Sequence[Sequence[float]]


def value_spans(batches: Batches, n_features: int) -> list[np.ndarray]:
    """Return the count, minimum and maximum of disjoint value spans for each feature.

    Each pass splits the spans that hold too many rows for the finest binning. Span bounds are
    tightened to the observed values, so outliers add a pass instead of reducing precision.
    """
    cuts = [np.empty(0)] * n_features
    while True:
        size = _SPAN_BYTES * sum(len(points) + 1 for points in cuts)
        stats = batches.total(
            partial(_compute_span_stats, cuts), _merge_span_stats, size=size
        )
        stats = np.split(
            stats, np.cumsum([len(points) + 1 for points in cuts])[:-1], axis=1
        )
        spans = [feature_stats[:, feature_stats[0] > 0] for feature_stats in stats]
        inner_cuts = [_inner_cuts(*feature_spans) for feature_spans in spans]
        if not any(map(len, inner_cuts)):
            return spans
        cuts = [
            np.union1d(mins[1:], new_cuts)
            for (_, mins, _), new_cuts in zip(spans, inner_cuts)
        ]


def bin_edges(spans: Sequence[np.ndarray], n_bins: int) -> list[list[float]]:
    """Return each feature's bin edges: all midpoints between spans, or those nearest quantiles."""
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(f"The number of bins must be from 2 to {MAX_BINS}")
    edges = []
    for counts, mins, maxs in spans:
        midpoints = maxs[:-1] / 2 + mins[1:] / 2
        if len(midpoints) >= n_bins:
            cdf = counts.cumsum()[:-1] / counts.sum()
            nearest = np.searchsorted(
                (cdf[:-1] + cdf[1:]) / 2, np.arange(1, n_bins) / n_bins
            )
            midpoints = midpoints[np.unique(nearest)]
        edges.append(midpoints.tolist())
    return edges


def assign_bins(vectors: np.ndarray, edges: Edges) -> np.ndarray:
    """Return bin indices, one row per feature. A value exceeds edge ``i`` if ``bin > i``."""
    columns = zip(edges, np.ascontiguousarray(vectors.T), strict=True)
    return np.array(
        [np.searchsorted(thresholds, column) for thresholds, column in columns], "u1"
    )


def _compute_span_stats(cuts: Sequence[np.ndarray], batch: Batch) -> np.ndarray:
    """Compute count, min and max per span, concatenated by feature. Empty spans have NaN bounds."""
    if not np.isfinite(batch.features).all():
        raise ValueError("Trees need finite features, without nulls")
    stats = []
    for feature_cuts, values in zip(cuts, np.sort(batch.features.T), strict=True):
        bounds = np.concatenate(
            [[0], np.searchsorted(values, feature_cuts), [len(values)]]
        )
        counts = np.diff(bounds)
        extrema = values.take([bounds[:-1], bounds[1:] - 1], mode="clip")
        stats.append([counts, *np.where(counts > 0, extrema, np.nan)])
    return np.concatenate(stats, axis=1)


def _merge_span_stats(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.array(
        [one[0] + other[0], np.fmin(one[1], other[1]), np.fmax(one[2], other[2])]
    )


def _inner_cuts(counts: np.ndarray, mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    is_too_coarse = (counts > counts.sum() / MAX_BINS) | (len(counts) <= MAX_BINS)
    should_split = is_too_coarse & (mins < maxs)
    return np.linspace(mins[should_split], maxs[should_split], _SPANS_PER_CUT)[
        1:
    ].ravel()
