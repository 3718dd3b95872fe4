"""Bootstrap confidence intervals for macro-F1."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cradlewatch.functions.draws import DEFAULT_SEED


def compute_macro_f1_intervals(
    confusion_df: DataFrame,
    confidence: float = 0.95,
    resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each model's macro-F1 and percentile bootstrap interval from its confusion matrix.

    Sampling n predictions with replacement is equivalent to a multinomial draw over the confusion
    matrix cells, so the cost of resampling does not grow with n.
    """
    tail_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(model_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = model_pdf.sort_values(["label", "prediction"])
        model = sorted_pdf["model"].iloc[0]
        counts = sorted_pdf["n"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32(model.encode())])
        resampled_counts = rng.multinomial(
            counts.sum(), counts / counts.sum(), size=resamples
        )
        low, high = np.quantile(_macro_f1(sorted_pdf, resampled_counts), tail_quantiles)
        observed_f1 = _macro_f1(sorted_pdf, counts[np.newaxis])[0]
        return pd.DataFrame([(model, counts.sum(), observed_f1, low, high)])

    schema = "model string, n bigint, macro_f1 double, low double, high double"
    return confusion_df.groupBy("model").applyInPandas(compute_interval, schema)


def _macro_f1(cells: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Compute macro-F1 for each row of ``counts``, which has one column per row of ``cells``."""
    classes = np.union1d(cells["label"], cells["prediction"])
    is_label = np.equal.outer(cells["label"].to_numpy(), classes)
    is_prediction = np.equal.outer(cells["prediction"].to_numpy(), classes)
    true_positives = counts @ (is_label & is_prediction)
    denominator = counts @ is_label + counts @ is_prediction
    return (2 * true_positives / np.maximum(denominator, 1)).sum(axis=1) / (
        denominator > 0
    ).sum(axis=1)
