"""Encode feature columns as numeric vectors, fitting on training rows only."""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.functions.common import json_literal
from cradlewatch.ml.stages import FittedStage
from cradlewatch.operators.bounded import collect_bounded

MAX_INDICATORS = 30_000
NULL_CATEGORY_NAME = "nan"


class Encoding(FittedStage):
    """Adds ``features``: standardised numeric values followed by one-hot encoded categories.

    ``scales`` lists each numeric column's name, mean and divisor, and ``indicators`` lists the
    (feature, category) pairs. A category unseen in training is encoded as all zeros.
    """

    @property
    def numbers(self) -> list[str]:
        return [name for name, _, _ in self.fitted("scales")]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        return self.numbers + [
            f"{feature}_{NULL_CATEGORY_NAME if category is None else category}"
            for feature, category in self.fitted("indicators")
        ]

    def standardised(self) -> dict[str, Column]:
        """Standardise each numeric column using the training statistics. Nulls stay null."""
        scales = self.fitted("scales")
        return {
            name: F.expr(f"(`{name}` - {mean!r}D) / {scale!r}D")
            for name, mean, scale in scales
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_arrays = [F.array(*self.standardised().values())]
        for feature, pairs in groupby(self.fitted("indicators"), itemgetter(0)):
            feature_arrays.append(
                _indicators(feature, [category for _, category in pairs])
            )
        return dataset.withColumn(
            "features", F.concat(*feature_arrays).cast("array<double>")
        )


def _indicators(feature: str, categories: list[str | None]) -> Column:
    """One-hot encode a feature by slicing a zero-padded array that contains a single 1.

    The category's position sets the slice offset, so the expression tree stays the same size
    regardless of cardinality.
    """
    n_categories = len(categories)
    value = F.col(feature)
    position = F.coalesce(
        F.array_position(json_literal(categories, "array<string>"), value),
        F.lit(n_categories if categories[-1] is None else 0),
    )
    padded = json_literal(
        [*[0] * (n_categories - 1), 1, *[0] * n_categories], "array<double>"
    )
    return F.slice(padded, (n_categories + 1 - position).cast("int"), n_categories)


class FeatureEncoder(Estimator[Encoding]):
    """Fits an ``Encoding`` on rows with no missing values in the ``numbers`` columns.

    MLlib's scaler uses the sample standard deviation and always maps a feature that was constant
    in training to 0, and its indexer cannot treat null as a category. This encoder divides by the
    population standard deviation (or 1 for a constant feature) and sorts categories by code
    point, nulls last.

    Each category widens every vector, so exceeding ``max_indicators`` raises an error.
    """

    def __init__(
        self,
        numbers: Sequence[str],
        categories: Sequence[str] = (),
        max_indicators: int = MAX_INDICATORS,
    ):
        super().__init__()
        self._max_indicators = max_indicators
        self._numbers = list(numbers)
        self._categories = list(categories)

    def _fit(self, dataset: DataFrame) -> Encoding:
        return Encoding(
            scales=self._scales(dataset), indicators=self._indicators(dataset)
        )

    def _scales(self, train_df: DataFrame) -> list[tuple[str, float, float]]:
        if not self._numbers:
            return []
        values_sql = ", ".join(
            f"coalesce(double(`{name}`), double('NaN'))" for name in self._numbers
        )
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            array_to_vector(F.expr(f"array({values_sql})"))
        )
        # Group by a constant so empty input returns no rows; a global aggregate would fail.
        stats_row = (
            train_df.groupBy(F.lit("all"))
            .agg(summary.alias("of"))
            .select("of.*")
            .first()
        )
        if stats_row is None:
            return [(name, 0.0, 1.0) for name in self._numbers]
        n, *statistics = stats_row
        scales = [
            (
                (name, minimum, 1.0)
                if minimum == maximum
                else (name, mean, math.sqrt(variance * (n - 1) / n))
            )
            for name, mean, variance, minimum, maximum in zip(
                self._numbers,
                *(vector.toArray().tolist() for vector in statistics),
                strict=True,
            )
        ]
        if incomplete_cols := [
            name
            for name, mean in zip(self._numbers, stats_row.mean)
            if math.isnan(mean)
        ]:
            raise ValueError(
                f"Training rows lack values for: {', '.join(incomplete_cols)}"
            )
        return scales

    def _indicators(self, train_df: DataFrame) -> list[tuple[str, str | None]]:
        if not self._categories:
            return []
        pairs_df = train_df.unpivot(
            [], self._categories, "feature", "category"
        ).distinct()
        pairs = map(
            tuple,
            collect_bounded(pairs_df, self._max_indicators, "different categories"),
        )
        return sorted(
            pairs, key=lambda p: (self._categories.index(p[0]), p[1] is None, p[1])
        )


def build_vocabulary(
    df: DataFrame, categories: Sequence[str], is_training: Column
) -> DataFrame:
    """Return each category in ``df`` with its counts and its one-hot index (``slot``), if any."""
    counts_df = (
        df.withColumn("is_training", is_training)
        .unpivot("is_training", list(categories), "feature", "category")
        .groupBy("feature", "category")
        .agg(
            F.count_if("is_training").alias("n_training"),
            F.count_if(~F.col("is_training")).alias("n_other"),
        )
    )
    in_training = F.col("n_training") > 0
    # Only categories seen in training get an index, so only they need sorting in one partition.
    index_window = Window.partitionBy(
        in_training, F.when(~in_training, F.col("category"))
    ).orderBy(
        F.array_position(F.lit(list(categories)), F.col("feature")),
        F.asc_nulls_last("category"),
    )
    feature_name = F.concat_ws(
        "_", "feature", F.coalesce("category", F.lit(NULL_CATEGORY_NAME))
    )
    return counts_df.select(
        feature_name.alias("feature_name"),
        "feature",
        "category",
        F.when(in_training, F.row_number().over(index_window) - 1).alias("slot"),
        "n_training",
        "n_other",
    )
