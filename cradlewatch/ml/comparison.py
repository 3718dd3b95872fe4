"""Train several classifiers on the same split and compare them on the test set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cradlewatch.concurrency import map_concurrently
from cradlewatch.functions.common import map_lookup
from cradlewatch.ml.encoding import Encoding, FeatureEncoder
from cradlewatch.ml.examples import Target, all_present, candidates, is_example
from cradlewatch.ml.forest import ForestModel
from cradlewatch.ml.neighbours import APPROXIMATE
from cradlewatch.ml.sampling import MAX_CLASSES, stratified_split
from cradlewatch.ml.smote import synthetic_rows
from cradlewatch.ml.training import Learner, TrainingSet
from cradlewatch.operators import metrics
from cradlewatch.operators.bounded import collect_bounded, create_small_table
from cradlewatch.workspace import checkpoint, materialise

_CONFUSION_SCHEMA = "model string, label int, prediction int, n bigint"
_VECTOR_COLUMNS = ("id", "label", "features")


@dataclass(frozen=True)
class Study:
    """A target's examples as feature ``vectors``, with an ``encoding`` fit on training rows only.

    ``candidates`` holds the label and features of every visit, including incomplete ones.
    """

    target: Target
    candidates: DataFrame
    encoding: Encoding
    vectors: DataFrame

    @classmethod
    def of(
        cls, visits_df: DataFrame, target: Target, *, hold_out: bool = True
    ) -> "Study":
        """Parse the visits once, optionally hold out a stratified 20% test set, and encode."""
        candidates_df = materialise(
            candidates(visits_df, target), f"{target.name}-candidates"
        )
        examples_df = candidates_df.filter(is_example(target)).withColumnRenamed(
            "obs_id", "id"
        )
        if hold_out:
            examples_df = stratified_split(examples_df, "id")
        else:
            examples_df = examples_df.withColumn("is_test", F.lit(False))
        encoding = FeatureEncoder(target.scaled, target.categories).fit(
            examples_df.filter("NOT is_test")
        )
        vectors_df = encoding.transform(examples_df).select(*_VECTOR_COLUMNS, "is_test")
        return cls(target, candidates_df, encoding, checkpoint(vectors_df))

    @property
    def training(self) -> DataFrame:
        return self.vectors.filter("NOT is_test").select(*_VECTOR_COLUMNS)

    @property
    def test(self) -> DataFrame:
        return self.vectors.filter("is_test").select(*_VECTOR_COLUMNS)

    @property
    def unlabelled(self) -> DataFrame:
        """Feature vectors for visits with all numeric features but no label."""
        unlabelled_df = self.candidates.filter(
            F.col("label").isNull() & all_present(self.target.numbers)
        )
        vectors_df = self.encoding.transform(
            unlabelled_df.withColumnRenamed("obs_id", "id")
        )
        return vectors_df.select(*_VECTOR_COLUMNS)

    def oversampled(self) -> DataFrame:
        """Return the training set balanced with SMOTE, flagging new rows as ``is_synthetic``."""
        synthetic_df = synthetic_rows(self.training, reach=APPROXIMATE).select(
            *_VECTOR_COLUMNS
        )
        return self.training.withColumn("is_synthetic", F.lit(False)).unionByName(
            checkpoint(synthetic_df).withColumn("is_synthetic", F.lit(True))
        )


@dataclass(frozen=True)
class Comparison:
    """Fitted ``models`` in declaration order, with their test set ``predictions``.

    ``cells`` holds the confusion matrix counts for those predictions.
    """

    models: dict[str, Model]
    predictions: DataFrame
    cells: DataFrame
    n_fit: int

    def scoreboard(self, classes: Sequence[int]) -> DataFrame:
        """Return each model's confusion counts, summary metrics and rank.

        Ties are broken by declaration order. The best model is selected and scored on the same
        test set, so its score is slightly optimistic.
        """
        model_order = map_lookup(
            F.col("model"), {name: i for i, name in enumerate(self.models)}, "int"
        )
        return (
            metrics.ranked(metrics.summary(self.cells), model_order)
            .join(metrics.flat_confusion(self.cells, classes), "model")
            .withColumnRenamed("n", "n_test")
            .withColumn("is_best", F.col("place") == 1)
        )


def compare_learners(
    train_df: DataFrame, test_df: DataFrame, learners: Mapping[str, Learner]
) -> Comparison:
    """Fit and evaluate learners concurrently, skipping any that need more classes than exist."""
    spark = train_df.sparkSession
    with TrainingSet(train_df) as training_set:

        def fit_and_evaluate(name: str) -> tuple[Model, DataFrame, list[Row]]:
            model = learners[name].train(training_set)
            scored_df = model.transform(test_df).withColumn("model", F.lit(name))
            predictions_df = materialise(
                scored_df["model", "id", "label", "prediction"], "predictions"
            )
            confusion_df = metrics.confusion_cells(predictions_df)
            return (
                model,
                predictions_df,
                collect_bounded(confusion_df, MAX_CLASSES**2, "confusion cells"),
            )

        names = [
            name
            for name in learners
            if len(training_set.classes) >= learners[name].fewest_classes
        ]
        models, prediction_dfs, cells = zip(
            *map_concurrently(spark, fit_and_evaluate, names), strict=True
        )
    return Comparison(
        dict(zip(names, models, strict=True)),
        reduce(DataFrame.union, prediction_dfs),
        create_small_table(
            spark,
            [cell for model_cells in cells for cell in sorted(model_cells)],
            _CONFUSION_SCHEMA,
        ),
        training_set.count,
    )


def held_out_predictions(df: DataFrame, learner: Learner) -> DataFrame:
    """Return all labelled rows with ``is_test``, plus a ``prediction`` for the test rows."""
    split_df = stratified_split(df.dropna(subset="label"), "id")
    train_df = split_df.filter("NOT is_test")
    if train_df.isEmpty():
        return split_df.drop("features").withColumn(
            "prediction", F.lit(None).cast("int")
        )
    predictions_df = learner.fit(train_df).transform(split_df.filter("is_test"))
    return predictions_df.unionByName(train_df, allowMissingColumns=True).drop(
        "features"
    )


def top_features(model: ForestModel, encoding: Encoding, top_n: int = 15) -> DataFrame:
    """Return the most important features of a tree or forest, with their rank in ``place``."""
    rank_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("importance"), "feature")
    return (
        model.importances(encoding.feature_names)
        .select(
            F.row_number().over(rank_window).alias("place"), "feature", "importance"
        )
        .filter(F.col("place") <= top_n)
    )
