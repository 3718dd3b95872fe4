"""Base classes for custom pipeline stages that support MLlib persistence."""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.ml.blocks import as_matrix


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer whose fitted state is small and JSON-serialisable."""

    state = Param(Params._dummy(), "state", "the fitted values, by name")

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    def as_dict(self) -> dict[str, Any]:
        """Return the constructor arguments needed to recreate this stage."""
        return self.getOrDefault(self.state)

    def fitted(self, name: str) -> Any:
        return self.as_dict()[name]


class TableStage(FittedStage):
    """A stage that uses a DataFrame for the part of its state that grows with the training data."""

    def __init__(self, table: DataFrame | None = None, **state: Any):
        super().__init__(**state)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


def has_complete_features() -> Column:
    """True where ``features`` contains no nulls and can be scored."""
    return F.forall("features", lambda value: value.isNotNull())


def predict_class(
    score_fn: Callable[[np.ndarray], np.ndarray], classes: Sequence[int]
) -> Column:
    """Predict the highest-scoring class for ``features``.

    ``score_fn`` maps a feature matrix to one score per row and class. Vectors containing a null
    get a null prediction.
    """
    labels = np.array(classes, "i4")

    @F.arrow_udf("int")
    def predict(features: pa.Array) -> pa.Array:
        vectors = as_matrix(features)
        return pa.array(
            labels[score_fn(vectors).argmax(axis=1)], mask=np.isnan(vectors).any(axis=1)
        )

    return predict("features")
