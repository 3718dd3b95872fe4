"""Training data preparation and the base class for classifiers."""

import math
import threading
from abc import abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cradlewatch.functions.common import map_lookup
from cradlewatch.functions.draws import DEFAULT_SEED, KeyedRandom
from cradlewatch.ml.batches import Batch, Batches
from cradlewatch.ml.binning import value_spans
from cradlewatch.ml.blocks import as_matrix
from cradlewatch.ml.sampling import count_rows_by_class
from cradlewatch.workspace import checkpoint

# Every pass incurs per-task overhead, so small inputs use few partitions. For large inputs, the
# upper limit keeps each partition small enough to fit in memory.
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 500_000


class TrainingSet:
    """Rows with ``id``, ``label`` and ``features``, prepared once and shared across learners.

    The input DataFrame is scanned twice, so it should be backed by a table.
    """

    def __init__(
        self, df: DataFrame, seed: int = DEFAULT_SEED, partitions: int | None = None
    ):
        self.seed = seed
        self.sizes = count_rows_by_class(df)
        if not self.sizes:
            raise ValueError("There are no labelled rows to train on")
        self.classes = list(self.sizes)
        self.count = sum(self.sizes.values())
        self.cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = partitions or max(
            min(self.cores, math.ceil(self.count / _MIN_PARTITION_ROWS)),
            math.ceil(self.count / _MAX_PARTITION_ROWS),
        )
        # A deterministic row order makes floating-point sums, and so fitted models, reproducible.
        partitioned_df = df.select("id", "label", "features").repartition(
            partitions, "id"
        )
        self.rows = checkpoint(partitioned_df.sortWithinPartitions("id"))
        self.dimension = self.rows.select(F.size("features")).first()[0]
        self.batches = Batches(self._batches(self.rows))
        self._partitions = partitions
        self._spans: list[np.ndarray] = []
        self._measuring = threading.Lock()

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.batches.release()

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return per-class row weights: inverse class frequency if ``balanced``, otherwise 1."""
        class_counts = np.array(list(self.sizes.values()))
        return (
            self.count / (len(class_counts) * class_counts)
            if balanced
            else np.ones(len(class_counts))
        )

    def value_spans(self) -> list[np.ndarray]:
        """Return each feature's value distribution over all rows, computed once and cached."""
        with self._measuring:
            self._spans = self._spans or value_spans(self.batches, self.dimension)
        return self._spans

    def sample(self, count: int) -> np.ndarray:
        """Return a class-balanced random sample of up to ``count`` rows as a feature matrix."""
        class_size = map_lookup(F.col("label"), self.sizes, "bigint")
        sort_key = KeyedRandom(["id"], self.seed).uniform("sample") * class_size
        sampled_df = self.rows.orderBy(sort_key, "id").limit(count)
        return as_matrix(sampled_df.toArrow()["features"].combine_chunks())

    @contextmanager
    def folded(self, convert: Callable[[np.ndarray], np.ndarray]) -> Iterator[Batches]:
        """Like ``batches.converted``, but deduplicate rows by label and features.

        ``copies`` holds the number of original rows that each remaining row represents.
        """
        distinct_df = self.rows.groupBy("label", "features").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        sorted_df = checkpoint(
            distinct_df.repartition(self._partitions, "id").sortWithinPartitions("id")
        )
        batches = Batches(
            self._batches(sorted_df).map(
                lambda b: b._replace(features=convert(b.features))
            )
        )
        try:
            yield batches
        finally:
            batches.release()

    def _batches(self, df: DataFrame) -> RDD:
        classes = np.array(self.classes)
        columns = df.columns
        dimension = self.dimension

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = {
                    name: batch[name].to_numpy()
                    for name in columns
                    if name != "features"
                }
                arrays["label"] = np.searchsorted(classes, arrays["label"])
                buffers = {name: array.tobytes() for name, array in arrays.items()}
                buffers["features"] = _compress_matrix(as_matrix(batch["features"]))
                yield pa.record_batch({name: [buffers[name]] for name in columns})

        def deserialise_batch(row: Row) -> Batch:
            ids = np.frombuffer(row.id, "i8")
            features = _decompress_matrix(row.features, len(ids), dimension)
            copies = np.frombuffer(row.copies, "i8") if "copies" in columns else None
            return Batch(ids, np.frombuffer(row.label, "i8"), features, copies=copies)

        schema = ", ".join(f"{name} binary" for name in columns)
        return df.mapInArrow(serialise_batches, schema).rdd.map(deserialise_batch)


class Learner(Estimator):
    """Base classifier fitted on ``features`` and ``label``. Its model adds an integer ``prediction``."""

    fewest_classes = 1

    def __post_init__(self) -> None:
        super().__init__()

    @abstractmethod
    def train(self, training_set: TrainingSet) -> Model:
        """Fit a model on a training set that may be shared with other learners."""

    def _fit(self, dataset: DataFrame) -> Model:
        with TrainingSet(dataset) as training_set:
            return self.train(training_set)


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix with zstd.

    Spark pickles binary values when converting to an RDD, which costs more than compressing them.
    """
    return pa.compress(matrix.tobytes(), "zstd", asbytes=True)


def _decompress_matrix(
    compressed: bytes, num_rows: int, num_columns: int
) -> np.ndarray:
    buffer = pa.decompress(compressed, 8 * num_rows * num_columns, "zstd", asbytes=True)
    return np.frombuffer(buffer).reshape(num_rows, num_columns)
