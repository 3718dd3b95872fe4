"""Training rows cached as matrices, for iterative algorithms that aggregate statistics per pass."""

import operator
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from cradlewatch.workers import freeze_imports

_MAX_DIRECT_SUM_PARTITIONS = 32
_MAX_DIRECT_SUM_BYTES = 4 << 20
_SLICE_BYTES = 16 << 20


class Batch(NamedTuple):
    """A batch of training rows. ``classes`` holds indices into ``TrainingSet.classes``.

    If the rows were deduplicated, ``copies`` holds each row's occurrence count.
    """

    ids: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    scores: np.ndarray | None = None
    copies: np.ndarray | None = None


class Batches:
    """Batches cached on the executors. Lost partitions are recomputed from the source table.

    This is the only use of the RDD API: it keeps NumPy arrays unconverted between passes and
    avoids query planning on every pass.
    """

    def __init__(self, batches: RDD):
        self._batches = batches.persist(StorageLevel.MEMORY_AND_DISK)
        self._partitions = batches.getNumPartitions()

    def total(
        self,
        statistic: Callable[[Batch], np.ndarray],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = operator.add,
        finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
        size: int = 0,
    ) -> np.ndarray:
        """Sum a fixed-size array over all batches in one pass, aggregating on the executors.

        ``finalize`` must be linear and is applied to each partial sum before it leaves its task.
        If ``size`` (in bytes) is large, partial sums are shuffled in slices along their last axis,
        so the driver collects only one copy regardless of the number of tasks.
        """

        def aggregate_partition(batches: Iterator[Batch]) -> Iterator[np.ndarray]:
            freeze_imports()
            statistics = map(statistic, batches)
            if (first := next(statistics, None)) is not None:
                yield finalize(reduce(combine, statistics, first))

        partials = self._batches.mapPartitions(aggregate_partition)
        if size * (self._partitions - 1) > _MAX_DIRECT_SUM_BYTES:
            return _reduce_in_slices(
                partials, combine, size * self._partitions // _SLICE_BYTES + 1
            )
        if self._partitions <= _MAX_DIRECT_SUM_PARTITIONS:
            return partials.reduce(combine)
        return partials.treeReduce(combine, depth=3)

    def flat_map(self, func: Callable[[Batch], Iterable]) -> RDD:
        """Apply ``func`` to each batch and flatten the results."""
        return self._batches.flatMap(func)

    def converted(
        self, convert: Callable[[np.ndarray], np.ndarray]
    ) -> AbstractContextManager["Batches"]:
        """Apply ``convert`` to the features, caching the result until the context exits."""
        return self._derived(
            lambda batch: batch._replace(features=convert(batch.features))
        )

    def thinned(self, step: int) -> AbstractContextManager["Batches"]:
        """Sample every ``step``-th unconverted row, caching the result until the context exits."""
        return self._derived(
            lambda batch: Batch(*(array[::step].copy() for array in batch[:3]))
        )

    @contextmanager
    def _derived(self, transform: Callable[[Batch], Batch]) -> Iterator["Batches"]:
        derived = Batches(self._batches.map(transform))
        try:
            yield derived
        finally:
            derived.release()

    def rescore(self, score_func: Callable[[Batch], np.ndarray]) -> None:
        """Update ``scores`` and checkpoint, so lost partitions are reread instead of recomputed."""
        rescored = self._batches.map(
            lambda batch: batch._replace(scores=score_func(batch))
        )
        rescored.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        rescored.count()
        self.release()
        self._batches = rescored

    def release(self) -> None:
        self._batches.unpersist()


def _reduce_in_slices(partials: RDD, combine: Callable, n_slices: int) -> np.ndarray:
    """Reduce each slice in a single task, in partition order so that sums are deterministic."""

    def split_partition(
        partition_id: int, arrays: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        for array in arrays:
            for slice_id, chunk in enumerate(np.array_split(array, n_slices, axis=-1)):
                yield slice_id, (partition_id, chunk)

    def reduce_slice(chunks: Iterable[tuple]) -> np.ndarray:
        return reduce(
            combine, (chunk for _, chunk in sorted(chunks, key=operator.itemgetter(0)))
        )

    sums = (
        partials.mapPartitionsWithIndex(split_partition)
        .groupByKey(n_slices)
        .mapValues(reduce_slice)
        .collectAsMap()
    )
    return np.concatenate([sums[slice_id] for slice_id in range(n_slices)], axis=-1)
