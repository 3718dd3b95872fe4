"""Helpers for processing Arrow batches of text in size-bounded chunks within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 4 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of data in ``column``. Rows are never split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array that contains no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


class Fragments(NamedTuple):
    """Dictionary-encoded text fragments, so expensive operations run once per distinct fragment.

    Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, mark_splits: Callable[[np.ndarray], np.ndarray]
    ) -> "Fragments":
        """Split at text boundaries and before each byte flagged by the ``mark_splits`` mask."""
        data, offsets = flatten_strings(texts)
        split_mask = np.append(mark_splits(data), True)
        split_mask[offsets] = True
        splits = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the fragment values for each text, given one value per distinct fragment."""
        return segment_sums(values[self.codes], self.bounds)
