"""Executor-side routines for the k-nearest-neighbour join.

A cell is identified by its path in the cell tree, e.g. ``0/17/3``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cradlewatch.ml.blocks import CellRecords, as_matrix, unpack

SAMPLES_PER_CENTRE = 32
PAIR_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "neighbour_id": pa.int64(),
        "neighbour_label": pa.int32(),
        "distance": pa.float64(),
    }
)
SUBCLUSTER_SCHEMA = pa.schema(
    {
        "cell": pa.string(),
        "size": pa.int64(),
        "records": pa.binary(),
        "centre": pa.binary(),
    }
)

_POINT_HEADER_FIELDS = [("id", "i8"), ("label", "i8"), ("draw", "f8"), ("radius", "f8")]
_MAX_MATRIX_ENTRIES = 1 << 18
_LLOYD_ITERATIONS = 6
_MAX_BUFFERED_PAIRS = 1 << 16
_MAX_BUFFERED_ROUTES = 1 << 21


def point_layout(point_bytes: int) -> list:
    return [
        *_POINT_HEADER_FIELDS,
        ("vector", "f8", (point_bytes // 8 - len(_POINT_HEADER_FIELDS),)),
    ]


def points_of_rows(rows: pa.RecordBatch) -> CellRecords:
    """Convert rows to point records grouped by root cell, each with an infinite search radius."""
    vectors = as_matrix(rows["features"])
    points = np.empty(
        len(rows), point_layout(8 * (len(_POINT_HEADER_FIELDS) + vectors.shape[1]))
    )
    points["vector"], points["radius"] = vectors, np.inf
    for name in ("id", "label", "draw"):
        points[name] = rows[name].to_numpy()
    roots = rows["root"].to_numpy()
    return [(str(root), points.compress(roots == root)) for root in np.unique(roots)]


def fit_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` k-means centres on a sample of the points.

    Sampling takes the smallest ``draw`` values, so the result does not depend on row order.
    """
    sample = points["vector"][
        np.argsort(points["draw"])[: max_centres * SAMPLES_PER_CENTRE]
    ]
    centres = sample[:max_centres]
    for _ in range(_LLOYD_ITERATIONS):
        clusters = [sample[rows] for _, rows in assign_to_centres(sample, centres)]
        # Drop tiny clusters of outliers: their cells would be too small to supply k neighbours.
        means = [
            cluster.mean(axis=0)
            for cluster in clusters
            if len(cluster) >= SAMPLES_PER_CENTRE // 8
        ]
        if len(means) < 2:
            break
        centres = np.array(means)
    return centres


def assign_to_centres(
    vectors: np.ndarray, centres: np.ndarray, radii: np.ndarray | None = None
) -> list[tuple[int, np.ndarray]]:
    """Assign vectors to their nearest centre, returning (centre index, vector indices) pairs.

    With ``radii``, a vector is also assigned to every cell its radius may overlap. The distance
    to a cell is at least the distance to the hyperplane halfway between that cell's centre and
    the vector's nearest centre.
    """
    origin = np.median(centres, axis=0)
    centres = centres - origin
    sq_norms = np.square(centres).sum(axis=1)
    tolerance = 1e-12 * sq_norms.max()
    centre_distances = np.sqrt(
        sq_norms[:, None] + sq_norms - 2 * centres @ centres.T + tolerance
    )
    assignments = np.zeros((len(centres), len(vectors)), bool)
    for chunk in _row_slices(len(vectors), len(centres)):
        shifted = vectors[chunk] - origin
        scores = sq_norms - 2 * (shifted @ centres.T)
        nearest = scores.argmin(axis=1)
        if radii is not None:
            margin = (
                tolerance + 1e-12 * np.square(shifted).sum(axis=1) + scores.min(axis=1)
            )
            out_of_range = (
                scores - margin[:, None]
                > 2 * radii[chunk, None] * centre_distances[nearest]
            )
            assignments[:, chunk] = ~out_of_range.T
        assignments[nearest, np.arange(chunk.start, chunk.stop)] = True
    return [
        (index, np.flatnonzero(mask))
        for index, mask in enumerate(assignments)
        if mask.any()
    ]


def route_points(
    cell: str, points: np.ndarray, centres: bytes | None, reach: float | None
) -> CellRecords:
    """Route each point to its nearest child cell or, with ``reach``, to all children in range."""
    if centres is None:
        yield cell, points
        return
    child_centres = np.frombuffer(centres).reshape(-1, points["vector"].shape[1])
    batch_size = max(_MAX_BUFFERED_ROUTES // len(child_centres), 1)
    for batch in (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ):
        radii = None if reach is None else reach * batch["radius"]
        for index, rows in assign_to_centres(batch["vector"], child_centres, radii):
            yield f"{cell}/{index}", batch.take(rows)


def into_pockets(leaf: pa.Table, pocket_points: int) -> pa.Table:
    """Split a leaf into subclusters (small Voronoi cells), each one block with its ``centre``."""
    [(cell, points)] = unpack(leaf, point_layout)
    centres = fit_centres(points, -(-len(points) // pocket_points))
    subclusters = [
        (cell, len(rows), points.take(rows).tobytes(), centres[index].tobytes())
        for index, rows in assign_to_centres(points["vector"], centres)
    ]
    return pa.table(list(zip(*subclusters)), schema=SUBCLUSTER_SCHEMA)


def _unpack_subclusters(subclusters: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the centres of a leaf's subclusters and zero-copy views of their points."""
    centres = subclusters["centre"].to_pylist()
    order = sorted(range(len(centres)), key=centres.__getitem__)
    buffers = [subclusters["records"][row].as_buffer() for row in order]
    layout = point_layout(buffers[0].size // subclusters["size"][order[0]].as_py())
    point_arrays = [np.frombuffer(buffer, layout) for buffer in buffers]
    return np.array([np.frombuffer(centres[row]) for row in order]), point_arrays


@dataclass(frozen=True)
class LeafSearch:
    """Nearest-neighbour search over one leaf's subclusters, most of which are pruned."""

    k: int
    reach: float
    exclude_self: bool

    def bounded(self, queries: np.ndarray, leaf: pa.Table) -> np.ndarray:
        """Return the queries with radii guaranteed to contain their k nearest neighbours."""
        return self._with_radii(queries, *_unpack_subclusters(leaf))

    def pairs(self, queries: np.ndarray, leaf: pa.Table) -> pa.Table:
        """Return each query's k nearest points in the leaf, excluding any outside its radius."""
        unpacked = _unpack_subclusters(leaf)
        batch_size = max(_MAX_BUFFERED_PAIRS // self.k, 1)
        batches = (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        )
        return pa.concat_tables([self._nearest(batch, *unpacked) for batch in batches])

    def _nearest(
        self, queries: np.ndarray, centres: np.ndarray, subclusters: list
    ) -> pa.Table:
        """Search a batch, pruning to the top k and tightening radii when the pair buffer fills."""
        queries = self._with_radii(queries, centres, subclusters)
        pair_buffer, n_new_pairs = [], 0
        for index, rows in assign_to_centres(
            queries["vector"], centres, self.reach * queries["radius"]
        ):
            pair_buffer.append(self._closest(queries, rows, subclusters[index]))
            if (
                n_new_pairs := n_new_pairs + len(pair_buffer[-1][0])
            ) > 2 * _MAX_BUFFERED_PAIRS:
                pair_buffer = [self._best(queries, pair_buffer)]
                n_new_pairs = 0
        rows, *neighbour_cols = self._best(queries, pair_buffer)
        return pa.table([queries["id"][rows], *neighbour_cols], schema=PAIR_SCHEMA)

    def _best(self, queries: np.ndarray, pair_buffer: list[tuple]) -> tuple:
        """Return each query's top k pairs and cap its radius, in place, at the k-th distance."""
        rows, ids, labels, distances = map(np.concatenate, zip(*pair_buffer))
        order, ranks = _rank_pairs(rows, distances, ids)
        kth = order[ranks == self.k]
        top_k = order[ranks <= self.k]
        queries["radius"][rows[kth]] = np.fmin(
            queries["radius"][rows[kth]], distances[kth]
        )
        return rows[top_k], ids[top_k], labels[top_k], distances[top_k]

    def _with_radii(
        self, queries: np.ndarray, centres: np.ndarray, subclusters: list
    ) -> np.ndarray:
        """Set each unbounded query's radius to the k-th nearest distance in its own subcluster."""
        unbounded_rows = np.flatnonzero(np.isinf(queries["radius"]))
        for index, assigned in assign_to_centres(
            queries["vector"][unbounded_rows], centres
        ):
            self._best(
                queries,
                [self._closest(queries, unbounded_rows[assigned], subclusters[index])],
            )
        return queries

    def _closest(
        self, queries: np.ndarray, rows: np.ndarray, subcluster: np.ndarray
    ) -> tuple:
        """Return the query row, neighbour id, label and distance of each shortlisted pair.

        Distances are computed directly so that identical vectors tie exactly.
        """
        query_batch, pair_buffer = queries.take(rows), []
        for query_idx, candidate_idx in _shortlist_pairs(
            query_batch, subcluster["vector"], self.k + self.exclude_self
        ):
            query_points, candidates = query_batch.take(query_idx), subcluster.take(
                candidate_idx
            )
            distances = np.sqrt(
                np.square(query_points["vector"] - candidates["vector"]).sum(axis=1)
            )
            mask = (query_points["id"] != candidates["id"]) | (not self.exclude_self)
            pair_buffer.append(
                [
                    a[mask]
                    for a in (
                        rows[query_idx],
                        candidates["id"],
                        candidates["label"],
                        distances,
                    )
                ]
            )
        return tuple(map(np.concatenate, zip(*pair_buffer)))


def _shortlist_pairs(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield query and candidate indices for pairs that may be within the radius and top ``k``.

    A single-precision matrix product scores each pair as its squared distance minus the query's
    squared norm. A pair is pruned only if it fails even allowing for worst-case rounding error.
    """
    origin = np.median(candidates[:15], axis=0)
    error_bound = (len(origin) + 8) * np.finfo("f4").eps
    candidates = (candidates - origin).astype("f4")
    weights = np.vstack(
        [-2 * candidates.T, (1 - error_bound) * np.square(candidates).sum(axis=1)]
    )
    inputs = np.ones((len(queries), len(weights)), "f4")
    inputs[:, :-1] = shifted = queries["vector"] - origin
    sq_norms = np.einsum("ij,ij->i", shifted, shifted)

    def score_threshold(
        sq_distances: np.ndarray, rows: np.ndarray | slice
    ) -> np.ndarray:
        tolerance = (
            8 * error_bound * (sq_distances + sq_norms[rows]) + np.finfo("f4").tiny
        )
        return (sq_distances - sq_norms[rows] + tolerance).astype("f4")

    thresholds = score_threshold(np.square(queries["radius"]), slice(None))
    for chunk in _row_slices(len(queries), len(candidates)):
        scores = inputs[chunk] @ weights
        active_idx = np.flatnonzero(~(scores.min(axis=1) > thresholds[chunk]))
        scores, rows = scores[active_idx], chunk.start + active_idx
        in_range = ~(scores > thresholds[rows, None])
        if np.count_nonzero(in_range) > 4 * k * len(rows):
            kth_sq_distances = (
                np.partition(scores, k - 1, axis=1)[:, k - 1] + sq_norms[rows]
            )
            in_range &= ~(
                scores > score_threshold(np.abs(kth_sq_distances), rows)[:, None]
            )
        query_idx, candidate_idx = np.divmod(np.flatnonzero(in_range), len(candidates))
        yield rows[query_idx], candidate_idx


def _rank_pairs(rows: np.ndarray, distances: np.ndarray, ids: np.ndarray):
    """Return the sort order by query row, distance and id, and the 1-based ranks per query."""
    order = np.lexsort((ids, distances, rows))
    return order, np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1


def _row_slices(rows: int, columns: int) -> Iterator[slice]:
    """Return row slices sized so that a matrix of width ``columns`` fits in the CPU cache."""
    chunk_size = max(_MAX_MATRIX_ENTRIES // columns, 16)
    return (
        slice(start, min(start + chunk_size, rows))
        for start in range(0, rows, chunk_size)
    )
