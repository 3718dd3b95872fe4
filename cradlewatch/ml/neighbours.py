"""Distributed k-nearest-neighbour join by Euclidean distance, exact or approximate.

Candidates are recursively partitioned into the Voronoi cells of k-means centres until each cell
fits in one task (based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", VLDB 2012). Each query then traverses this tree twice:

1. to its own leaf, to compute a search radius guaranteed to contain k candidates;
2. to every leaf within that radius, to find its nearest neighbours there.

A window function merges the per-leaf results. Only the first level's centres are collected and
broadcast; deeper levels are joined. A cell that receives many queries is sharded across tasks.
A cell that k-means cannot split is salted into hash buckets, and queries search all of them.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cradlewatch.functions.draws import KeyedRandom
from cradlewatch.ml.blocks import (
    BLOCK_SCHEMA,
    TASK_BYTES,
    CellSizes,
    CellRecords,
    map_to_blocks,
    cogroup_by_cell,
    pack,
    unpack,
)
from cradlewatch.ml.neighbour_tasks import (
    PAIR_SCHEMA,
    SUBCLUSTER_SCHEMA,
    SAMPLES_PER_CENTRE,
    LeafSearch,
    fit_centres,
    into_pockets,
    point_layout,
    points_of_rows,
    route_points,
)
from cradlewatch.ml.sampling import MAX_CLASSES
from cradlewatch.operators.bounded import collect_bounded
from cradlewatch.workspace import checkpoint

EXACT = 1.0
APPROXIMATE = 0.4

_MAX_LEVELS = 12

# A query may be replicated to every child of its cell, so fan-out tasks use smaller shards.
_FANOUT_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings. They affect speed and memory use, but never an exact result.

    A task holds about ``task_bytes`` of queries and at most ``task_bytes`` of candidates. A larger
    cell is split into at most ``fanout`` children, each targeting a quarter of that size.
    """

    task_bytes: int = TASK_BYTES
    fanout: int = 512
    pocket_points: int = 1024


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    reach: float = EXACT,
    same_label: bool = False,
    exclude_self: bool = False,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query, or all of them if there are fewer.

    Both inputs need a unique bigint ``id``, a ``label`` and finite ``features`` of equal length.
    The result has ``id``, ``place``, ``neighbour_id``, ``neighbour_label`` and ``distance``.
    ``place`` is the 1-based rank by distance, with ties broken by the smaller ``neighbour_id``.

    ``reach`` is the fraction of a query's radius within which other cells are searched. At 1 the
    search is exact. Below 1, every query still gets k candidates with their true distances, but
    a neighbour across a distant cell boundary may be replaced by the next nearest.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError("k must be positive, and reach above 0 and at most 1")
    search = LeafSearch(k, reach, exclude_self)
    pruned_df = _limit_duplicate_vectors(candidates_df, k + exclude_self, same_label)
    tree = _CellTree(_build_root_blocks(pruned_df, same_label), tiling)
    query_blocks_df = _build_root_blocks(queries_df, same_label)

    def compute_radii(shard: pa.Table, leaf: pa.Table) -> pa.Table:
        root_records = (
            (
                cell.partition("/")[0],
                search.bounded(points, leaf) if len(leaf) else points,
            )
            for cell, points in unpack(shard, point_layout)
        )
        return pa.Table.from_batches(pack(root_records), BLOCK_SCHEMA)

    def find_pairs(shard: pa.Table, leaf: pa.Table) -> pa.Table:
        if not (len(shard) and len(leaf)):
            return PAIR_SCHEMA.empty_table()
        [(_, points)] = unpack(shard, point_layout)
        return search.pairs(points, leaf)

    if tree.is_split:
        bounded_df = cogroup_by_cell(
            tree.descend(query_blocks_df),
            tree.leaves,
            compute_radii,
            BLOCK_SCHEMA,
            tiling.task_bytes,
        )
        query_blocks_df = tree.descend(checkpoint(bounded_df), reach)
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        cogroup_by_cell(
            query_blocks_df, tree.leaves, find_pairs, PAIR_SCHEMA, tiling.task_bytes
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select("id", "place", "neighbour_id", "neighbour_label", "distance")
    )


def _limit_duplicate_vectors(
    candidates_df: DataFrame, max_copies: int, same_label: bool
) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest can never be neighbours.

    K-means cannot split identical vectors. Spark applies the limit per task before the shuffle.
    """
    hash_cols = {
        f"hash_{salt}": F.xxhash64(F.lit(salt), "features") for salt in ("a", "b")
    }
    duplicate_window = Window.partitionBy(
        *hash_cols, *(["label"] if same_label else [])
    ).orderBy("id")
    ranked_df = candidates_df.withColumns(hash_cols).withColumn(
        "copy", F.row_number().over(duplicate_window)
    )
    return ranked_df.where(F.col("copy") <= max_copies)


def _build_root_blocks(df: DataFrame, same_label: bool) -> DataFrame:
    """Pack rows into blocks under a single root cell, or one root per label if ``same_label``."""
    label = F.coalesce("label", F.lit(0))
    points_df = (df.dropna(subset="label") if same_label else df).select(
        (label if same_label else F.lit(0)).alias("root"),
        "id",
        label.alias("label"),
        KeyedRandom(["id"]).uniform("cell centres").alias("draw"),
        "features",
    )
    return checkpoint(map_to_blocks(points_df, points_of_rows))


class _CellTree:
    """A hierarchical k-means index whose ``leaves`` store the candidates in subclusters."""

    def __init__(self, blocks_df: DataFrame, tiling: TilingConfig):
        self._tiling = tiling
        self._root_centres = None
        self._deeper_levels: list[tuple[CellSizes, DataFrame]] = []
        self._undivided: CellSizes | None = None
        for level in range(_MAX_LEVELS + 1):
            oversized_cells = CellSizes(blocks_df, above=tiling.task_bytes)
            if not oversized_cells.total:
                break
            if level == _MAX_LEVELS:
                self._undivided = oversized_cells
                blocks_df = self._step_by_lot(blocks_df, None)
                break
            splits_df = self._fit_splits(oversized_cells.attach(blocks_df))
            if self.is_split:
                self._deeper_levels.append((oversized_cells, checkpoint(splits_df)))
                blocks_df = self._step_by_join(
                    blocks_df, *self._deeper_levels[-1], None
                )
            else:
                root_centres = dict(collect_bounded(splits_df, MAX_CLASSES, "labels"))
                self._root_centres = blocks_df.sparkSession.sparkContext.broadcast(
                    root_centres
                )
                blocks_df = checkpoint(self._step_from_root(blocks_df, None))
        subclusters_df = blocks_df.groupBy("cell").applyInArrow(
            lambda leaf: into_pockets(leaf, tiling.pocket_points),
            from_arrow_schema(SUBCLUSTER_SCHEMA),
        )
        self.leaves = checkpoint(subclusters_df)

    @property
    def is_split(self) -> bool:
        return self._root_centres is not None

    def descend(self, blocks_df: DataFrame, reach: float | None = None) -> DataFrame:
        """Route each point from the root to its leaf or, with ``reach``, to all leaves in range."""
        blocks_df = self._step_from_root(blocks_df, reach)
        for level in self._deeper_levels:
            blocks_df = self._step_by_join(blocks_df, *level, reach)
        return self._step_by_lot(blocks_df, reach) if self._undivided else blocks_df

    def _fit_splits(self, blocks_df: DataFrame) -> DataFrame:
        """Fit child centres for each cell on a bounded sample, sized from the cell's ``bytes``."""
        task_bytes = self._tiling.task_bytes
        fanout = self._tiling.fanout

        def sample_points(batch: pa.RecordBatch) -> CellRecords:
            cell_bytes = dict(
                zip(batch["cell"].to_pylist(), batch["bytes"].to_pylist())
            )
            for cell, points in unpack(batch, point_layout):
                n_children = min(4 * cell_bytes[cell] // task_bytes + 1, fanout)
                fraction = (
                    n_children * SAMPLES_PER_CENTRE * points.itemsize / cell_bytes[cell]
                )
                yield cell, points.compress(points["draw"] < fraction)

        def fit_cell_centres(sample: pa.Table) -> pa.Table:
            [(cell, points)] = unpack(sample, point_layout)
            centres = fit_centres(points, max(len(points) // SAMPLES_PER_CENTRE, 2))
            return pa.table({"cell": [cell], "centres": [centres.tobytes()]})

        samples_df = map_to_blocks(blocks_df, sample_points)
        return samples_df.groupBy("cell").applyInArrow(
            fit_cell_centres, "cell string, centres binary"
        )

    def _step_from_root(self, blocks_df: DataFrame, reach: float | None) -> DataFrame:
        broadcast_centres = self._root_centres

        def route_batch(batch: pa.RecordBatch) -> CellRecords:
            for cell, points in unpack(batch, point_layout):
                yield from route_points(
                    cell, points, broadcast_centres.value.get(cell), reach
                )

        return map_to_blocks(blocks_df, route_batch)

    def _step_by_join(
        self,
        blocks_df: DataFrame,
        split_cells: CellSizes,
        splits_df: DataFrame,
        reach: float | None,
    ) -> DataFrame:
        """Route the blocks in ``split_cells`` down one level. Other blocks are not shuffled."""

        def route_shard(shard: pa.Table, split: pa.Table) -> pa.Table:
            centres = split["centres"][0].as_py() if len(split) else None
            children = (
                child
                for cell, points in unpack(shard, point_layout)
                for child in route_points(cell, points, centres, reach)
            )
            return pa.Table.from_batches(pack(children), BLOCK_SCHEMA)

        shard_bytes = self._tiling.task_bytes
        if reach is not None:
            shard_bytes = min(shard_bytes, _FANOUT_SHARD_BYTES)
        routed_df = cogroup_by_cell(
            split_cells.attach(blocks_df).drop("bytes"),
            splits_df,
            route_shard,
            BLOCK_SCHEMA,
            shard_bytes,
        )
        return split_cells.others(blocks_df).unionByName(checkpoint(routed_df))

    def _step_by_lot(self, blocks_df: DataFrame, reach: float | None) -> DataFrame:
        """Salt unsplittable cells: hash each block to one bucket or, with ``reach``, copy to all."""
        n_buckets = F.ceil(4 * F.col("bytes") / self._tiling.task_bytes)
        salt = F.pmod(F.xxhash64("first_id"), n_buckets)
        if reach is not None:
            salt = F.explode(F.sequence(F.lit(0).cast("bigint"), n_buckets - 1))
        salted_df = self._undivided.attach(blocks_df).withColumn("part", salt)
        salted_df = salted_df.withColumn("cell", F.concat_ws("/", "cell", "part")).drop(
            "bytes", "part"
        )
        return self._undivided.others(blocks_df).unionByName(salted_df)
