"""Tests that disk usage, memory usage and data passes stay bounded without affecting results."""

import pickle
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from cradlewatch.ml import blocks
from cradlewatch.ml.neighbour_tasks import (
    LeafSearch,
    into_pockets,
    point_layout,
    route_points,
)
from cradlewatch.ml.neighbours import TilingConfig, nearest_neighbours
from cradlewatch.ml.training import TrainingSet, _compress_matrix, _decompress_matrix
from cradlewatch.workspace import checkpoint
from tests.building import make_rings, vectors


def record_calls(monkeypatch, target, name) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each call."""
    calls, original_fn = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original_fn(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_checkpoint_leaves_no_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file for local_dir in local_dirs for file in local_dir.rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    df = spark.range(1_000).repartition(3, "id")
    checkpointed_df = checkpoint(df)
    assert list_shuffle_files() <= files_before
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(1_000))


def test_batched_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "WAVE_BYTES", 30_000)
    checkpoint_calls = record_calls(monkeypatch, blocks, "checkpoint")
    points = make_rings(600)[0]
    df = vectors(spark, points)
    result_df = nearest_neighbours(df, df, 3, tiling=TilingConfig(task_bytes=30_000))
    expected_ids = (
        np.square(points[:, None] - points).sum(axis=2).argsort(axis=1)[:, :3]
    )
    assert [
        row.neighbour_id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()
    assert len(checkpoint_calls) > 2


def test_identical_rows_are_deduplicated_and_counted_per_class(spark):
    df = vectors(spark, [[1.0]] * 5 + [[2.0]], [0, 0, 0, 7, 7, 7])
    with TrainingSet(df) as training_set, training_set.folded(np.negative) as batches:
        deduplicated_rows = batches.flat_map(
            lambda b: zip(b.classes, b.features[:, 0], b.copies)
        ).collect()
    assert sorted(deduplicated_rows) == [(0, -1, 3), (1, -2, 1), (1, -1, 2)]


def measure_peak_memory(fn) -> tuple:
    tracemalloc.start()
    try:
        return fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_arrow_batch_size_is_bounded_for_large_blocks(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 400, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 100000)) AS block"
    )
    batch_sizes = [
        row.bytes for row in df.mapInArrow(get_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(batch_sizes) >= 40_000_000 and max(batch_sizes) < 9 << 20


def random_points(count: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    points = np.zeros(count, point_layout(32 + 8 * dimension))
    points["id"], points["draw"], points["radius"] = (
        range(count),
        rng.random(count),
        np.inf,
    )
    points["vector"] = rng.normal(size=(count, dimension))
    return points


def test_leaf_search_memory_overhead_is_bounded():
    queries = random_points(30_000, 12)
    candidates = random_points(1_500, 12)
    leaf = into_pockets(pa.Table.from_batches(blocks.pack([("0", candidates)])), 128)
    pairs, peak_bytes = measure_peak_memory(
        lambda: LeafSearch(15, 1.0, False).pairs(queries, leaf)
    )
    assert peak_bytes < pairs.nbytes + (40 << 20)
    squared_distances = np.square(
        queries["vector"][::100, None] - candidates["vector"]
    ).sum(axis=2)
    actual_ids = pairs["neighbour_id"].to_numpy().reshape(-1, 15)[::100]
    assert (actual_ids == squared_distances.argsort(axis=1)[:, :15]).all()


def test_routing_queries_to_every_cell_uses_bounded_memory():
    queries = random_points(60_000, 2)
    centres = random_points(256, 2)["vector"].tobytes()
    routed_count, peak_bytes = measure_peak_memory(
        lambda: sum(len(x) for _, x in route_points("0", queries, centres, 1))
    )
    assert routed_count == 60_000 * 256 and peak_bytes < 40 << 20


def test_matrix_with_one_hot_features_compresses_losslessly():
    rng = np.random.default_rng(0)
    matrix = np.hstack(
        [rng.normal(size=(2_000, 4)), np.eye(40)[rng.integers(0, 40, 2_000)]]
    )
    matrix[0, :2] = np.nan, -0.0
    compressed = _compress_matrix(matrix)
    assert len(compressed) < matrix.nbytes / 4
    assert _decompress_matrix(compressed, *matrix.shape).tobytes() == matrix.tobytes()
