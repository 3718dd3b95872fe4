import numpy as np
import pytest

from cradlewatch.ml import blocks, neighbours
from cradlewatch.ml.neighbours import APPROXIMATE, TilingConfig, nearest_neighbours
from cradlewatch.plans.features.queries import assemble_feature_vectors
from tests.building import collect_tuples, vectors

# Small enough that a few thousand points need a tree of several levels.
DEEP_TILING = TilingConfig(task_bytes=16_000, fanout=4, pocket_points=40)


def brute_force_neighbours(queries, candidates, k, allowed_mask=None):
    distances = np.sqrt(np.square(queries[:, None] - candidates).sum(axis=2))
    allowed_mask = (
        np.ones(distances.shape, bool) if allowed_mask is None else allowed_mask
    )
    return {
        (query_id, rank, neighbour_id, distances[query_id, neighbour_id])
        for query_id, sorted_ids in enumerate(
            np.argsort(distances, axis=1, kind="stable")
        )
        for rank, neighbour_id in enumerate(
            sorted_ids[allowed_mask[query_id, sorted_ids]][:k], start=1
        )
    }


def collect_neighbours(df):
    rows = collect_tuples(df, "id", "place", "neighbour_id", "distance")
    assert len(rows) == len(set(rows))
    return set(rows)


def make_edge_case_points(count: int, seed: int) -> np.ndarray:
    """Generate duplicates (a third of the points), a grid with tied distances, a tight cluster and outliers."""
    rng = np.random.default_rng(seed)
    parts = [
        np.ones((count // 3, 4)),
        rng.integers(-2, 3, (count // 3, 4)),
        1e6 + rng.normal(size=(count // 3 - 5, 4)) * 1e-3,
        rng.standard_cauchy((5, 4)) * 1e9,
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("tiling", [TilingConfig(), DEEP_TILING])
def test_exact_search_matches_brute_force_and_breaks_ties_by_lowest_id(spark, tiling):
    queries = make_edge_case_points(300, seed=1)
    candidates = make_edge_case_points(2400, seed=2)
    queries_df = vectors(spark, queries)
    candidates_df = vectors(spark, candidates)
    result_df = nearest_neighbours(queries_df, candidates_df, 7, tiling=tiling)
    assert collect_neighbours(result_df) == brute_force_neighbours(
        queries, candidates, 7
    )


def test_same_label_search_excludes_self_but_keeps_duplicates(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FEW_CELLS", 3)
    points = make_edge_case_points(900, seed=3)
    labels = np.random.default_rng(4).choice(
        [0, 5, -1], len(points), p=[0.9, 0.097, 0.003]
    )
    df = vectors(spark, points, labels)
    result_df = nearest_neighbours(
        df, df, 5, same_label=True, exclude_self=True, tiling=DEEP_TILING
    )
    allowed_mask = (labels[:, None] == labels) & ~np.eye(len(points), dtype=bool)
    assert collect_neighbours(result_df) == brute_force_neighbours(
        points, points, 5, allowed_mask
    )


@pytest.mark.parametrize(("queries", "candidates"), [(2, 3), (2, 0), (0, 3)])
def test_search_handles_empty_input_and_fewer_than_k_candidates(
    spark, queries, candidates
):
    query_points = np.eye(4)[:queries]
    candidate_points = np.eye(4)[:candidates]
    result_df = nearest_neighbours(
        vectors(spark, query_points), vectors(spark, candidate_points), 7
    )
    assert collect_neighbours(result_df) == brute_force_neighbours(
        query_points, candidate_points, 7
    )


def test_approximate_search_is_independent_of_input_order(spark):
    df = vectors(spark, np.random.default_rng(6).normal(size=(600, 8)))
    tiling = TilingConfig(task_bytes=30_000, pocket_points=40)
    original_result, repartitioned_result = (
        collect_neighbours(
            nearest_neighbours(input_df, input_df, 5, reach=APPROXIMATE, tiling=tiling)
        )
        for input_df in (df, df.repartition(3))
    )
    assert original_result == repartitioned_result and len(original_result) == 5 * 600


def test_leaf_is_bucketed_once_and_reused_across_search_tasks(spark, monkeypatch):
    bucketed_count = spark.sparkContext.accumulator(0)
    original_fn = neighbours.into_pockets

    def count_and_bucket(leaf, pocket_points):
        bucketed_count.add(sum(leaf["size"].to_pylist()))
        return original_fn(leaf, pocket_points)

    monkeypatch.setattr(neighbours, "into_pockets", count_and_bucket)
    points = np.random.default_rng(0).normal(size=(3_000, 4))
    queries_df = vectors(spark, points)
    candidates_df = vectors(spark, points[:300])
    result_df = nearest_neighbours(queries_df, candidates_df, 1, tiling=DEEP_TILING)
    assert (result_df.count(), bucketed_count.value) == (3_000, 300)


def test_oversized_cells_at_max_depth_are_split_to_fit_task_size_limit(
    spark, monkeypatch
):
    tiling = TilingConfig(task_bytes=100_000, fanout=2)
    original_fn = neighbours.into_pockets

    def check_size_and_bucket(leaf, pocket_points):
        if sum(map(len, leaf["records"].to_pylist())) > tiling.task_bytes:
            raise AssertionError("A leaf is too large for one task")
        return original_fn(leaf, pocket_points)

    monkeypatch.setattr(neighbours, "_MAX_LEVELS", 1)
    monkeypatch.setattr(neighbours, "into_pockets", check_size_and_bucket)
    points = np.random.default_rng(0).normal(size=(8_000, 4))
    queries_df = vectors(spark, points[:200])
    candidates_df = vectors(spark, points)
    result_df = nearest_neighbours(queries_df, candidates_df, 7, tiling=tiling)
    assert collect_neighbours(result_df) == brute_force_neighbours(
        points[:200], points, 7
    )
