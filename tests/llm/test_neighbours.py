"""Test approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from metermill.llm import neighbours, queries, tables


def exact_neighbours(
    rows: list[dict], query_interval: int
) -> dict[int, list[tuple[float, int]]]:
    """Return all candidates for each query as (distance, id) pairs, nearest first."""
    vectors = {
        row["vec_id"]: vector
        for row in rows
        if row["vec_id"] is not None and any(vector := row["embedding"] or [])
        if all(value is not None and math.isfinite(value) for value in vector)
    }
    return {
        query_id: sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        )
        for query_id in vectors
        if query_id % query_interval == 0
    }


def check_and_compute_recall(result_df, ground_truth: dict) -> float:
    """Assert that ranks, ordering and distances are correct, then return recall@10."""
    matches_by_query = {query_id: [] for query_id in ground_truth}
    for query_id, rank, vec_id, distance in sorted(result_df.collect()):
        matches_by_query[query_id].append((distance, vec_id))
        assert rank == len(matches_by_query[query_id])
    hits = []
    for query_id, matches in matches_by_query.items():
        true_distances = {
            vec_id: distance for distance, vec_id in ground_truth[query_id]
        }
        assert matches == sorted(matches) and len(matches) == min(
            10, len(true_distances)
        )
        assert [distance for distance, _ in matches] == pytest.approx(
            [true_distances[n] for _, n in matches]
        )
        hits += [
            vec_id in {n for _, n in matches}
            for _, vec_id in ground_truth[query_id][:10]
        ]
    return np.mean(hits)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(
    spark, corpus, corpus_dir
):
    result_df = queries.nearest_neighbours(spark, corpus_dir)
    assert (
        check_and_compute_recall(result_df, exact_neighbours(corpus["embeddings"], 100))
        >= 0.9
    )
    rows = sorted(result_df.collect())
    assert [row.vec_id for row in rows if row.query_id == 0] == list(range(3, 33, 3))
    assert rows[-1] == (3000, 1, 3001, 5.0)


def test_meets_recall_target_on_unclustered_vectors(spark, medium_dir):
    vectors_df = queries.table(spark, medium_dir, "embeddings")
    ground_truth = exact_neighbours(vectors_df.toArrow().to_pylist(), 5)
    forest = neighbours.build_forest(vectors_df)
    query_df = vectors_df.filter("vec_id % 5 = 0")
    assert (
        check_and_compute_recall(neighbours.nearest(forest, query_df), ground_truth)
        >= 0.95
    )
    low_recall_df = neighbours.nearest(forest, query_df, recall=0.5)
    assert (
        0.5
        <= check_and_compute_recall(low_recall_df, ground_truth)
        == neighbours.measure_recall(forest, query_df, low_recall_df)
        < 0.95
    )


def test_full_recall_is_exact_over_many_shards_and_shuffled_blocks(
    spark, corpus, corpus_dir, spread_out, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_QUERY_BYTES", 0)
    vectors_df = queries.table(spark, corpus_dir, "embeddings")
    forest = neighbours.build_forest(vectors_df, n_trees=4, shard_bytes=15_000)
    query_df = vectors_df.filter("vec_id % 100 = 0")
    result_df = neighbours.nearest(forest, query_df, recall=1, block_bytes=600)
    assert (
        check_and_compute_recall(result_df, exact_neighbours(corpus["embeddings"], 100))
        == 1
    )
    assert forest.shards.count() > 10


def test_saved_forest_returns_same_results_as_fresh_forest(spark, corpus_dir, tmp_path):
    vectors_df = queries.table(spark, corpus_dir, "embeddings")
    path = str(tmp_path / "forest")
    query_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours.build_forest(vectors_df, path, n_trees=8, seed=5)
    fresh_forest = neighbours.build_forest(vectors_df, n_trees=8, seed=5)
    forests = neighbours.read_forest(spark, path), fresh_forest
    saved_rows, fresh_rows = (
        sorted(neighbours.nearest(forest, query_df).collect()) for forest in forests
    )
    assert saved_rows == fresh_rows != []

    empty_forest = neighbours.build_forest(vectors_df.limit(0), str(tmp_path / "empty"))
    assert neighbours.nearest(empty_forest, query_df).isEmpty()
