"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from reelmood.llm.codebooks import Codebooks
from reelmood.llm.neighbours import MultiIndex, select_valid_vectors
from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns
from tests.made_up import frame


def make_usable_vectors_df(spark, rows):
    embeddings_df = frame(spark, rows, "vec_id bigint, embedding array<double>")
    return select_valid_vectors(add_conflicting_columns(embeddings_df))


def brute_force_neighbours(points, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]
        yield from (
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)
        )


def test_traverse_yields_all_cells_by_ascending_distance():
    points = np.random.default_rng(0).normal(size=(200, 5))
    codebooks = Codebooks.fit(points, 7)
    cells = list(codebooks.traverse(points[0]))
    assert (
        sorted(cells) == list(range(49)) and cells[0] == codebooks.cells(points[:1])[0]
    )
    assert np.all(np.diff(codebooks.cell_distances(points[0])[cells]) >= 0)


def test_meets_target_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)]
    points += rng.normal(scale=0.4, size=points.shape)
    vectors_df = make_usable_vectors_df(spark, list(enumerate(points.tolist())))
    index = MultiIndex.build(vectors_df, sample_rows=1000, block_rows=64)
    n_candidates = index.candidates_for_recall(vectors_df.filter("id % 50 = 1"), 10)
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("id % 50 = 0"), 10, n_candidates),
        "query_id",
        "id",
    )
    expected = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbours(points, range(0, 4000, 50), 10)
    }
    assert n_candidates < 400 and len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_exhaustive_search_is_exact_and_duplicates_do_not_skew_blocks(spark):
    points = np.random.default_rng(1).normal(size=(600, 3))
    points[::3] = points[0]
    vectors_df = make_usable_vectors_df(spark, list(enumerate(points.tolist())))
    index = MultiIndex.build(vectors_df, block_rows=50)
    assert max(collect_sorted_rows(index.entries.groupBy("block").count(), "count")) < (
        100,
    )
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("id < 4"), 5, n_candidates=600)
    )
    assert actual == [
        pytest.approx(row) for row in brute_force_neighbours(points, range(4), 5)
    ]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0],
        [None],
        [float("nan")],
        [float("-inf")],
        [1.0, 2.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0]),
        (0, [1.0]),
        (0, [1.0]),
        (1, [4.0]),
        (1, [9.0]),
    ]
    vectors_df = make_usable_vectors_df(spark, rows)
    neighbours_df = MultiIndex.build(vectors_df).search(vectors_df, 10, n_candidates=1)
    assert collect_sorted_rows(neighbours_df) == [(0, 1, 1, 3.0), (1, 1, 0, 3.0)]


def test_save_and_load_preserve_search_results(spark, tmp_path):
    points = np.random.default_rng(2).normal(size=(400, 5))
    vectors_df = make_usable_vectors_df(spark, list(enumerate(points.tolist())))
    index = MultiIndex.build(vectors_df, block_rows=50)
    queries_df = vectors_df.filter("id < 5")
    index.save(tmp_path)
    actual = collect_sorted_rows(
        MultiIndex.load(spark, tmp_path).search(queries_df, 3, n_candidates=20)
    )
    assert len(actual) == 15 and actual == collect_sorted_rows(
        index.search(queries_df, 3, n_candidates=20)
    )
