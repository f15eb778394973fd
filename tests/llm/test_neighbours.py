import math

import numpy as np
import pytest

from barledger.llm import queries
from barledger.llm.neighbours import (
    build_index,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from barledger.llm.routing import partition_graph, l2_normalise, neighbour_graph
from tests.compare import collect_sorted
from tests.llm.made_up import make_embeddings_df, with_conflicting_columns


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(32, 16))
    return centroids[np.arange(count) % 32] + 0.3 * rng.normal(size=(count, 16))


def brute_force_top_k(
    vectors: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    norms = np.linalg.norm(vectors, axis=1)
    scores = {}
    for query_id in query_ids:
        cosines = (vectors * vectors[query_id]).sum(axis=1) / norms / norms[query_id]
        nearest = [
            i for i in np.argsort(-cosines, kind="stable").tolist() if i != query_id
        ]
        scores |= {(query_id, i): cosines[i] for i in nearest[:k]}
    return scores


def collect_scores(neighbours) -> dict[tuple[int, int], float]:
    return {
        (row.query_id, row.vec_id): row.score for row in sorted(neighbours.collect())
    }


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = neighbour_graph(l2_normalise(make_clustered_vectors(1024)))
    partition_ids = partition_graph(neighbours, levels=3, seed=0)
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.05


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    vectors = make_clustered_vectors(3000)
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    query_df = embeddings.filter("vec_id % 20 = 0")
    index = build_index(embeddings, k=5, fit_rows=1500)
    assert index.sizes.sum() == 3000 and index.probes <= index.router.partitions / 4

    expected = brute_force_top_k(vectors, range(0, 3000, 20), 5)
    approximate = nearest_neighbours(index, query_df, 5)
    exact = exact_neighbours(embeddings, query_df, 5, 700)
    assert collect_scores(exact) == pytest.approx(expected, abs=1e-14)
    recall = len(collect_scores(approximate).keys() & expected.keys()) / len(expected)
    assert measure_recall(approximate, exact) == pytest.approx(recall) and recall >= 0.9


def test_ties_are_broken_by_smallest_id_across_blocks(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = nearest_neighbours(
        build_index(embeddings, k=3, tile_rows=50), embeddings.filter("vec_id = 3"), 3
    )
    assert collect_sorted(actual, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_skips_invalid_vectors_and_compares_only_matching_dimensions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [2.0]),
        (4, [-1e-200]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], 10
    )
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, (None, [1.0, 0.0])])
    )
    assert collect_sorted(
        nearest_neighbours(build_index(embeddings, k=5), embeddings, 5)
    ) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 2, pytest.approx(0.6)),
        (2, 1, 1, pytest.approx(0.6)),
        (3, 1, 4, -1.0),
        (4, 1, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = make_embeddings_df(spark, rows)
    assert nearest_neighbours(build_index(embeddings, k=5), embeddings, 5).isEmpty()


def test_recall_on_sample_data(spark, sample_folder):
    rows = collect_sorted(
        queries.table(spark, sample_folder, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_top_k(
        np.array([vector for _, vector in rows]), range(0, len(rows), 50), 5
    )
    actual = collect_scores(queries.similar_embeddings(spark, sample_folder))
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected)
