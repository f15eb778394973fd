import math

import numpy as np
import pytest

from barledger.llm import queries
from barledger.llm.bit_slices import build_index, top_inner_products
from barledger.llm.sql import TOP_SCORING_EMBEDDINGS_SQL
from tests.compare import collect_sorted
from tests.llm.made_up import make_embeddings_df, with_conflicting_columns
from tests.llm.plain_sql import assert_matches_sql

INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 1.0]]


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in sorted(set(quantized)):
        scores = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id and len(vector) == len(query)
        )
        for rank, (score, vec_id) in enumerate(scores[:k], start=1):
            results.append((query_id, rank, vec_id, -score))
    return results


@pytest.mark.parametrize(
    ("spread", "rows_per_block"), [(0.3, 70), (0.004, 1000), (1e6, 130)]
)
def test_top_k_matches_brute_force(spark, spread, rows_per_block):
    vectors = (np.random.default_rng(0).normal(size=(200, 7)) * spread).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 100, start=-50))
    df = make_embeddings_df(spark, rows)
    index = build_index(df, rows_per_block=rows_per_block)
    assert collect_sorted(
        top_inner_products(index, df, 5, queries_per_tile=64)
    ) == brute_force_top_k(rows, 5)


def test_skips_invalid_vectors_and_mismatched_dimensions(spark):
    valid_rows = [(1, [0.0, 0.0]), (2, [-0.5, 0.001]), (3, [1.0, 2.0]), (3, [1.0, 2.0])]
    valid_rows += [(4, [1.0]), (5, []), (6, [])]
    rows = [*valid_rows, *enumerate(INVALID_EMBEDDINGS, start=10), (None, [9.0, 9.0])]
    df = with_conflicting_columns(make_embeddings_df(spark, rows))
    assert collect_sorted(
        top_inner_products(build_index(df), df, 5)
    ) == brute_force_top_k(valid_rows, 5)


def test_empty_input_returns_no_rows(spark):
    df = make_embeddings_df(spark, [])
    assert top_inner_products(build_index(df), df, 5).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_folder):
    result_df = queries.top_scoring_embeddings(spark, sample_folder)
    assert_matches_sql(result_df, TOP_SCORING_EMBEDDINGS_SQL, sample_folder)
