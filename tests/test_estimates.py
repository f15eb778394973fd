"""Check sketch error bounds against exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from barledger.queries.inputs import approx_bar_age, approx_partition_sizes
from barledger.queries.quality import approx_move_quantiles
from barledger.queries.sql import get_sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample_folder", "dirty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(result_df, folder: str, sql_name: str) -> list[tuple]:
    """Return (estimated, exact) value pairs, using the first two columns as the join key."""
    with connect_duckdb(folder) as connection:
        exact = {
            row[:2]: row[2:] for row in connection.sql(get_sql(sql_name)).fetchall()
        }
    estimated = {row[:2]: row[2:] for row in result_df.collect()}
    assert exact and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_quantiles(estimates, probabilities, values: list, rank_error: float) -> None:
    assert list(estimates) == sorted(estimates)
    tolerance = rank_error * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_partition_sizes(spark, folder):
    sizes_df = approx_partition_sizes(spark, folder)
    for estimated, exact in pair_with_exact_rows(
        sizes_df, folder, "exact_partition_sizes"
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_bar_ages(spark, folder):
    result_df = approx_bar_age(spark, folder)
    for (count, *quantiles, max_age), (ages,) in pair_with_exact_rows(
        result_df, folder, "sorted_bar_ages"
    ):
        assert (count, max_age) == (len(ages), ages[-1])
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), ages, rank_error=0.002)


def test_move_quantiles(spark, folder):
    result_df = approx_move_quantiles(spark, folder)
    for (count, *quantiles), (moves,) in pair_with_exact_rows(
        result_df, folder, "sorted_moves"
    ):
        assert count == len(moves)
        assert_quantiles(quantiles, (0.01, 0.5, 0.99), moves, rank_error=0.005)
