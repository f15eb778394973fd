import random
import statistics
from itertools import combinations

import pytest

from barledger import Landing
from barledger.operators.graph import (
    connected_components,
    shortest_paths_to_root,
    find_triangles,
)
from barledger.operators.keep_last import keep_last
from barledger.operators.median import exact_median
from barledger.operators.ordered import (
    Ordering,
    with_bounded_window,
    with_running_count,
)
from barledger.plans.admission import LOG_COLUMNS, accepted_bars
from barledger.plans.audits import find_failure_streaks
from barledger.plans.bar_log import versions, window_yield
from barledger.queries.sql import get_sql
from barledger.sources.landed import deduplicate_payloads
from barledger.storage.scratch import stage
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted
from tests.zone import bar, hour

BLOCK_ORDERING = Ordering(("key",), ("place",), block="place DIV 20")


@pytest.fixture(scope="module")
def sequences(spark):
    """Return keyed sequences with full, sparse and empty blocks."""
    rng = random.Random(0)
    rows = [
        (key, position, rng.randrange(3))
        for key, density in enumerate([1, 0.4, 0.1, 0.02, 0.004])
        for position in range(500)
        if rng.random() < density
    ]
    return stage(spark.createDataFrame(rows, "key INT, place INT, value INT"))


def test_keep_last_preserves_whole_rows_and_groups_null_keys(spark):
    rows = [
        ("b", 1, 1.0),
        (None, 2, 2.0),
        ("b", 3, None),
        (None, 4, 4.0),
        ("b", None, 5.0),
    ]
    df = spark.createDataFrame(rows, "key STRING, place INT, value DOUBLE")
    assert collect_sorted(keep_last(df, ["key"], ["place"])) == [
        (None, 4, 4.0),
        ("b", 3, None),
    ]


@pytest.mark.parametrize("reach", [1, 4])
def test_blockwise_lag_and_lead_match_standard_window(sequences, reach):
    def build_exprs(window: str) -> list[str]:
        return [
            f"{func}(place, {reach}) OVER ({window}) AS {func}"
            for func in ("lag", "lead")
        ]

    expected_df = sequences.selectExpr(
        "*", *build_exprs("PARTITION BY key ORDER BY place")
    )
    assert collect_sorted(
        with_bounded_window(sequences, BLOCK_ORDERING, reach, build_exprs)
    ) == collect_sorted(expected_df)


def test_blockwise_running_count_matches_standard_window(sequences):
    expected_df = sequences.selectExpr(
        "*", "count_if(value = 1) OVER (PARTITION BY key ORDER BY place)"
    )
    assert collect_sorted(
        with_running_count(sequences, BLOCK_ORDERING, "value = 1", "ones")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    ("plan", "sql"), [(versions, "bar_versions"), (window_yield, "fetch_window_yield")]
)
def test_splitting_skewed_keys_preserves_results(spark, dirty_folder, plan, sql):
    log_df = stage(accepted_bars(Landing(spark, dirty_folder)).select(*LOG_COLUMNS))
    assert_matches_sql(plan(log_df, crowded_rows=2), get_sql(sql), dirty_folder)


def test_splitting_skewed_tickers_preserves_failure_streaks(spark, dirty_folder):
    payloads_df = deduplicate_payloads(Landing(spark, dirty_folder)["json_payloads"])
    streaks_df = find_failure_streaks(payloads_df, crowded_rows=25)
    assert_matches_sql(streaks_df, get_sql("fetch_failure_streaks"), dirty_folder)


@pytest.mark.parametrize("plan", [versions, window_yield])
def test_splitting_within_one_large_fetch_preserves_results(spark, zone, plan):
    duplicate_bars = (
        bar(hour(position % 2), position // 3000) for position in range(10_000)
    )
    zone.frame(zone.run(1, "hourly"), "G=F", *duplicate_bars)
    zone.frame(zone.run(2, "hourly"), "G=F", bar(hour(0), 3), bar(hour(1), 4))
    log_df = stage(accepted_bars(Landing(spark, zone.land())).select(*LOG_COLUMNS))
    assert collect_sorted(plan(log_df, crowded_rows=1000)) == collect_sorted(
        plan(log_df)
    )


def test_median_is_exact_with_low_accuracy_sketch(spark):
    rng = random.Random(0)
    groups = [
        [rng.random() for _ in range(size)] for size in (1, 2, 3, 4, 99, 5000, 5001)
    ]
    groups += [[1.0] * 300 + [2.0] * 300, [0.0, float("inf"), float("inf")]]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = stage(
        spark.createDataFrame(rng.sample(rows, len(rows)), "key INT, value DOUBLE")
    )
    assert_same_rows(
        exact_median(df, ["key"], "value", accuracy=50).collect(),
        [
            (key, len(values), statistics.median(values))
            for key, values in enumerate(groups)
        ],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 130)]
        + [(201, 200)]
    )
    components_df = connected_components(
        stage(spark.createDataFrame(edges, "a INT, b INT"))
    )
    members = {}
    for node, component in collect_sorted(components_df):
        members.setdefault(component, []).append(node)
    assert list(members.values()) == [
        list(range(61)),
        list(range(100, 130)),
        [200, 201],
    ]


def test_every_triangle_is_found_once(spark):
    rng = random.Random(0)
    edges = {
        edge for edge in combinations(range(14), 2) if 7 in edge or rng.random() < 0.3
    }
    triangles_df = find_triangles(
        stage(spark.createDataFrame(sorted(edges), "a INT, b INT"))
    )
    candidates = (list(combinations(nodes, 2)) for nodes in combinations(range(14), 3))
    assert sorted(sorted(map(tuple, row.sides)) for row in triangles_df.collect()) == [
        triangle for triangle in candidates if edges.issuperset(triangle)
    ]


def test_shortest_paths_minimise_hops_and_break_ties_by_smallest_neighbour(spark):
    edges = [
        ("b", "r", 2.0),
        ("c", "r", 4.0),
        ("b", "c", 8.0),
        ("d", "c", 16.0),
        ("d", "b", 0.25),
    ]
    edges += [("x", "y", 1.0)]
    bidirectional_edges = edges + [
        (via, node, 1 / factor) for node, via, factor in edges
    ]
    paths_df = shortest_paths_to_root(
        stage(
            spark.createDataFrame(
                bidirectional_edges, "node STRING, via STRING, factor DOUBLE"
            )
        ),
        spark.sql("SELECT 'r' AS node"),
    )
    assert collect_sorted(paths_df) == [
        ("b", 1, "r", 2.0),
        ("c", 1, "r", 4.0),
        ("d", 2, "b", 0.5),
        ("r", 0, None, 1.0),
    ]
