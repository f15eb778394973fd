"""Currency pair graph analysis: triangular rate checks and conversion paths to an anchor currency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite_positive, ratio_exceeds_tolerance
from barledger.functions.sql import pushdown_barrier
from barledger.operators.graph import shortest_paths_to_root, find_triangles
from barledger.operators.joins import join_summary
from barledger.sources.symbols import INSTANT, with_known_zone
from barledger.storage.scratch import stage

_USABLE = f"timeframe = '1h' AND {is_finite_positive('close_px')}"

# `forward` is the exchange rate in units of `b` per unit of `a`; `backward` is its inverse.
_RATES = """
    if(base = a, struct(close_px AS forward, 1 / close_px AS backward),
                 struct(1 / close_px AS forward, close_px AS backward))
"""


def get_currency_pairs(symbol_map: DataFrame) -> DataFrame:
    """Return symbol map rows with a `BASE/QUOTE` ticker, adding `base` and currencies `a` < `b`."""
    return (
        symbol_map.filter(r"vendor = 'jsonfeed' AND ticker RLIKE r'\A[^/]+/[^/]+\z'")
        .selectExpr(
            "*",
            "substring_index(ticker, '/', 1) AS base",
            "array_min(split(ticker, '/')) AS a",
            "array_max(split(ticker, '/')) AS b",
        )
        .filter("a <> b")
    )


def check_triangular_rates(
    bars: DataFrame, symbol_map: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Measure how far the product of each currency triangle's simultaneous rates deviates from 1.

    Triangles are enumerated once from the pairs, not per instant. Each join starts from the edge
    with the fewest rates and looks up the other two, so a pair with many rates is not replicated
    for every triangle.
    """
    rates = stage(
        bars.filter(_USABLE)
        .join(with_known_zone(get_currency_pairs(symbol_map)), ["instrument", "vendor"])
        .selectExpr("*", f"{pushdown_barrier(INSTANT)} AS instant")
        .filter("instant IS NOT NULL")
        .groupBy("a", "b", "instant")
        .agg(expr(f"min_by({_RATES}, struct(instrument, bar_time)) AS rate"))
    )
    pairs = stage(rates.groupBy("a", "b").count().selectExpr("count", "a", "b"))
    triangles = find_triangles(pairs).selectExpr(
        *(
            f"sort_array(sides)[{leg}].{node} AS {node}{leg}"
            for leg in range(3)
            for node in "ab"
        )
    )

    def select_leg_rates(leg: int) -> DataFrame:
        return rates.selectExpr(
            f"a AS a{leg}", f"b AS b{leg}", "instant", f"struct(a, b, rate) AS leg{leg}"
        )

    legs = join_summary(select_leg_rates(0), triangles, ["a0", "b0"])
    for leg in (1, 2):
        legs = legs.join(
            select_leg_rates(leg).hint("merge"), [f"a{leg}", f"b{leg}", "instant"]
        )
    # Sorted by their currencies, the legs are a-b, a-c and b-c.
    rate_products = legs.selectExpr(
        "sort_array(array(leg0, leg1, leg2)) AS legs"
    ).selectExpr(
        "legs[0].a AS currency_a",
        "legs[0].b AS currency_b",
        "legs[2].b AS currency_c",
        "legs[0].rate.forward * legs[2].rate.forward * legs[1].rate.backward AS product",
    )
    return rate_products.groupBy("currency_a", "currency_b", "currency_c").agg(
        expr("count(*) AS instants"),
        expr(f"count_if({ratio_exceeds_tolerance('product', tolerance)}) AS breaks"),
        expr("min(product) AS min_loop"),
        expr("max(product) AS max_loop"),
    )


def compute_anchor_values(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Convert each currency to the highest-degree one along the shortest path, at latest closes."""
    latest_closes = (
        bars.filter(_USABLE)
        .groupBy("instrument")
        .agg(expr("max_by(close_px, bar_time) AS close_px"))
    )
    edges = stage(
        get_currency_pairs(symbol_map)
        .join(latest_closes, "instrument")
        .groupBy("a", "b")
        .agg(expr(f"min_by({_RATES}, instrument) AS rate"))
        .selectExpr(
            "stack(2, a, b, rate.forward, b, a, rate.backward) AS (node, via, factor)"
        )
    )
    node_degrees = edges.groupBy("node").count()
    anchor = stage(
        node_degrees.selectExpr("min_by(node, struct(-count, node)) AS node")
    )
    return (
        node_degrees.join(shortest_paths_to_root(edges, anchor), "node", "left")
        .withColumn("anchor", anchor.scalar())
        .selectExpr(
            "node AS currency", "anchor", "hops", "via", "product AS anchor_value"
        )
    )
