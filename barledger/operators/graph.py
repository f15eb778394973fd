"""Graph algorithms implemented with joins and aggregations. Every iteration is staged."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.operators.joins import join_summary
from barledger.storage.scratch import stage

_STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `component`, identified by a member node.

    Each iteration merges every node into its lowest-hash neighbour, itself included. A new hash
    seed contracts any graph by a constant fraction, so even long chains converge quickly (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Each seed is reused for a
    few iterations, because with a fixed seed a star graph of any size converges in two.
    """
    mappings = []
    for iteration in count():
        seed = iteration // _STEPS_PER_HASH
        mapping = stage(
            edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(expr(f"min_by(near, xxhash64({seed}, near)) AS component"))
        )
        mappings.append(mapping)
        edges = stage(
            edges.join(mapping.toDF("a", "merged_a"), "a")
            .join(mapping.toDF("b", "merged_b"), "b")
            .filter("merged_a <> merged_b")
            .selectExpr(
                "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
            )
            .distinct()
        )
        if edges.isEmpty():
            return reduce(_compose_component_mappings, reversed(mappings))


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return earlier.join(
        later.toDF("component", "final"), "component", "left"
    ).selectExpr("node", "coalesce(final, component) AS component")


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once, with its three edge rows in the `sides` array.

    `edges` (`a`, `b`, ...) must be distinct and undirected. Each edge is directed from its
    lower-degree endpoint to its higher-degree one. This caps the out-degree at sqrt(2 * edges)
    and avoids generating all pairs of a high-degree node's neighbours.
    """
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    edges_with_degrees = edges.selectExpr("a", "b", "struct(*) AS side")
    for endpoint in "ab":
        edges_with_degrees = join_summary(
            edges_with_degrees, degrees.toDF(endpoint, f"degree_{endpoint}"), [endpoint]
        )
    directed_edges = stage(
        edges_with_degrees.selectExpr(
            "if(degree_a < degree_b OR degree_a = degree_b AND a < b, a, b) AS tail",
            "if(tail = a, b, a) AS head",
            "side",
        )
    )
    return (
        directed_edges.toDF("low", "middle", "first")
        .join(directed_edges.toDF("middle", "high", "second"), "middle")
        .join(directed_edges.toDF("low", "high", "third"), ["low", "high"])
        .selectExpr("array(first, second, third) AS sides")
    )


def shortest_paths_to_root(edges: DataFrame, root: DataFrame) -> DataFrame:
    """Find the shortest paths to the `node` in `root` using breadth-first search.

    `edges` (`node`, `via`, `factor`) must hold every edge in both directions. Each reachable node
    gets its distance (`hops`), its next hop (`via`, the smallest on ties), and the `product` of
    the factors along the path.
    """
    levels = [
        root.selectExpr(
            "node", "0 AS hops", "nullif(node, node) AS via", "1D AS product"
        )
    ]
    for hops in count(1):
        # In an undirected graph, neighbours are at most one level back, so two levels suffice.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier = stage(
            edges.join(levels[-1].selectExpr("node AS via", "product AS onward"), "via")
            .join(visited, "node", "left_anti")
            .groupBy("node")
            .agg(
                expr(f"{hops} AS hops"),
                expr("min(via) AS via"),
                expr("min_by(factor * onward, via) AS product"),
            )
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(frontier)
