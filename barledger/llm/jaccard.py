"""An exact Jaccard self-join on word shingles that returns connected components instead of pairs.

`overlaps` represents each document by the posting lists (`circle`) it appears in. Prefix and
positional filtering limit the candidates: two documents can only link if they share a posting list
among the rarest shingles of both, with enough shingles remaining after it (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). Two steps avoid generating every pair within
a posting list:

1. Compare each member with the list's leader, which connects a cluster of any size in linear time.
2. Compare the members that could still link outside their component in blocks, emitting only the
   links that merge components.

Neither step loses a link, and there is no cap on posting lists or candidates.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    sort_array,
    struct,
)

from barledger.llm.overlaps import FRAGMENT_BYTES, count_overlaps, document_key_columns
from barledger.llm.rows import wrap_rows, unwrap_rows
from barledger.llm.workers import apply_per_tile
from barledger.operators.graph import connected_components
from barledger.operators.keep_last import keep_last
from barledger.storage.scratch import stage

# A document's load is its posting list count plus a fixed overhead, which bounds both the number
# of documents and the number of posting lists in a block.
_DOCUMENT_OVERHEAD = 500
_BLOCK_LOAD = 400_000
_POSTING_LIST_BATCH_SIZE = 2048


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_load: int = _BLOCK_LOAD,
    fragment_bytes: int = FRAGMENT_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Text is split on ASCII whitespace, with A to Z lowercased. A document is the set of its
    `width`-word shingles, or a single shingle if it is shorter. Two documents link if their
    intersection is at least `percent` of their union. Null and blank texts have no shingles and no
    links. Duplicate rows are separate documents. A row with a null id is included, and its
    `component_id` is null only if its component has no id. Texts are never truncated, other columns
    are ignored, and empty input gives empty output. Shingles and posting lists are identified by
    64-bit hashes. `block_load` and `fragment_bytes` control task size and never change the result.
    """
    return _with_component_ids(
        _build_component_tables(
            docs, width, percent, block_load, fragment_bytes
        ).documents
    )


def jaccard_link_counts(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_load: int = _BLOCK_LOAD,
    fragment_bytes: int = FRAGMENT_BYTES,
) -> DataFrame:
    """Return `jaccard_components` plus `n_links`, the exact number of other rows each links with.

    Exact duplicates, and near duplicates that differ only in unshared shingles, collapse into one
    profile. A component's profiles are compared in blocks that return sums rather than pairs. This
    is quadratic in the number of profiles, so prefer `jaccard_components` if counts are not needed.
    """
    documents, profiles, representatives = _build_component_tables(
        docs, width, percent, block_load, fragment_bytes
    )
    mapped_docs = documents.join(
        representatives.toDF("node", "stand_in"), "node", "left"
    ).withColumn("node", coalesce("stand_in", "node"))
    weights = stage(
        mapped_docs.groupBy("node", "component").agg(count("*").alias("weight"))
    )
    link_counts = stage(
        _count_links_between_profiles(
            weights.join(profiles, "node"), percent, block_load
        )
        .union(weights.selectExpr("node", "weight - 1"))
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    return _with_component_ids(stage(mapped_docs.join(link_counts, "node")), "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each component, unchanged.

    Rows with the same or a null id are distinguished by their text, and its hash breaks ties.
    Null and blank texts have no links and are kept. At most one row is kept per id and text.
    All columns are preserved regardless of name, and empty input gives empty output.
    """
    first_key_sql = (
        "min_by(struct(doc_id, text_hash), struct(doc_id IS NULL, doc_id, text_hash))"
    )
    retained_keys = stage(
        _build_component_tables(docs, width, percent, _BLOCK_LOAD, FRAGMENT_BYTES)
        .documents.groupBy("component")
        .agg(expr(f"{first_key_sql} AS identity"))
        .drop("component")
    )
    retained_docs = wrap_rows(docs, identity=struct(*document_key_columns())).join(
        retained_keys, "identity", "left_semi"
    )
    return unwrap_rows(keep_last(retained_docs, ("identity",), ("identity",)))


class _ComponentTables(NamedTuple):
    """The staged `documents` with their `component`, and the results of `_distinct_profiles`."""

    documents: DataFrame
    profiles: DataFrame
    stand_ins: DataFrame


def _build_component_tables(
    docs: DataFrame, width: int, percent: int, block_load: int, fragment_bytes: int
) -> _ComponentTables:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    documents, overlaps = count_overlaps(docs, width, fragment_bytes)
    profiles, representatives = _distinct_profiles(overlaps, percent)
    members = _members_with_leaders(profiles, percent)

    leader_components = _stage_components(_links_to_leaders(members, profiles, percent))
    unresolved = _unresolved_members(
        _relabel_components(
            members.withColumn("component", col("node")), leader_components
        )
    )
    mappings = [representatives, leader_components]
    if not unresolved.isEmpty():
        mappings.append(
            _stage_components(
                _links_in_blocks(unresolved, profiles, percent, block_load)
            )
        )

    labelled = stage(
        _relabel_components(documents.withColumn("component", col("node")), *mappings)
    )
    return _ComponentTables(labelled, profiles, representatives)


def _with_component_ids(documents: DataFrame, *extra_columns: str) -> DataFrame:
    component_ids = stage(
        documents.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return documents.join(component_ids, "component").selectExpr(
        "doc_id", "size AS n_shingles", "component_id", *extra_columns
    )


def _meets_jaccard_threshold(overlap: str, size_sum: str, percent: int) -> str:
    """Build the SQL predicate for the Jaccard threshold; the union is `size_sum - overlap`."""
    return f"{100 + percent} * {overlap} >= {percent} * ({size_sum})"


def _distinct_profiles(
    overlaps: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct profiles and a mapping from each duplicate `node` to its representative.

    Linked documents with the same size and posting lists (`circles`), such as exact duplicates,
    share a profile. `rest` counts the document's shingles in a posting list and in all more
    frequent ones.
    """
    frequency_window = (
        "PARTITION BY node ORDER BY frequency DESC, circle ROWS UNBOUNDED PRECEDING"
    )
    profiles = stage(
        overlaps.withColumn("rest", expr(f"sum(overlap) OVER ({frequency_window})"))
        .groupBy("node", "size")
        .agg(
            F.max("rest").alias("shared"),
            sort_array(collect_list(struct("rest", "circle", "overlap"))).alias(
                "circles"
            ),
        )
        .filter(f"100 * shared >= {percent} * size")
        .selectExpr(
            "node",
            "size",
            "circles",
            f"""md5(concat_ws(
                ' ', size, CAST(circles.circle AS ARRAY<STRING>),
                if({_meets_jaccard_threshold("shared", "2 * size", percent)}, 'any', CAST(node AS STRING))
            )) AS kind""",
        )
    )
    duplicate_groups = stage(
        profiles.groupBy("kind")
        .agg(F.min("node").alias("component"), count("*").alias("alike"))
        .filter("alike > 1")
    )
    representatives = stage(
        profiles.join(duplicate_groups, "kind")
        .filter("node <> component")
        .select("node", "component")
    )
    return (
        stage(profiles.join(representatives, "node", "left_anti").drop("kind")),
        representatives,
    )


def _members_with_leaders(profiles: DataFrame, percent: int) -> DataFrame:
    """Return the posting lists in each document's prefix, each with its leader.

    `reach` is the maximum size of a match first found in that list. The leader is the member with
    the largest `reach - size`; if even that is negative, no two members can link.
    """
    members = profiles.selectExpr(
        "node",
        "size",
        f"inline(filter(circles, c -> 100 * c.rest >= {percent} * size))",
    ).selectExpr(
        "circle",
        "node",
        "size",
        f"{100 + percent} * rest DIV {percent} - size AS reach",
    )
    leaders = stage(
        members.groupBy("circle")
        .agg(
            expr("min(struct(size - reach AS lack, node, size, reach)) AS best"),
            count("*").alias("members"),
        )
        .filter("members > 1 AND best.lack <= 0")
        .select("circle", "best.node", "best.size", "best.reach")
        .toDF("circle", "leader", "leader_size", "leader_reach")
    )
    return stage(members.join(leaders, "circle").filter("node <> leader"))


def _links_to_leaders(
    members: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    candidates = members.filter("size <= leader_reach AND leader_size <= reach")
    counts = profiles.selectExpr(
        "node", "size", "map_from_arrays(circles.circle, circles.overlap)"
    )
    overlap_sql = """aggregate(
        map_values(map_zip_with(of_a, of_b, (circle, in_a, in_b) -> if(in_a = in_b, in_a, 0))),
        0L, (total, part) -> total + part
    )"""
    return (
        candidates.selectExpr("node AS a", "leader AS b")
        .distinct()
        .join(counts.toDF("a", "size_a", "of_a"), "a")
        .join(counts.toDF("b", "size_b", "of_b"), "b")
        .filter(_meets_jaccard_threshold(overlap_sql, "size_a + size_b", percent))
        .select("a", "b")
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return, per `leader`, the members whose size and reach allow a link to another component.

    Members are checked against their posting list's minimum size and maximum reach. The component
    that holds one of these bounds is checked against that of the remaining components instead.
    """
    bounds = stage(
        members.groupBy("circle")
        .agg(
            F.min("size").alias("least_size"),
            min_by("component", "size").alias("smallest"),
            F.max("reach").alias("most_reach"),
            max_by("component", "reach").alias("widest"),
            (F.min("component") < F.max("component")).alias("is_divided"),
        )
        .filter("is_divided AND least_size <= most_reach")
    )
    within_bounds = "least_size <= reach AND size <= most_reach"
    candidates = stage(members.join(bounds, "circle").filter(within_bounds))
    next_bounds = stage(
        candidates.groupBy("circle").agg(
            expr("min(size) FILTER (WHERE component <> smallest) AS next_size"),
            expr("max(reach) FILTER (WHERE component <> widest) AS next_reach"),
        )
    )
    return stage(
        candidates.join(next_bounds, "circle")
        .filter("component <> smallest OR next_size <= reach")
        .filter("component <> widest OR size <= next_reach")
        .select("leader", "node", "component")
        .distinct()
    )


def _links_in_blocks(
    unresolved: DataFrame, profiles: DataFrame, percent: int, block_load: int
) -> DataFrame:
    """Find links between components by comparing blocks of documents.

    Per leader, members outside the component with the highest load are compared with all members.
    """
    loads = profiles.selectExpr("node", f"{_DOCUMENT_OVERHEAD} + size(circles) AS load")
    layouts = stage(
        unresolved.join(loads, "node")
        .groupBy("leader", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            expr("max_by(component, load) AS heaviest"),
            expr(f"ceil((sum(load) - max(load)) / {block_load}) AS rows"),
            expr(f"ceil(sum(load) / {block_load}) AS columns"),
        )
        .filter("rows > 0")
    )
    members = unresolved.join(layouts, "leader").join(profiles, "node")
    tile_columns = ("leader", "component", "size", "circles.circle", "circles.overlap")
    left_blocks = members.filter("component <> heaviest").selectExpr(
        *tile_columns,
        "pmod(xxhash64(node), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
    )
    right_blocks = members.selectExpr(
        *tile_columns,
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(xxhash64(node), columns) AS column",
    )
    merge_components = partial(_join_components, percent=percent)
    return apply_per_tile(
        left_blocks,
        right_blocks,
        ("leader", "row", "column"),
        merge_components,
        "a LONG, b LONG",
    )


def _join_components(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Merge the components linked across two blocks, returning at most one link per component."""
    left_indices, right_indices = np.nonzero(_link_matrix(left, right, percent))
    all_components = np.concatenate(
        [left["component"].to_numpy(), right["component"].to_numpy()]
    )
    components, component_indices = np.unique(all_components, return_inverse=True)
    a = component_indices[left_indices]
    b = component_indices[len(left) + right_indices]
    labels = np.arange(len(components))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
    is_merged = components[labels] != components
    return pa.table({"a": components[is_merged], "b": components[labels[is_merged]]})


def _count_links_between_profiles(
    profiles: DataFrame, percent: int, block_load: int
) -> DataFrame:
    """Count the `links` from each `node` to the other profiles in each block of its component."""
    layouts = stage(
        profiles.groupBy("component")
        .agg(
            count("*").alias("kinds"),
            expr(
                f"ceil(sum({_DOCUMENT_OVERHEAD} + size(circles)) / {block_load}) AS blocks"
            ),
        )
        .filter("kinds > 1")
    )
    members = profiles.join(layouts, "component")
    tile_columns = (
        "component",
        "node",
        "weight",
        "size",
        "circles.circle",
        "circles.overlap",
    )
    assigned_block = "pmod(xxhash64(node), blocks)"
    all_blocks = "explode(sequence(0, blocks - 1))"
    return apply_per_tile(
        members.selectExpr(
            *tile_columns, f"{assigned_block} AS row", f"{all_blocks} AS column"
        ),
        members.selectExpr(
            *tile_columns, f"{all_blocks} AS row", f"{assigned_block} AS column"
        ),
        ("component", "row", "column"),
        partial(_count_block_links, percent=percent),
        "node LONG, links LONG",
    )


def _count_block_links(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    is_other_node = np.not_equal.outer(
        left["node"].to_numpy(), right["node"].to_numpy()
    )
    link_counts = (_link_matrix(left, right, percent) & is_other_node) @ right[
        "weight"
    ].to_numpy()
    return pa.table({"node": left["node"], "links": link_counts})


def _link_matrix(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    return (100 + percent) * _overlap_matrix(left, right) >= percent * size_sums


def _overlap_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Sum the shingle counts of shared posting lists for each document pair across two blocks."""

    def flatten_column(block: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(block[name]).to_numpy()

    shared_list_ids = np.intersect1d(
        flatten_column(left, "circle"), flatten_column(right, "circle")
    )

    def to_dense(block: pa.Table, list_ids: np.ndarray) -> np.ndarray:
        block_list_ids = flatten_column(block, "circle")
        entries = np.flatnonzero(
            (block_list_ids >= list_ids[0]) & (block_list_ids <= list_ids[-1])
        )
        columns = np.searchsorted(list_ids, block_list_ids[entries])
        is_shared = list_ids[columns] == block_list_ids[entries]
        entries = entries[is_shared]
        columns = columns[is_shared]
        counts = np.zeros((len(block), len(list_ids)))
        rows = pc.list_parent_indices(block["circle"]).to_numpy()
        counts[rows[entries], columns] = flatten_column(block, "overlap")[entries]
        return counts

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_list_ids), _POSTING_LIST_BATCH_SIZE):
        list_ids = shared_list_ids[start : start + _POSTING_LIST_BATCH_SIZE]
        overlaps += to_dense(left, list_ids) @ np.sign(to_dense(right, list_ids)).T
    return overlaps


def _stage_components(links: DataFrame) -> DataFrame:
    return stage(connected_components(stage(links)))


def _relabel_components(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Update `component` by applying each node-to-component mapping in order."""
    for mapping in mappings:
        df = (
            df.join(mapping.toDF("component", "merged"), "component", "left")
            .withColumn("component", coalesce("merged", "component"))
            .drop("merged")
        )
    return df
