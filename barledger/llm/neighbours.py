"""Approximate nearest neighbour search by cosine similarity over learnt partitions.

Each row is assigned to the partition that a `routing.Router` ranks highest. A query probes several
of its top partitions, whose rows are ranked by exact cosine similarity. The number of probes is
tuned when the index is built, against a brute-force search of all rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, explode, lit

from barledger.llm.arrays import to_matrix, runs
from barledger.llm.routing import Router, l2_normalise, fit_router
from barledger.llm.sampling import bounded_sample
from barledger.llm.tiles import finite_vectors, top_k_by_tile, with_blocks
from barledger.llm.workers import prepare_workers
from barledger.storage.scratch import stage

_SAMPLE_ROWS_PER_PARTITION = 16
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 16_384
# Well above the floating-point difference between a matrix product and a row-wise sum.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """Indexed `rows` in blocks per partition, with the `probes` per query and measured `recall`."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    k: int,
    target_recall: float = 0.97,
    fit_rows: int = 16_384,
    max_tuning_queries: int = 500,
    tile_rows: int = 8192,
) -> PartitionIndex:
    """Build an index of all valid rows, tuned to find `k` neighbours at the target recall.

    The router is fitted on at most `fit_rows` collected vectors, with at most one partition per 16
    of them. Recall is measured on at most `max_tuning_queries` rows. Rows are excluded if the id or
    vector is null, or the vector is zero or has a null or non-finite component. Vectors not of the
    most common length get one partition per length. Other columns are ignored, and empty input
    gives an empty index that returns no results.
    """
    vectors = _nonzero_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    routable = vectors.filter(F.size("vector") == dimension)
    sample = np.unique(
        _collect_matrix(bounded_sample(routable, "vec_id", fit_rows)), axis=0
    )
    n_partitions = min(math.sqrt(n_rows), len(sample) / _SAMPLE_ROWS_PER_PARTITION)
    router = fit_router(sample, levels=int(math.log2(max(n_partitions, 1))))

    assignments = stage(_route_vectors(vectors, router, lambda ranking: ranking[:, :1]))
    sizes = np.zeros(router.partitions, np.int64)
    router_assignments = assignments.filter("part >= 0")
    for part, size in router_assignments.groupBy("part").count().collect():
        sizes[part] = size

    tuning_queries = stage(
        bounded_sample(routable, "vec_id", max_tuning_queries, seed=1)
    )
    ground_truth = _brute_force_search(routable, tuning_queries, k, tile_rows)
    probes, recall = _tune_probes(
        ground_truth, tuning_queries, router_assignments, router, target_recall
    )
    # Split partitions skewed by duplicate vectors into normal-sized blocks.
    rows_per_block = min(tile_rows, 2 * n_rows // router.partitions + 1)
    return PartitionIndex(
        with_blocks(assignments, rows_per_block), router, sizes, probes, recall
    )


def nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int, queries_per_tile: int = 8192
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the cosine similarity. Invalid queries are excluded by the same rules as index rows.
    Candidates have the query's vector length and a different id. Extra partitions are probed if the
    default ones have too few rows, so a query gets fewer than `k` results only if no more exist.
    Ties are broken by the smaller `vec_id`. Duplicate index rows are separate candidates, while
    queries are deduplicated.
    """
    sizes, probes = index.sizes, index.probes

    def select_partitions(ranking: np.ndarray) -> list[np.ndarray]:
        min_probes = (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1
        return [
            row[: max(probes, count)]
            for row, count in zip(ranking, min_probes, strict=True)
        ]

    routed = _route_vectors(
        stage(_nonzero_vectors(queries).distinct()), index.router, select_partitions
    )
    return top_k_by_tile(
        index.rows, routed, partial(_rerank, k=k), k, "DOUBLE", queries_per_tile
    )


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, tile_rows: int = 8192
) -> DataFrame:
    """Return the exact top `k`, equivalent to `nearest_neighbours` probing every partition."""
    return _brute_force_search(
        _nonzero_vectors(embeddings),
        stage(_nonzero_vectors(queries).distinct()),
        k,
        tile_rows,
    )


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit")).distinct()
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter("exists(vector, x -> x <> 0)")


def _collect_matrix(sample: DataFrame) -> np.ndarray:
    return to_matrix(sample.select("vector").toArrow()["vector"])


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    blocks = with_blocks(vectors.withColumn("part", F.size("vector")), tile_rows)
    routed = queries.withColumn("part", F.size("vector"))
    return top_k_by_tile(blocks, routed, partial(_rerank, k=k), k, "DOUBLE", tile_rows)


def _tune_probes(
    ground_truth: DataFrame,
    tuning_queries: DataFrame,
    assignments: DataFrame,
    router: Router,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that meets `target_recall`, and the recall it achieves."""
    neighbour_parts = (
        assignments.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "part")
        .toArrow()
    )
    if not len(neighbour_parts):
        return router.partitions, 1.0
    query_table = tuning_queries.toArrow().sort_by("vec_id")
    partition_ranks = np.argsort(
        router.ranking(to_matrix(query_table["vector"])), axis=1
    )
    query_idx = np.searchsorted(
        query_table["vec_id"].to_numpy(), neighbour_parts["query_id"].to_numpy()
    )
    recalls = np.cumsum(
        np.bincount(partition_ranks[query_idx, neighbour_parts["part"].to_numpy()])
    ) / len(neighbour_parts)
    cutoff = min(int(np.searchsorted(recalls, target_recall)), len(recalls) - 1)
    return cutoff + 1, float(recalls[cutoff])


def _route_vectors(
    vectors: DataFrame, router: Router, select_partitions: Callable
) -> DataFrame:
    """Emit one row per `part` that `select_partitions` picks from a vector's partition ranking."""
    prepare_workers()

    @arrow_udf("array<int>")
    def assign_partitions(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        assignments = [[-length] for length in lengths.tolist()]
        if len(routable_idx := np.flatnonzero(lengths == router.dimension)):
            ranking = router.ranking(to_matrix(batch.take(routable_idx)))
            for row, partition_ids in zip(
                routable_idx, select_partitions(ranking), strict=True
            ):
                assignments[row] = partition_ids.tolist()
        return pa.array(assignments, pa.list_(pa.int32()))

    return vectors.withColumn("part", explode(assign_partitions("vector")))


def _rerank(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top `k` rows of a block for each query.

    Candidates are shortlisted with a matrix product. Its rounding error depends on a row's position
    in the matrix, so the shortlist is rescored pair by pair to give equal vectors equal scores.
    """
    ids = block["vec_id"].to_numpy()
    vectors = l2_normalise(to_matrix(block["vector"]))
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = l2_normalise(to_matrix(queries["vector"]))
    results = []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        query_batch = slice(start, start + _QUERY_BATCH_SIZE)
        is_candidate = ids != query_ids[query_batch, None]
        approx_scores = np.where(
            is_candidate, query_vectors[query_batch] @ vectors.T, -np.inf
        )
        kth_score = np.partition(approx_scores, -min(k, len(ids)))[
            :, [-min(k, len(ids))]
        ]
        query_idx, row_idx = np.nonzero(
            is_candidate & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
        )
        query_idx += start
        scores = np.zeros(len(row_idx))
        for pair_start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
            pair_batch = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            scores[pair_batch] = (
                query_vectors[query_idx[pair_batch]] * vectors[row_idx[pair_batch]]
            ).sum(axis=1)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.repeat(*runs(query_idx)) < k]
        columns = [query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]]
        results.append(pa.table(columns, names=["query_id", "vec_id", "score"]))
    return pa.concat_tables(results)
