"""Exact top-k search by integer inner product on a bit-sliced index.

Each block of rows stores one bitmap per attribute and bit position. A query's scores for the whole
block are computed with bitmap arithmetic, so they are bit-sliced too. The top rows are then
selected by scanning from the most significant slice down (Rinfret, O'Neil and O'Neil, "Bit-sliced
index arithmetic", 2001).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barledger.llm.arrays import to_matrix
from barledger.llm.tiles import finite_vectors, top_k_by_tile, with_blocks
from barledger.llm.workers import prepare_workers
from barledger.storage.scratch import stage

_INDEX_SCHEMA = """
    part INT, block LONG, blocks LONG, vec_ids ARRAY<LONG>, lows ARRAY<LONG>, depth LONG,
    slices BINARY
"""
# With norms below 2 ** 31.5, every inner product fits in a signed 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18
_QUERY_BATCH_SIZE = 4


def build_index(
    embeddings_df: DataFrame, scale: int = 256, rows_per_block: int = 16_384
) -> DataFrame:
    """Build a bit-sliced index with one row per block of vectors of the same dimension.

    Each component `x` is quantised to `floor(scale * x)`. Rows are dropped if they have a null id
    or vector, a null or non-finite component, or a norm so large that a score could overflow 64 bits.
    Other columns are ignored, and empty input gives an empty index. It can be stored as Parquet.
    """
    prepare_workers()
    blocks_df = with_blocks(_quantise(embeddings_df, scale), rows_per_block)
    return stage(
        blocks_df.groupBy("part", "block").applyInArrow(_slice_block, _INDEX_SCHEMA)
    )


def top_inner_products(
    index_df: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    queries_per_tile: int = 1024,
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank`, `vec_id`, `score`.

    Queries are quantised and filtered like the indexed rows. Candidates are vectors with the query's
    dimension and a different id, including zero vectors. Ties are broken by ascending `vec_id`.
    Duplicate indexed rows are separate candidates, while duplicate queries are evaluated once. A
    query with no candidates returns no rows.
    """
    distinct_queries_df = stage(_quantise(queries, scale).distinct())
    return top_k_by_tile(
        index_df,
        distinct_queries_df,
        partial(_search_block, k=k),
        k,
        "LONG",
        queries_per_tile,
    )


def _quantise(embeddings_df: DataFrame, scale: int) -> DataFrame:
    squared_norm = (
        f"aggregate(vector, 0D, (total, x) -> total + pow({scale} * abs(x) + 1, 2))"
    )
    quantised_vector = f"transform(vector, x -> floor({scale} * x))"
    return (
        finite_vectors(embeddings_df)
        .filter(f"{squared_norm} < {_MAX_SQUARED_NORM}")
        .selectExpr("vec_id", "size(vector) AS part", f"{quantised_vector} AS vector")
    )


def _slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block, storing each attribute as an offset from its minimum to avoid a sign bit."""
    rows = rows.sort_by("vec_id")
    values = to_matrix(rows["vector"])
    min_values = values.min(axis=0)
    deltas = (values - min_values).T
    bit_depth = max(1, int(deltas.max(initial=0)).bit_length())
    slices = np.stack(
        [_pack_bits((deltas >> bit & 1).astype(bool)) for bit in range(bit_depth)]
    )
    return pa.table(
        {name: rows[name][:1] for name in ("part", "block", "blocks")}
        | {"vec_ids": [rows["vec_id"].to_numpy()], "lows": [min_values]}
        | {"depth": [bit_depth], "slices": [slices.tobytes()]}
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    vec_ids = to_matrix(block["vec_ids"])[0]
    min_values = to_matrix(block["lows"])[0]
    bit_depth = block["depth"][0].as_py()
    slices = np.frombuffer(block["slices"][0].as_py(), np.uint64)
    slices = slices.reshape(bit_depth, len(min_values), -(-len(vec_ids) // 64))
    # Negative weights use the attribute's bitwise complement: its distance from the upper bound.
    addends = np.concatenate(
        [slices, ~slices, np.zeros((bit_depth, 1, slices.shape[2]), np.uint64)], 1
    )
    upper_bounds = min_values + (1 << bit_depth) - 1

    all_query_ids = queries["vec_id"].to_numpy()
    all_weights = to_matrix(queries["vector"])
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_ids = all_query_ids[start : start + _QUERY_BATCH_SIZE]
        weights = all_weights[start : start + _QUERY_BATCH_SIZE]
        sum_slices = weighted_sum(
            addends, np.maximum(np.hstack([weights, -weights]), 0)
        )
        query_idx, row_idx = top_rows(
            sum_slices, _pack_bits(vec_ids != query_ids[:, None]), k
        )
        score_bits = (
            sum_slices[:64, query_idx, row_idx // 64]
            >> (row_idx % 64).astype(np.uint64)
            & 1
        )
        score_offsets = (
            score_bits << np.arange(len(score_bits), dtype=np.uint64)[:, None]
        ).sum(axis=0)
        base_scores = (weights * np.where(weights < 0, upper_bounds, min_values)).sum(
            axis=1
        )
        results.append(
            [
                query_ids[query_idx],
                vec_ids[row_idx],
                base_scores[query_idx] + score_offsets.view(np.int64),
            ]
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def weighted_sum(addends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum of attributes as bit slices indexed `[bit, query, word]`.

    `addends[bit, attribute, word]` must end with an all-zero attribute, and `weights[query,
    attribute]` must be non-negative. Each set bit of a weight shifts and adds its attribute's slices.
    """
    bit_depth, num_attributes, num_words = addends.shape
    indices_by_shift = []
    for shift in range(int(weights.max(initial=0)).bit_length()):
        indices = np.where(
            weights >> shift & 1, np.arange(num_attributes - 1), num_attributes - 1
        )
        max_selected = (indices < num_attributes - 1).sum(axis=1).max()
        indices_by_shift.append(np.sort(indices, axis=1)[:, :max_selected].T)

    sum_slices = []
    carries = [np.zeros((1, len(weights), num_words), np.uint64)]
    while carries or len(sum_slices) < bit_depth + len(indices_by_shift) - 1:
        bit = len(sum_slices)
        shifted = [
            addends[bit - shift][indices]
            for shift, indices in enumerate(indices_by_shift)
            if 0 <= bit - shift < bit_depth
        ]
        sum_slice, carries = _add_bitmaps(np.concatenate(shifted + carries))
        sum_slices.append(sum_slice)
    return np.stack(sum_slices)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with full adders; return the sum bitmap and the carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def top_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's `k` candidates with the largest sums.

    `selected` rows are known to be in the top k, and `tied` rows match the k-th in all bits so far.
    Rows still tied after the last bit have equal sums and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for sum_slice in sum_slices[::-1]:
        tentative = selected | tied & sum_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, sum_slice, ~sum_slice)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words, least significant bit first."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
