"""Pack documents into training sequences using multiway differencing.

Documents are hash-partitioned into pools of a few megabytes. This is the only shuffle, and it also
mixes the corpus. Each pool is tokenised and packed into windows of near-equal length (Karmarkar and
Karp, "The differencing method of set partitioning", 1982).
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from barledger.llm.arrays import as_binary, offsets, concat_ranges
from barledger.llm.tokenizer import Tokenizer
from barledger.llm.workers import apply_per_group, sanitise_text

_PIECE_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, ids BINARY
"""


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.03,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is encoded as its token IDs followed by `end_id`, for a total of `doc_tokens`;
    null or empty text yields only `end_id`. A piece covers `length` tokens from `start`, stored in
    `ids` as little-endian 32-bit integers, and is placed at `offset` in `sequence_id`. Sequence IDs
    are unique but not consecutive. Every row is packed, including duplicates and rows with null
    IDs. The result is independent of input order and partitioning. Other columns are ignored, and
    empty input produces empty output. See `plan_windows` for when documents, such as very long
    ones, are split.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    total_bytes = texts.select(
        F.sum(octet_length("text") + lit(64).cast("long"))
    ).first()[0]
    num_pools = (total_bytes or 0) // pool_bytes + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, starts = tokenizer.encode(pool["text"].combine_chunks())
        token_ids = np.insert(token_ids, starts[1:], end_id).astype("<u4")
        starts = starts + np.arange(len(starts))
        doc_lengths = np.diff(starts)
        placements = _iter_placements(
            plan_windows(doc_lengths.tolist(), capacity, max_padding)
        )
        doc_idx, start, length, window_idx, offset = np.array(list(placements)).T
        packed_tokens = token_ids[concat_ranges(starts[doc_idx] + start, length)]
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": window_idx * num_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "ids": as_binary(packed_tokens, offsets(length)),
            }
        )

    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id", "text"), lit(num_pools)))
    return apply_per_group(pooled, "pool", num_pools, pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return the unpadded length (`tokens`), `ids` and piece `offsets` for each `sequence_id`.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    pad_length_sql = f"if(bit_count(tokens) = 1, 0, {capacity} - CAST(tokens AS INT))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .selectExpr(
            "sequence_id",
            "tokens",
            f"""concat(
                aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)),
                unhex(repeat('{pad_hex}', {pad_length_sql}))
            ) AS ids""",
            "pieces.offset AS offsets",
        )
    )


def plan_windows(
    doc_lengths: list[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths into windows of at most `capacity` tokens.

    Long documents fill whole windows first. The remainders are balanced across the minimum number
    of windows, and windows are added until none exceeds the capacity. If padding would exceed
    `max_padding` (e.g. when all documents are just over half a window), the overflow is instead
    split off and moved to windows with spare capacity.
    """
    full_windows, remainders = [], []
    for doc_idx, doc_length in enumerate(doc_lengths):
        tail_start = doc_length - doc_length % capacity
        full_windows += [
            [Piece(doc_idx, start, capacity)]
            for start in range(0, tail_start, capacity)
        ]
        if tail_start < doc_length:
            remainders.append(Piece(doc_idx, tail_start, doc_length - tail_start))
    if not remainders:
        return full_windows

    lengths = np.array([piece.length for piece in remainders])
    min_windows = math.ceil(lengths.sum() / capacity)
    for num_windows in range(
        min_windows, math.ceil(lengths.sum() / capacity / (1 - max_padding)) + 1
    ):
        assignments = balance_windows(lengths, num_windows)
        if np.bincount(assignments, lengths).max() <= capacity:
            break
    windows = [[] for _ in range(num_windows)]
    for piece, window_idx in zip(remainders, assignments, strict=True):
        windows[window_idx].append(piece)
    return full_windows + _redistribute_overflow(windows, capacity)


def balance_windows(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each length to one of `num_windows` windows so that their totals are nearly equal.

    Each length starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the fullest window of one with the emptiest of the other, until one remains. A
    partition stores only its non-empty windows, by descending load, each identified by a root item.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-int(size), i, np.array([size]), np.array([i]))
        for i, size in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, loads, roots = heapq.heappop(heap)
        _, _, other_loads, other_roots = heapq.heappop(heap)
        num_empty = num_windows - len(loads)
        if (num_merged := len(other_loads) - num_empty) > 0:
            loads[-num_merged:] += other_loads[num_empty:][::-1]
            parents[other_roots[num_empty:][::-1]] = roots[-num_merged:]
        loads = np.concatenate([loads, other_loads[:num_empty]])
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        roots = np.concatenate([roots, other_roots[:num_empty]])[order]
        min_load = loads[-1] if len(loads) == num_windows else 0
        heapq.heappush(heap, (int(min_load - loads[0]), tiebreaker, loads, roots))
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Trim each window to `capacity` and move the overflow to windows with spare capacity."""

    def fill_window(window: list[Piece], pending: list[Piece]) -> list[Piece]:
        available = capacity - sum(piece.length for piece in window)
        while available and pending:
            doc_idx, start, length = pending.pop()
            if length > available:
                pending.append(Piece(doc_idx, start + available, length - available))
            window.append(Piece(doc_idx, start, min(length, available)))
            available -= window[-1].length
        return window

    trimmed = [fill_window([], pieces) for pieces in windows]
    overflow = [piece for remaining in windows for piece in remaining]
    return [fill_window(window, overflow) for window in trimmed]


def _iter_placements(windows: list[list[Piece]]) -> Iterator[tuple[int, ...]]:
    for window_idx, window in enumerate(windows):
        offset = 0
        for piece in window:
            yield *piece, window_idx, offset
            offset += piece.length
