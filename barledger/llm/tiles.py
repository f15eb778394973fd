"""Tiled top-k search for when neither the corpus nor the queries are small enough to broadcast."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, explode, expr, pmod, xxhash64

from barledger.llm.workers import apply_per_tile
from barledger.operators.joins import join_summary
from barledger.storage.scratch import stage


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` (as doubles) for rows with an id and only finite components."""
    return embeddings.selectExpr(
        "CAST(vec_id AS LONG)", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")


def with_blocks(df: DataFrame, rows_per_block: int) -> DataFrame:
    """Add `block`, hashing each `part` into `blocks` buckets of about `rows_per_block` rows."""
    block_counts_df = df.groupBy("part").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    joined_df = join_summary(df, block_counts_df, ["part"])
    return joined_df.withColumn("block", pmod(xxhash64("vec_id"), "blocks"))


def top_k_by_tile(
    blocks: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
    queries_per_tile: int,
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    A tile pairs one block of a `part` (see `with_blocks`) with a batch of the queries (`vec_id`,
    `vector`, `part`) routed to that part. This spreads a part with many rows or queries across
    many tasks. `search_fn(block, queries)` returns each query's best matches within a tile. Higher
    scores rank first, with ties broken by ascending `vec_id`. `queries` is scanned twice.
    """
    schema = f"query_id LONG, vec_id LONG, score {score_type}"
    batch_counts_df = queries.groupBy("part").agg(
        ceil(count("*") / queries_per_tile).alias("batches")
    )
    layout_df = stage(
        blocks.select("part", "blocks").distinct().join(batch_counts_df, "part")
    )

    def explode_range(count_col: str) -> Column:
        return explode(expr(f"sequence(0L, {count_col} - 1)"))

    corpus_tiles_df = (
        blocks.drop("blocks")
        .join(layout_df, "part")
        .withColumn("batch", explode_range("batches"))
    )
    query_tiles_df = (
        queries.join(layout_df, "part")
        .withColumn("batch", pmod(xxhash64("vec_id"), "batches"))
        .withColumn("block", explode_range("blocks"))
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        apply_per_tile(
            corpus_tiles_df,
            query_tiles_df,
            ("part", "block", "batch"),
            search_fn,
            schema,
        )
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )
