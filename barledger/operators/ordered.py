"""Window functions over ordered groups that are too large for one task.

A standard window processes a whole group in one task. These operators split each group into
contiguous blocks that run in parallel. A second step combines only a few rows per block to
propagate results across block boundaries. The output is identical to that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.times import WEEK, period_number
from barledger.operators.joins import join_summary
from barledger.operators.layout import repartition_for_parallelism
from barledger.storage.scratch import stage

# With at most one row per second, a block holds up to 2.4 million rows, and the supported
# 300-year timestamp range spans fewer than 4,000 blocks.
TIME_BLOCK = period_number("bar_time", 4 * WEEK)

SKEWED_GROUP_ROWS = 20_000
_MIN_SUB_BLOCK_ROWS = 100


@dataclass(frozen=True)
class Ordering:
    """A window specification that partitions by `key` and sorts by `order`.

    `block` is an expression that is non-decreasing in sort order; None disables splitting.
    `finer_block` is the equivalent within a block, used by `apply_with_skew_split` to subdivide
    oversized blocks.
    """

    key: Sequence[str]
    order: Sequence[str]
    block: str | None
    finer_block: str | None = None

    @property
    def group_window(self) -> str:
        return f"PARTITION BY {', '.join(self.key)} ORDER BY {', '.join(self.order)}"

    @property
    def block_window(self) -> str:
        return f"PARTITION BY {', '.join(self.key)}, block ORDER BY {', '.join(self.order)}"


def time_ordering(*key_cols: str) -> Ordering:
    return Ordering(key_cols, ("bar_time",), TIME_BLOCK)


def with_bounded_window(
    df: DataFrame,
    ordering: Ordering,
    reach: int,
    columns: Callable[[str], Sequence[str]],
) -> DataFrame:
    """Add window columns that depend on at most `reach` preceding or following rows.

    `columns` takes the window specification for `OVER (...)` and returns aliased SQL expressions.
    """
    if ordering.block is None:
        return df.selectExpr("*", *columns(ordering.group_window))
    interior_df, boundary_df = split_bounded_window(df, ordering, reach, columns)
    return interior_df.union(boundary_df)


def split_bounded_window(
    df: DataFrame,
    ordering: Ordering,
    reach: int,
    columns: Callable[[str], Sequence[str]],
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `with_bounded_window` split into interior and boundary rows.

    Interior rows have `reach` rows on both sides within their own block.
    """
    block_window = ordering.block_window

    def has_neighbours_expr(offset: int) -> str:
        conditions = (
            f"{func}(true, {offset}, false) OVER ({block_window})"
            for func in ("lag", "lead")
        )
        return " AND ".join(conditions)

    blocked_df = df.selectExpr("*", f"{ordering.block} AS block")
    is_interior = f"{has_neighbours_expr(reach)} AS is_inner"
    interior_df = blocked_df.selectExpr(
        "*", is_interior, *columns(block_window)
    ).filter("is_inner")
    boundary_df = (
        blocked_df.selectExpr(
            "*", is_interior, f"{has_neighbours_expr(2 * reach)} AS is_deep"
        )
        .filter("NOT is_deep")
        .selectExpr("* EXCEPT (is_deep)", *columns(ordering.group_window))
        .filter("NOT is_inner")
    )
    return interior_df.drop("block", "is_inner"), boundary_df.drop("block", "is_inner")


def with_lag(
    df: DataFrame, ordering: Ordering, value_expr: str, output_col: str
) -> DataFrame:
    """Add the previous row's value, or null for the first row of a group."""
    return with_bounded_window(
        df,
        ordering,
        1,
        lambda window: [f"lag({value_expr}) OVER ({window}) AS {output_col}"],
    )


def with_lead(
    df: DataFrame, ordering: Ordering, value_expr: str, output_col: str
) -> DataFrame:
    """Add the next row's value, or null for the last row of a group."""
    return with_bounded_window(
        df,
        ordering,
        1,
        lambda window: [f"lead({value_expr}) OVER ({window}) AS {output_col}"],
    )


def neighbour_values_expr(column: str, reach: int, window: str) -> str:
    """Return a SQL array of `column` in the `reach` rows on each side, null-padded at group ends."""
    value_exprs = (
        f"{func}({column}, {offset}) OVER ({window})"
        for func in ("lag", "lead")
        for offset in range(1, reach + 1)
    )
    return f"array({', '.join(value_exprs)})"


def with_running_count(
    df: DataFrame, ordering: Ordering, condition: str, output_col: str
) -> DataFrame:
    """Add a per-group running count of rows that meet `condition`, including the current row.

    Keys must not be null. `df` is read twice when groups are split into blocks.
    """

    def running_count_expr(window: str) -> str:
        return f"count_if({condition}) OVER ({window} ROWS UNBOUNDED PRECEDING)"

    if ordering.block is None:
        return df.selectExpr(
            "*", f"{running_count_expr(ordering.group_window)} AS {output_col}"
        )

    blocked_df = df.selectExpr("*", f"{ordering.block} AS block")
    block_key = [*ordering.key, "block"]
    cross_block_window = replace(ordering, order=("block",)).group_window
    block_offsets = (
        blocked_df.groupBy(*block_key)
        .agg(expr(f"count_if({condition}) AS in_block"))
        .selectExpr(
            *block_key,
            f"sum(in_block) OVER ({cross_block_window}) - in_block AS carried",
        )
    )
    return blocked_df.join(block_offsets.hint("merge"), block_key).selectExpr(
        "* EXCEPT (block, carried)",
        f"carried + {running_count_expr(ordering.block_window)} AS {output_col}",
    )


def apply_with_skew_split(
    df: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    skew_threshold: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """Apply `transform`, splitting only groups with more than `skew_threshold` rows into blocks.

    Use this when splitting a typical group would produce single-row blocks. `df` is read more
    than once, so it should come from a table.
    """
    key_cols = list(ordering.key)
    unsplit_ordering = replace(ordering, block=None)
    skewed_keys = stage(
        df.groupBy(*key_cols).count().filter(f"count > {skew_threshold}")
    )
    if skewed_keys.isEmpty():
        return transform(df, unsplit_ordering)
    skewed_df = stage(
        repartition_for_parallelism(df.join(skewed_keys, key_cols, "left_semi"))
    )
    skewed_result = transform(
        _with_sub_blocks(skewed_df, ordering, skew_threshold),
        replace(ordering, block="part"),
    )
    return transform(
        df.join(skewed_keys, key_cols, "left_anti"), unsplit_ordering
    ).unionByName(stage(skewed_result.drop("part")))


def _with_sub_blocks(
    df: DataFrame, ordering: Ordering, skew_threshold: int
) -> DataFrame:
    """Add the block id `part`, subdividing oversized blocks if their sub-blocks are large enough."""
    blocked_df = df.selectExpr(
        "*", f"{ordering.block} AS coarse", f"{ordering.finer_block or 0} AS fine"
    )
    block_key = [*ordering.key, "coarse"]
    blocks_to_split = (
        blocked_df.groupBy(*block_key)
        .agg(expr("count(*) AS block_rows"), expr("count(DISTINCT fine) AS pieces"))
        .filter(
            f"block_rows > {skew_threshold} AND block_rows > {_MIN_SUB_BLOCK_ROWS} * pieces"
        )
    )
    return join_summary(blocked_df, blocks_to_split, block_key, "left").selectExpr(
        *df.columns, "struct(coarse, if(pieces IS NULL, NULL, fine) AS fine) AS part"
    )
