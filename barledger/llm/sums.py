"""Global cumulative sums without moving the whole table to a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_running_sums(
    df: DataFrame, order: str, block: str, **value_exprs: str
) -> DataFrame:
    """Add one column per keyword argument with the inclusive cumulative sum of its expression.

    `order` must be unique, and `block` must be non-decreasing in that order. Only one row per block
    is shuffled to a single partition. `df` is scanned twice.
    """
    blocked_df = df.withColumn("block", expr(block))
    block_offsets_df = (
        blocked_df.groupBy("block")
        .agg(*(expr(f"sum({value}) AS {name}") for name, value in value_exprs.items()))
        .selectExpr(
            "block",
            *(
                f"sum({name}) OVER (ORDER BY block) - {name} AS {name}"
                for name in value_exprs
            ),
        )
    )
    block_window = f"PARTITION BY block ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    running_sums = {
        name: expr(f"{name} + sum({value}) OVER ({block_window})")
        for name, value in value_exprs.items()
    }
    return (
        blocked_df.join(block_offsets_df, "block")
        .withColumns(running_sums)
        .drop("block")
    )
