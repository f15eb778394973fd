"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import midpoint
from barledger.operators.joins import join_summary


def exact_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the group `size` and the exact `median` of a non-negative column for each key.

    Spark's `median` collects a group's values in one buffer. This instead bounds the median with a
    quantile sketch whose rank error is at most 1/accuracy. Values outside the bounds are only
    counted, and the few distinct values inside are ranked. `df` is read twice.
    """
    margin = 4 / accuracy
    median_bounds = df.groupBy(*key_cols).agg(
        expr(
            f"percentile_approx({value_col}, array({0.5 - margin}, {0.5 + margin}), {accuracy})"
            " AS bracket"
        )
    )
    value_counts = (
        join_summary(df, median_bounds, list(key_cols))
        .groupBy(
            *key_cols,
            expr(f"least(greatest({value_col}, bracket[0]), bracket[1]) AS level"),
        )
        .agg(expr("count(*) AS tally"))
    )
    partition_clause = f"PARTITION BY {', '.join(key_cols)}"
    cumulative_counts = value_counts.selectExpr(
        "*",
        f"sum(tally) OVER ({partition_clause} ORDER BY level) AS up_to",
        f"sum(tally) OVER ({partition_clause}) AS size",
    )
    lower_median = "min(level) FILTER (WHERE 2 * up_to >= size)"
    upper_median = "min(level) FILTER (WHERE 2 * up_to > size)"
    return cumulative_counts.groupBy(*key_cols, "size").agg(
        expr(f"{midpoint(lower_median, upper_median)} AS median")
    )
