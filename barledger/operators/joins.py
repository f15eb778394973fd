"""Joins that tolerate skewed join keys on the large side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barledger.storage.scratch import stage


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a smaller summary, which is broadcast only if under the broadcast threshold.

    Spark estimates an aggregate's size from its input, and adaptive query execution (AQE) cannot
    split a skewed partition in a join that reuses the aggregate's partitioning. Staging the summary
    lets Spark use its actual size to choose between a broadcast and a splittable shuffle join.
    """
    return df.join(stage(summary_df), on, how)


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, treating nulls as equal."""
    existing_keys = existing_df.selectExpr(
        *(f"{column} AS held_{column}" for column in key_cols)
    ).distinct()
    join_condition = expr(
        " AND ".join(f"{column} <=> held_{column}" for column in key_cols)
    )
    return join_summary(df, existing_keys, join_condition, "left_anti")
