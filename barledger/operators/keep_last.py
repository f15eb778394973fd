"""Keep the last rows per key according to an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_last_n(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key, ranked by `recency` (1 for the last row).

    Null key values compare equal, and nulls sort first in `order_by`. For `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit before the
    shuffle, so each task shuffles at most `n` rows of a hot key.
    """
    descending_order = ", ".join(f"{sort_expr} DESC" for sort_expr in order_by)
    recency_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {descending_order})"
    return df.selectExpr("*", f"{recency_expr} AS recency").filter(f"recency <= {n}")


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row with all its columns."""
    return keep_last_n(df, key_cols, order_by, 1).drop("recency")
