"""Partitioning and sorting helpers that control how rows are distributed across tasks."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

HOT_KEY_ROWS = 500_000
_HOT_KEY_SAMPLE_ROWS = 100
# Each file adds a separate scan, so cap the file count to keep the query plan small.
_MAX_SCANS = 1000


def sort_nulls_last(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally with nulls last. A unique sort key spreads a large series across partitions."""
    return df.orderBy(*(expr(sort_expr).asc_nulls_last() for sort_expr in order_by))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise process in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Estimate from a sample whether any key exceeds `HOT_KEY_ROWS` rows, for choosing a plan."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS)
    sample_counts = (
        df.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols).count()
    )
    return not sample_counts.filter(f"count > {fraction * HOT_KEY_ROWS}").isEmpty()


def read_in_write_order(stored_df: DataFrame, sequence_col: str) -> DataFrame:
    """Read an entire unpartitioned Parquet dataset, sorted by its non-null `sequence_col`.

    Spark packs files into tasks by size. Reading them individually in filename order avoids a
    shuffle if they were written sorted. Otherwise, this falls back to a global sort.
    """
    files = sorted(stored_df.inputFiles())
    if 0 < len(files) <= _MAX_SCANS:
        reader = stored_df.sparkSession.read.schema(stored_df.schema)
        combined_df = reduce(DataFrame.union, map(reader.parquet, files))
        by_partition = combined_df.selectExpr(
            "spark_partition_id() AS task", sequence_col
        ).groupBy("task")
        ranges = by_partition.agg(
            expr(f"min({sequence_col}) AS low"), expr(f"max({sequence_col}) AS high")
        ).collect()
        if all(
            previous.high < current.low
            for previous, current in pairwise(sorted(ranges))
        ):
            return combined_df.sortWithinPartitions(sequence_col)
    return stored_df.orderBy(sequence_col)


def repartition_unless_skewed(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition stored data by key before a window or sort aggregate, unless the key is skewed.

    Spark would otherwise sort each file split first to reduce the rows per key. A highly compressed
    split exceeds task memory, so that sort spills more bytes than it saves in the shuffle.
    """
    return df if has_hot_key(df, key_cols) else df.repartition(*key_cols)
