"""Helpers for running this package's Python code on executors in size-bounded text batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

import barledger
from barledger.llm.arrays import runs
from barledger.storage.files import HadoopFolder
from barledger.storage.scratch import application_scratch_path

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers() -> None:
    """Ship the package to Python workers, where it may not be installed, and cap the batch size.

    Each Arrow batch is held in memory several times, off-heap and in the worker, so Spark's default
    batch size is lowered for the session unless it has been set explicitly.
    """
    spark = SparkSession.active()
    _ship_package_once(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a batch, each at most `SLICE_BYTES` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    for start, length in zip(*runs(end_offsets // SLICE_BYTES), strict=True):
        yield slice(start, start + length)
        _release_memory()


def sanitise_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF, producing one value per text."""
    prepare_workers()

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in pushed-down filters.
    return apply_in_slices.asNondeterministic()(sanitise_text())


def apply_per_group(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each of `num_groups` similarly sized groups, numbered from 0 by `key`.

    Groups are assigned to partitions round-robin, because hash partitioning would cause skew.
    """
    prepare_workers()

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        _release_memory()
        return result

    keyed_df = df.withColumn(key, col(key).cast("int"))
    partitioned_df = keyed_df.repartitionById(
        min(num_groups, get_shuffle_partitions(df)), key
    )
    return partitioned_df.groupBy(key).applyInArrow(process_group, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def apply_per_tile(
    left: DataFrame,
    right: DataFrame,
    tile_keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the inputs by `tile_keys` and apply `func` to each group with rows on both sides."""
    prepare_workers()

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            func(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
    cogrouped = left.groupBy(*tile_keys).cogroup(
        right.toDF(*right.columns).groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(process_tile, schema)


def _release_memory() -> None:
    """Release unused memory, or the separate Arrow and NumPy allocators both stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(barledger.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    scratch_dir = application_scratch_path(spark, "code")
    HadoopFolder(spark, scratch_dir).create_file(
        "barledger-workers.zip", archive.getvalue()
    )
    context.addPyFile(f"{scratch_dir}/barledger-workers.zip")
