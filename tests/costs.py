"""Helpers for measuring the cost of query plans and jobs."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barledger.storage.scratch import scratch_path


def get_sorts_and_shuffles(df: DataFrame) -> list[str]:
    """List the Sort and Exchange nodes of an unexecuted physical plan, from the scans upward."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return re.findall(r"- (Sort|Exchange) ", plan.getvalue())[::-1]


@contextmanager
def steps_of_writes(file_format: str, folder: str):
    """Capture `get_sorts_and_shuffles` for every `file_format` write under `folder`."""
    captured = []
    original_write = getattr(DataFrameWriter, file_format)

    def spy_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path.startswith(f"{folder}/"):
            captured.append(get_sorts_and_shuffles(writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, file_format, spy_write):
        yield captured


def count_staged_rows(spark: SparkSession) -> int:
    """Count the rows written within the current scratch scope."""
    scope_dir = Path(scratch_path(spark, "probe").removeprefix("file://")).parent
    return sum(pq.read_metadata(file).num_rows for file in scope_dir.rglob("*.parquet"))
