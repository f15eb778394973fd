"""The landing zone: the tables that the fetchers write and the jobs read."""

from datetime import datetime
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barledger.functions.times import time_literal
from barledger.session import enable_skew_join_optimisation

_PRICES = "open_px DOUBLE, high_px DOUBLE, low_px DOUBLE, close_px DOUBLE"

# Only the columns that the jobs use; a frame's adjusted close and volume are never read.
SCHEMAS = {
    "job_runs": "run_id BIGINT, job STRING, started_at TIMESTAMP_NTZ, json_enabled BOOLEAN",
    "symbol_map": "instrument STRING, vendor STRING, ticker STRING, clock_zone STRING",
    "hourly_targets": "instrument STRING",
    "json_payloads": """
        fetch_id BIGINT, run_id BIGINT, ticker STRING, landed_at TIMESTAMP_NTZ, body STRING
    """,
    "frame_rows": f"""
        fetch_id BIGINT, row_no INT, run_id BIGINT, ticker STRING, timeframe STRING,
        landed_at TIMESTAMP_NTZ, time_text STRING, {_PRICES}
    """,
    "wide_frames": """
        fetch_id BIGINT, row_no INT, run_id BIGINT, landed_at TIMESTAMP_NTZ, time_text STRING,
        cells ARRAY<STRUCT<level0: STRING, level1: STRING, amount: DOUBLE>>
    """,
    "history_lines": f"""
        line_no BIGINT, time_text STRING, {_PRICES},
        instrument STRING, timeframe STRING, vendor STRING
    """,
    "bar_reviews": "review_id BIGINT, line_no BIGINT, reviewed_at TIMESTAMP_NTZ, is_bad BOOLEAN",
}

EXTRACT_TABLES = ("json_payloads", "frame_rows")

_TABLES_WITH_RUNS = ("job_runs", *EXTRACT_TABLES, "wide_frames")


class Landing:
    """Reader for a folder holding each `SCHEMAS` table as a `<name>.parquet` file or directory.

    `landing["job_runs"]` reads a table. `first_run` and `last_run` filter runs and their extracts
    at scan time. DataFrames passed as keyword arguments override the tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_run: int | None = None,
        last_run: int | None = None,
        **tables: DataFrame,
    ):
        enable_skew_join_optimisation(spark)
        self.spark = spark
        self.folder = folder
        self.first_run = first_run
        self.last_run = last_run
        self._given = tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self._given[name] if name in self._given else self._read(name)
        return self._of_chosen_runs(df) if name in _TABLES_WITH_RUNS else df

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read an extract table as a streaming file source."""
        reader = self.spark.readStream.schema(self._read(name).schema)
        # A glob pattern lets the path refer to either a single file or a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self._of_chosen_runs(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
        )

    def of_runs(self, first_run: int, last_run: int) -> Self:
        return type(self)(self.spark, self.folder, first_run, last_run, **self._given)

    def landed_by(self, as_of: datetime) -> Self:
        """Return a view that excludes payloads and frames that landed after `as_of` (UTC)."""
        has_landed = f"landed_at <= {time_literal(as_of)}"
        return self.with_tables(
            **{name: self[name].filter(has_landed) for name in EXTRACT_TABLES}
        )

    def with_tables(self, **tables: DataFrame) -> Self:
        overrides = self._given | tables
        return type(self)(
            self.spark, self.folder, self.first_run, self.last_run, **overrides
        )

    def _read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(
                    f"the landing zone has no {self.path(name)}"
                ) from error
            raise

    def _of_chosen_runs(self, df: DataFrame) -> DataFrame:
        if self.first_run is not None:
            df = df.filter(f"run_id >= {self.first_run}")
        if self.last_run is not None:
            df = df.filter(f"run_id <= {self.last_run}")
        return df
