"""Helpers for comparing Spark results with DuckDB results or rows computed in Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from barledger.sources.landing import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a landing folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` matches the schema and rows of the SQL result, which must be non-empty."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert expected_rows, "the SQL gives no rows, so the comparison would prove nothing"
    assert_same_rows(df.collect(), expected_rows)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13)
    return got == wanted


def read_csv_lines(folder: str) -> list[str]:
    """Read the data lines of a CSV export in filename order, checking each file's header."""
    lines = []
    for file in sorted(Path(folder).glob("*.csv")):
        header, *data = file.read_text(encoding="utf-8").splitlines()
        assert header == "DateTime,Open,High,Low,Close,Instrument,TimeFrame,Source"
        lines += data
    return lines
