import duckdb
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` matches the columns and rows of a DuckDB query on the corpus tables.

    The query must return at least one row.
    """
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        expected_rows = expected.fetchall()
        assert expected_rows and df.columns == expected.columns
    assert_same_rows(df.collect(), expected_rows)
