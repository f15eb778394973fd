"""Pass input columns through an operator without name collisions with its working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the `carried` struct and add the given working columns."""
    return df.select(struct("*").alias("carried"), *_alias_columns(working_columns))


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `carried` struct and add `results`, replacing columns of the same name."""
    retained = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *_alias_columns({name: col("carried")[name] for name in retained} | results)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
