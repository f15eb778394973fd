"""Transformations that normalise rows from any source to the common bar schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import nan_to_null
from barledger.functions.sql import pushdown_barrier
from barledger.functions.times import (
    is_blank,
    utc_offset,
    parse_local_time,
    truncate_to_second,
)
from barledger.model import IS_COMPLETE, PRICES


def normalise_bars(df: DataFrame) -> DataFrame:
    """Parse `time_text` into `bar_time` and `time_broken`, and convert NaN prices to null.

    Each value is parsed independently, so formats may be mixed. Blank values are treated as
    missing rather than malformed.
    """
    parsed = df.selectExpr(
        "*", f"{pushdown_barrier(parse_local_time('time_text'))} AS bar_time"
    )
    return parsed.selectExpr(
        f"* EXCEPT ({', '.join(PRICES)})",
        *(f"{nan_to_null(price)} AS {price}" for price in PRICES),
        f"bar_time IS NULL AND NOT {is_blank('time_text')} AS time_broken",
    )


def with_utc_offset(df: DataFrame) -> DataFrame:
    """Add `utc_offset`, in seconds, extracted from each parseable `time_text`."""
    offset_expr = f"CASE WHEN bar_time IS NOT NULL THEN {utc_offset('time_text')} END"
    return df.selectExpr("*", f"{offset_expr} AS utc_offset")


def truncate_to_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("bar_time", expr(truncate_to_second("bar_time")))


def filter_complete_bars(df: DataFrame) -> DataFrame:
    """Keep rows with a timestamp, open and close, and truncate timestamps to whole seconds."""
    return truncate_to_seconds(df.filter(IS_COMPLETE))
