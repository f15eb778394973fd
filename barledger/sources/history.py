"""Read history file lines and deduplicate them into bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barledger.model import BAR_COLUMNS, BAR_SCHEMA, KEY, PRICES
from barledger.operators.keep_last import keep_last
from barledger.sources.landing import Landing
from barledger.sources.normalise import (
    filter_complete_bars,
    normalise_bars,
    with_utc_offset,
)

HAS_SERIES = "(instrument IS NOT NULL AND timeframe IS NOT NULL)"


def history_lines(landing: Landing) -> DataFrame:
    """Read all landed history lines, including invalid ones, and parse their timestamps."""
    return normalise_bars(landing["history_lines"])


def empty_history(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the history schema."""
    return spark.createDataFrame([], f"line_no BIGINT, {BAR_SCHEMA}").limit(0)


def filter_usable_lines(lines: DataFrame) -> DataFrame:
    """Keep complete lines with a series, truncating times to seconds. Duplicate keys may remain."""
    return filter_complete_bars(lines.filter(HAS_SERIES))


def get_stored_bars(lines: DataFrame) -> DataFrame:
    """Return the last usable line per key, with all bar columns and its original `utc_offset`."""
    last_lines = keep_last(
        with_utc_offset(filter_usable_lines(lines)), KEY, ("line_no",)
    )
    return last_lines.selectExpr(*BAR_COLUMNS, "line_no", "utc_offset")


def get_stored_prices(lines: DataFrame) -> DataFrame:
    """Return the key and prices of `get_stored_bars`. Aggregating no strings avoids a sort.

    Line numbers are unique, so the independently aggregated prices all come from the same line.
    """
    price_aggs = [expr(f"max_by({price}, line_no) AS {price}") for price in PRICES]
    return filter_usable_lines(lines).groupBy(*KEY).agg(*price_aggs)


def read_history_bars(landing: Landing) -> DataFrame:
    """Read deduplicated bars from the landed history file."""
    return get_stored_bars(history_lines(landing))


def read_history_prices(landing: Landing) -> DataFrame:
    """Read deduplicated keys and prices from the landed history file."""
    return get_stored_prices(history_lines(landing))
