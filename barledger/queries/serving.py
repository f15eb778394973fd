"""Serving queries that reshape the history and landed extracts for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.model import BAR_COLUMNS, LINEAGE_COLUMNS, PRICES
from barledger.plans import currencies, serving
from barledger.plans.indicators import with_indicators
from barledger.sources.frames import flatten_wide_frames
from barledger.sources.history import (
    read_history_bars,
    read_history_prices,
    get_stored_bars,
)
from barledger.sources.landed import landed_bars
from barledger.sources.landing import Landing
from barledger.sources.normalise import normalise_bars
from barledger.sources.symbols import join_symbol_map


def last_n_bars(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the latest `count` bars for each series."""
    latest_bars = serving.get_latest_bars(
        read_history_bars(Landing(spark, folder)), count
    )
    return latest_bars.selectExpr(*BAR_COLUMNS, "bigint(recency) AS recency")


def trailing_period(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 10, 23, 12)
) -> DataFrame:
    """Return seven days of hourly bars and five years of weekly bars up to local time `as_of`."""
    lines = serving.prefilter_trailing_lines(
        Landing(spark, folder)["history_lines"], as_of
    )
    return serving.filter_trailing_bars(get_stored_bars(normalise_bars(lines)), as_of)


def bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the move, volatility, moving average and last final weekly close per hourly bar."""
    return with_indicators(read_history_prices(Landing(spark, folder)))


def history_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Add UTC timestamps to history bars, which are stored in their vendor's local time."""
    landing = Landing(spark, folder)
    return serving.with_utc_time(read_history_bars(landing), landing["symbol_map"])


def hourly_close_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all instruments to an hourly grid, forward-filling closes across gaps."""
    return serving.forward_fill_hourly_closes(
        read_history_prices(Landing(spark, folder))
    )


def currency_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value each currency in an anchor currency via the shortest path of currency pairs."""
    landing = Landing(spark, folder)
    return currencies.compute_anchor_values(
        read_history_prices(landing), landing["symbol_map"]
    )


def normalised_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return both vendors' landed bars, normalised and mapped to instruments, before job rules."""
    landing = Landing(spark, folder)
    return join_symbol_map(landed_bars(landing), landing["symbol_map"]).selectExpr(
        *BAR_COLUMNS, *LINEAGE_COLUMNS, "time_broken", "price_broken"
    )


def wide_frame_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten multi-ticker frames with two-level headers to one row per ticker and timestamp."""
    return flatten_wide_frames(Landing(spark, folder)["wide_frames"]).selectExpr(
        "fetch_id", "row_no", "ticker", "run_id", "bar_time", *PRICES
    )
