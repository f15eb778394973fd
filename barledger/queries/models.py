"""Queries that train models on the history and apply them to it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.models.bad_bars import score_lines
from barledger.models.calendars import find_outages, trading_calendars
from barledger.models.high_low import estimate_highs_and_lows
from barledger.sources.history import (
    read_history_bars,
    history_lines,
    read_history_prices,
)
from barledger.sources.landing import Landing


def bad_bar_model(
    spark: SparkSession, folder: str, test_from: datetime = datetime(2024, 11, 1)
) -> DataFrame:
    """Score each hourly history line for bad prices, using manual reviews as training labels."""
    landing = Landing(spark, folder)
    return score_lines(history_lines(landing), landing["bar_reviews"], test_from)


def high_low_model(
    spark: SparkSession, folder: str, test_from: datetime = datetime(2024, 10, 18)
) -> DataFrame:
    """Estimate missing highs and lows for hourly bars."""
    return estimate_highs_and_lows(
        read_history_prices(Landing(spark, folder)), test_from
    )


def trading_calendar_model(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each instrument's trading calendar, separating closed hours from missing data."""
    landing = Landing(spark, folder)
    return trading_calendars(read_history_bars(landing), landing["symbol_map"])


def session_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps that fall within inferred trading hours and therefore need repair."""
    landing = Landing(spark, folder)
    return find_outages(read_history_bars(landing), landing["symbol_map"])
