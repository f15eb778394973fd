"""Queries that run each stream over all landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from barledger.model import BAR_COLUMNS
from barledger.sources.landing import Landing
from barledger.storage.store import Store
from barledger.streaming import bars, monitoring


def stream_latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bar for each series."""
    store = Store.temporary(spark)
    bars.stream_latest_bars(Landing(spark, folder), store).awaitTermination()
    return store.latest_bars.read().selectExpr(*BAR_COLUMNS, "run_id")


def stream_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate overlapping hourly extracts into daily bars, applying corrections."""
    store = Store.temporary(spark)
    bars.stream_daily_bars(Landing(spark, folder), store).awaitTermination()
    return store.daily_bars.read().drop("bar_month")


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed, failed and late fetches per hour and vendor."""
    store = Store.temporary(spark)
    monitoring.stream_feed_health(Landing(spark, folder), store).awaitTermination()
    return store.feed_health.read()


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods when a ticker delivered no data for longer than the hourly fetch lookback."""
    store = Store.temporary(spark)
    monitoring.stream_silence_alerts(Landing(spark, folder), store).awaitTermination()
    return store.silence_alerts.read()
