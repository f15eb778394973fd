"""Checks of the history: holes, wrong prices, and sources that disagree."""

from pyspark.sql import DataFrame, SparkSession

from barledger.plans import (
    currencies,
    estimates,
    gaps,
    price_checks,
    rollups,
    twins,
    vendor_checks,
)
from barledger.sources.frames import frame_bars
from barledger.sources.history import (
    read_history_bars,
    history_lines,
    read_history_prices,
)
from barledger.sources.landed import filter_landing_by_job, landed_bars, filter_by_job
from barledger.sources.landing import Landing
from barledger.sources.symbols import join_symbol_map


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap in the hourly series: the ranges that a repair has to cover."""
    return gaps.find_gaps(read_history_prices(Landing(spark, folder)))


def missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars that are really missing, told from closed hours by each series' weekly rhythm."""
    return gaps.find_missing_by_weekly_pattern(
        read_history_prices(Landing(spark, folder))
    )


def repair_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each gap the landed repair extracts can fill."""
    landing = filter_landing_by_job(Landing(spark, folder), "repair")
    offered = join_symbol_map(
        landed_bars(landing, copies_once=False), landing["symbol_map"]
    )
    return gaps.compute_gap_coverage(gap_report(spark, folder), offered)


def ohlc_violations(spark: SparkSession, folder: str) -> DataFrame:
    """History lines whose four prices cannot form a real bar."""
    return price_checks.find_ohlc_violations(history_lines(Landing(spark, folder)))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly closes that stand far from their neighbours and are likely misprints."""
    return price_checks.find_price_spikes(read_history_prices(Landing(spark, folder)))


def frozen_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a feed kept repeating one close."""
    return price_checks.find_stale_price_streaks(
        read_history_prices(Landing(spark, folder))
    )


def approx_move_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' usual bar-to-bar moves, as limits for checking incoming prices."""
    return estimates.estimate_move_quantiles(
        read_history_prices(Landing(spark, folder))
    )


def weekly_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor's weekly bars checked against the hourly bars of the same week."""
    return rollups.reconcile_weekly_bars(read_history_prices(Landing(spark, folder)))


def cross_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether currency pairs that form a triangle agree with each other, hour by hour."""
    landing = Landing(spark, folder)
    return currencies.check_triangular_rates(
        read_history_bars(landing), landing["symbol_map"]
    )


def twin_series_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of instruments that hold the same feed, through aliases or misfiled bars."""
    return twins.find_duplicate_series_groups(
        read_history_prices(Landing(spark, folder))
    )


def vendor_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """The hours in which the two vendors give different closes for an instrument."""
    landing = Landing(spark, folder)
    landed = landed_bars(landing, copies_once=False)
    return vendor_checks.find_close_mismatches(landed, landing["symbol_map"])


def vendor_clock_shift(spark: SparkSession, folder: str) -> DataFrame:
    """By how many hours the vendors' wall clocks differ for an instrument, from prices alone."""
    landing = Landing(spark, folder)
    landed = landed_bars(landing, copies_once=False)
    return vendor_checks.estimate_clock_shifts(landed, landing["symbol_map"])


def adjustment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments whose repair frames come at another price level than the history."""
    landing = Landing(spark, folder)
    frames = frame_bars(
        filter_by_job(landing["frame_rows"], landing["job_runs"], "repair")
    )
    return vendor_checks.compute_price_level_drift(
        read_history_bars(landing), join_symbol_map(frames, landing["symbol_map"])
    )
