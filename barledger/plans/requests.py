"""Vendor request planning: the requests each job makes and those that need a retry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.times import HOUR, to_seconds, time_literal
from barledger.model import IS_COMPLETE
from barledger.operators.joins import join_summary
from barledger.sources.symbols import with_target_flag

# Lookback window per job: a bar count for jsonfeed, a period for framefeed.
_REQUEST_WINDOWS = """
    VALUES ('initial', 'jsonfeed',  '1h',  5000, NULL),
           ('hourly',  'jsonfeed',  '1h',  24,   NULL),
           ('repair',  'jsonfeed',  '1h',  100,  NULL),
           ('initial', 'framefeed', '1h',  NULL, '730d'),
           ('hourly',  'framefeed', '1h',  NULL, '1d'),
           ('repair',  'framefeed', '1h',  NULL, '7d'),
           ('initial', 'framefeed', '1wk', NULL, '5y')
    AS windows (job, vendor, timeframe, bar_count, lookback)
"""

# Selects the job with the smallest lookback window that covers `hours_behind`.
_CATCH_UP_JOB_EXPR = """
    CASE WHEN hours_behind <= 24 THEN 'hourly'
         WHEN hours_behind <= if(vendor = 'jsonfeed', 100, 7 * 24) THEN 'repair'
         ELSE 'initial' END
"""


def plan_requests(
    symbol_map: DataFrame, targets: DataFrame, json_enabled: bool = True
) -> DataFrame:
    """Return one row per vendor request made by a single run of each job.

    Hourly frames are requested for target instruments only. `json_enabled=False` excludes jsonfeed
    from initial and hourly runs, but not from repairs.
    """
    windows = symbol_map.sparkSession.sql(_REQUEST_WINDOWS)
    if not json_enabled:
        windows = windows.filter("vendor <> 'jsonfeed' OR job = 'repair'")
    return (
        with_target_flag(symbol_map, targets)
        .join(windows.hint("broadcast"), "vendor")
        .filter("vendor = 'jsonfeed' OR timeframe = '1wk' OR is_target")
        .selectExpr(
            "job",
            "instrument",
            "vendor",
            "timeframe",
            "ticker",
            "bar_count",
            "lookback",
        )
    )


def find_unfulfilled_seed_requests(
    requests: DataFrame, landed_bars: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find the initial requests for which no usable fetch landed.

    `landed_bars` contains the initial runs' bars, plus a placeholder row for each empty payload.
    """
    extract_keys = ["vendor", "ticker", "timeframe"]
    is_usable_bar = f"{IS_COMPLETE} AND (json_enabled OR vendor <> 'jsonfeed')"
    fetch_outcomes = (
        landed_bars.join(runs, "run_id")
        .groupBy(*extract_keys, "fetch_id")
        .agg(expr(f"bool_or({is_usable_bar}) AND NOT bool_or(time_broken) AS usable"))
        .groupBy(*extract_keys)
        .agg(expr("count(*) AS fetches"), expr("bool_or(usable) AS usable"))
    )
    return (
        join_summary(
            requests.filter("job = 'initial'"), fetch_outcomes, extract_keys, "left"
        )
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "instrument",
            "vendor",
            "timeframe",
            "ticker",
            "coalesce(fetches, 0) AS fetches",
            "if(usable IS NULL, 'not_landed', 'failed') AS outcome",
        )
    )


def plan_catch_up(requests: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """For each hourly feed, return its instrument's lag at `as_of` and the job to catch it up."""
    as_of_literal = time_literal(as_of)
    latest_bar_times = (
        bars.filter(f"timeframe = '1h' AND bar_time <= {as_of_literal}")
        .groupBy("instrument")
        .agg(expr("max(bar_time) AS last_time"))
    )
    return (
        requests.filter("job = 'hourly'")
        .join(latest_bar_times, "instrument", "left")
        .selectExpr(
            "instrument",
            "vendor",
            "last_time",
            f"ceil(({to_seconds(as_of_literal)} - {to_seconds('last_time')}) / {HOUR}) AS hours_behind",
            f"{_CATCH_UP_JOB_EXPR} AS needed_job",
        )
    )
