"""Serving views over the history. `bars` must have unique keys and whole-second times."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from barledger.functions.times import (
    HOUR,
    month_label,
    period_number,
    from_seconds,
    time_literal,
)
from barledger.model import BAR_COLUMNS, SERIES
from barledger.operators.joins import null_safe_anti_join
from barledger.operators.keep_last import keep_last_n
from barledger.operators.layout import repartition_for_parallelism
from barledger.operators.ordered import TIME_BLOCK, time_ordering, split_bounded_window
from barledger.sources.symbols import INSTANT, with_known_zone
from barledger.storage.partitions import timeframe_partition_expr
from barledger.storage.scratch import stage

TRAILING_PERIODS = {"1h": "7 DAYS", "1wk": "5 YEARS"}

_CHUNK_HOURS = 1024
# For a top-N limit above this threshold, Spark would shuffle an entire series to a single task.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_latest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` bars per series, ranked by `recency` (1 is the latest)."""
    bars = bars.selectExpr(*BAR_COLUMNS)
    if limit > int(bars.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        bars = _prune_old_blocks(stage(bars), limit)
    return keep_last_n(bars, SERIES, ("bar_time",), limit)


def filter_trailing_bars(
    bars: DataFrame, as_of: datetime, periods: Mapping[str, str] = TRAILING_PERIODS
) -> DataFrame:
    """Return the bars where `as_of - period < bar_time <= as_of`.

    `periods` maps each timeframe to a SQL interval. On a partitioned table, partition pruning
    limits the scan to the months in each timeframe's period.
    """

    def partition_predicate(timeframe: str, start: str, end: str) -> str:
        month_range = f"bar_month BETWEEN {month_label(start)} AND {month_label(end)}"
        return (
            f"timeframe_part = {timeframe_partition_expr(timeframe)} AND {month_range}"
        )

    def time_range_predicate(timeframe: str, start: str, end: str) -> str:
        return f"timeframe = {timeframe} AND bar_time > {start} AND bar_time <= {end}"

    if "timeframe_part" in bars.columns:
        bars = bars.filter(_any_period_predicate(partition_predicate, as_of, periods))
    return bars.filter(
        _any_period_predicate(time_range_predicate, as_of, periods)
    ).selectExpr(*BAR_COLUMNS)


def prefilter_trailing_lines(
    lines: DataFrame, as_of: datetime, periods: Mapping[str, str] = TRAILING_PERIODS
) -> DataFrame:
    """Select the unparsed lines that `filter_trailing_bars` may need, using predicate pushdown.

    Relies on every parseable `time_text` starting with either its date or a space.
    """

    def date_range_predicate(timeframe: str, start: str, end: str) -> str:
        date_range = f"time_text >= string(date({start})) AND time_text < string(date({end}) + 1)"
        return (
            f"timeframe = {timeframe} AND ({date_range} OR startswith(time_text, ' '))"
        )

    return lines.filter(_any_period_predicate(date_range_predicate, as_of, periods))


def with_utc_time(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Add `clock_zone` and `utc_time`. A bar's `utc_offset` takes precedence over the time zone."""
    return bars.join(
        with_known_zone(symbol_map), ["instrument", "vendor"], "left"
    ).selectExpr(*BAR_COLUMNS, "clock_zone", f"{INSTANT} AS utc_time")


def forward_fill_hourly_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes for every hour from each instrument's first hourly bar to its last.

    Each bar is exploded over the hours until the next bar, which avoids a calendar join. A gap
    that crosses a block boundary may span years, so it is split into chunks filled in parallel.
    """
    hourly_bars = bars.filter("timeframe = '1h'").selectExpr(
        "instrument",
        "bar_time",
        "close_px",
        f"{period_number('bar_time', HOUR)} AS own_hour",
    )
    short_spans, long_spans = split_bounded_window(
        hourly_bars,
        time_ordering("instrument"),
        reach=1,
        columns=lambda window: [
            f"coalesce(lead(own_hour) OVER ({window}) - 1, own_hour) AS last_hour"
        ],
    )
    is_last_in_hour = "own_hour <= last_hour"
    chunks = (
        long_spans.filter(is_last_in_hour)
        .selectExpr(
            "*", f"explode(sequence(own_hour, last_hour, {_CHUNK_HOURS})) AS chunk"
        )
        .selectExpr(
            *hourly_bars.columns,
            "chunk",
            f"least(chunk + {_CHUNK_HOURS - 1}, last_hour)",
        )
    )
    return (
        short_spans.filter(is_last_in_hour)
        .selectExpr(*hourly_bars.columns, "own_hour AS first_hour", "last_hour")
        .union(repartition_for_parallelism(chunks))
        .selectExpr("*", "explode(sequence(first_hour, last_hour)) AS grid_hour")
        .selectExpr(
            "instrument",
            f"{from_seconds(f'grid_hour * {HOUR}')} AS grid_time",
            "close_px",
            "bar_time AS source_time",
            "grid_hour > own_hour AS is_filled",
        )
    )


def _any_period_predicate(
    build_predicate: Callable[[str, str, str], str],
    as_of: datetime,
    periods: Mapping[str, str],
) -> str:
    end = time_literal(as_of)
    return " OR ".join(
        build_predicate(repr(timeframe), f"{end} - INTERVAL {period}", end)
        for timeframe, period in periods.items()
    )


def _prune_old_blocks(bars: DataFrame, limit: int) -> DataFrame:
    """Drop time blocks that are followed by at least `limit` bars in the same series."""
    bars_with_block = bars.selectExpr("*", f"{TIME_BLOCK} AS block")
    newer_count_expr = f"sum(count) OVER (PARTITION BY {', '.join(SERIES)} ORDER BY block DESC) - count"
    block_counts = (
        bars_with_block.groupBy(*SERIES, "block")
        .count()
        .selectExpr("*", f"{newer_count_expr} AS newer")
    )
    return null_safe_anti_join(
        bars_with_block, block_counts.filter(f"newer >= {limit}"), (*SERIES, "block")
    ).drop("block")
