"""Indicators without look-ahead. `bars` must have unique keys and whole-second timestamps.

Row numbers are assigned in time blocks, then each series is processed in fixed-size chunks, so no
task holds a whole series. The EMA is linear in the closes: each chunk computes a partial EMA from
zero, and the decayed carry-over from earlier chunks is added afterwards.
"""

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite_positive, nan_to_null
from barledger.operators.joins import join_summary
from barledger.operators.ordered import TIME_BLOCK
from barledger.storage.scratch import stage

# A chunk ends before its first bar's weight falls below this, which keeps the scaled sums in range.
_MIN_WEIGHT = 1e-9


def with_indicators(
    bars: DataFrame, lookback: int = 24, weight: float = 0.08
) -> DataFrame:
    """Compute indicators for each hourly bar, ignoring all bars without a finite positive close.

    - `move`: the close divided by the previous close.
    - `volatility`: the sample standard deviation of the last `lookback` moves, or null if fewer.
    - `ema_px`: the exponential moving average of the close, with smoothing factor `weight`.
    - `week_close_px`: the close of the latest weekly bar that began at least seven days earlier.
    """
    if not 0 < weight < 1 or lookback < 2:
        raise ValueError("weight must lie between 0 and 1, and moves must be 2 or more")
    decay = 1 - weight
    chunk_size = max(lookback, math.ceil(math.log(_MIN_WEIGHT, decay)))
    hourly_bars = _with_bar_number_and_weekly_close(
        bars.filter(is_finite_positive("close_px"))
    )

    chunk_window = "PARTITION BY instrument, chunk ORDER BY place"
    decay_scale = f"pow({decay}D, {chunk_size - 1} - place)"
    weighted_close = f"if(place < 0, 0, if(number = 0, 1, {weight}D) * close_px)"
    # Chunks overlap: the last bars of each are replicated into the next with a negative `place`.
    chunk_ids = (
        f"sequence(number DIV {chunk_size}, (number + {lookback}) DIV {chunk_size})"
    )
    rolling_stddev = (
        f"stddev_samp(move) OVER ({chunk_window} ROWS {lookback - 1} PRECEDING)"
    )
    chunked_bars = stage(
        hourly_bars.selectExpr("*", f"explode({chunk_ids}) AS chunk")
        .selectExpr("*", f"number - chunk * {chunk_size} AS place")
        .selectExpr(
            "*",
            f"close_px / lag(close_px) OVER ({chunk_window}) AS move",
            f"sum({weighted_close} * {decay_scale}) OVER ({chunk_window} ROWS UNBOUNDED PRECEDING) / {decay_scale} AS own",
        )
        .selectExpr(
            "*",
            f"if(number < {lookback}, NULL, {nan_to_null(rolling_stddev)}) AS volatility",
        )
        .filter("place >= 0")
    )

    max_carry_chunks = math.ceil(math.log(sys.float_info.min, decay) / chunk_size)
    carry_over = (
        chunked_bars.filter(f"place = {chunk_size - 1}")
        .selectExpr(
            "instrument",
            "chunk",
            "own",
            f"explode(sequence(0, {max_carry_chunks})) AS between",
        )
        .groupBy("instrument", expr("chunk + between + 1 AS chunk"))
        .agg(expr(f"sum(own * pow({decay}D, {chunk_size} * between)) AS inherited"))
    )
    ema = f"own + coalesce(inherited * pow({decay}D, place + 1), 0)"
    return join_summary(
        chunked_bars, carry_over, ["instrument", "chunk"], "left"
    ).selectExpr(
        "instrument",
        "bar_time",
        "close_px",
        "move",
        "volatility",
        f"if(number = 0, close_px, {ema}) AS ema_px",
        "week_close_px",
    )


def _with_bar_number_and_weekly_close(bars: DataFrame) -> DataFrame:
    """Return hourly bars with a zero-based `number`, as-of joined to weekly closes by end time."""
    events = stage(
        bars.filter("timeframe IN ('1h', '1wk')")
        .selectExpr(
            "instrument",
            "timeframe = '1h' AS is_hourly",
            "if(is_hourly, bar_time, bar_time + INTERVAL 7 DAYS) AS bar_time",
            "close_px",
        )
        .withColumn("block", expr(TIME_BLOCK))
    )
    prior_blocks_window = """
        PARTITION BY instrument ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    """
    carry_over = (
        events.groupBy("instrument", "block")
        .agg(
            expr("count_if(is_hourly) AS bars"),
            expr(
                "max_by(close_px, bar_time) FILTER (WHERE NOT is_hourly) AS week_close"
            ),
        )
        .selectExpr(
            "instrument",
            "block",
            f"coalesce(sum(bars) OVER ({prior_blocks_window}), 0) AS bars_before",
            f"last(week_close, true) OVER ({prior_blocks_window}) AS week_close_before",
        )
    )
    running_window = "PARTITION BY instrument, block ORDER BY bar_time, is_hourly ROWS UNBOUNDED PRECEDING"
    week_close = f"last(if(is_hourly, NULL, close_px), true) OVER ({running_window})"
    return (
        events.join(carry_over.hint("merge"), ["instrument", "block"])
        .selectExpr(
            "instrument",
            "bar_time",
            "close_px",
            "is_hourly",
            f"bars_before + count_if(is_hourly) OVER ({running_window}) - 1 AS number",
            f"coalesce({week_close}, week_close_before) AS week_close_px",
        )
        .filter("is_hourly")
    )
