"""Sketch-based sizing estimates. Sketches are mergeable, so each task shuffles a fixed size per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite_positive
from barledger.functions.sql import pushdown_barrier
from barledger.functions.times import month_label, to_seconds
from barledger.model import SERIES
from barledger.operators.ordered import time_ordering, with_lag
from barledger.sources.normalise import with_utc_offset
from barledger.sources.symbols import INSTANT, with_known_zone, join_symbol_map

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def estimate_partition_sizes(
    landed_bars: DataFrame, symbol_map: DataFrame
) -> DataFrame:
    """Count landed bars and estimate distinct keys and instruments per timeframe and month."""

    def approx_distinct_sql(columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"
        )

    return (
        join_symbol_map(landed_bars.filter("bar_time IS NOT NULL"), symbol_map)
        .groupBy("timeframe", expr(f"{month_label('bar_time')} AS bar_month"))
        .agg(
            expr("count(*) AS landed_bars"),
            expr(
                f"{approx_distinct_sql('instrument, ' + to_seconds('bar_time'))} AS approx_keys"
            ),
            expr(f"{approx_distinct_sql('instrument')} AS approx_instruments"),
        )
    )


def estimate_bar_age_quantiles(
    landed_bars: DataFrame, symbol_map: DataFrame, runs: DataFrame
) -> DataFrame:
    """Estimate quantiles of the seconds from an hourly bar's start to landing, per job and vendor."""
    age_seconds = f"floor(CAST(landed_at - {INSTANT} AS DECIMAL(18, 6)))"
    ages = (
        join_symbol_map(
            with_utc_offset(landed_bars.filter("timeframe = '1h'")),
            with_known_zone(symbol_map),
        )
        .join(runs, "run_id")
        .selectExpr(
            "job", "vendor", f"{pushdown_barrier(f'bigint({age_seconds})')} AS age"
        )
        .filter("age IS NOT NULL")
    )
    return ages.groupBy("job", "vendor").agg(
        expr("count(*) AS bars"),
        *_approx_quantile_columns("age", (50, 90, 99)),
        expr("max(age) AS max_age"),
    )


def estimate_move_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate quantiles of the close-to-close ratio per series. `bars` must have unique keys."""
    closes = bars.filter(is_finite_positive("close_px")).selectExpr(
        *SERIES, "bar_time", "close_px"
    )
    return (
        with_lag(closes, time_ordering(*SERIES), "close_px", "previous_px")
        .filter("previous_px IS NOT NULL")
        .selectExpr("*", "close_px / previous_px AS move")
        .groupBy(*SERIES)
        .agg(expr("count(*) AS moves"), *_approx_quantile_columns("move", (1, 50, 99)))
    )


def _approx_quantile_columns(column: str, percentiles: tuple[int, ...]) -> list[Column]:
    # Identical aggregate expressions share one sketch, which also keeps the quantiles monotonic.
    quantile_levels = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles = (
        f"percentile_approx({column}, array({quantile_levels}), {_QUANTILE_ACCURACY})"
    )
    return [
        expr(f"{quantiles}[{index}] AS p{percentile:02d}_{column}")
        for index, percentile in enumerate(percentiles)
    ]
