"""Internal consistency checks on each price series. `bars` must have unique keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import (
    is_finite,
    is_finite_positive,
    midpoint,
    ratio_exceeds_tolerance,
)
from barledger.functions.sql import pushdown_barrier
from barledger.model import PRICES, SERIES
from barledger.operators.ordered import (
    time_ordering,
    neighbour_values_expr,
    with_bounded_window,
    with_running_count,
)
from barledger.operators.reshape import one_row_per_label
from barledger.storage.scratch import stage

OHLC_VALIDATION_RULES = {
    "not_finite": " OR ".join(f"NOT {is_finite(price)}" for price in PRICES),
    "not_positive": " OR ".join(f"{price} <= 0" for price in PRICES),
    "high_below_low": "high_px < low_px",
    "open_outside": "open_px > high_px OR open_px < low_px",
    "close_outside": "close_px > high_px OR close_px < low_px",
}


def find_ohlc_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated OHLC rule. Null prices are not violations."""
    return one_row_per_label(lines, "violation", OHLC_VALIDATION_RULES).selectExpr(
        "line_no", "violation", *SERIES
    )


def find_price_spikes(
    bars: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    tolerance: float = 0.05,
) -> DataFrame:
    """Find hourly closes that deviate from the median of their neighbours.

    The median covers up to `window_radius` closes on either side.
    """
    closes = bars.filter(
        f"timeframe = '1h' AND {is_finite_positive('close_px')}"
    ).selectExpr("instrument", "bar_time", "close_px")
    with_neighbours = with_bounded_window(
        closes,
        time_ordering("instrument"),
        window_radius,
        lambda window: [
            f"{neighbour_values_expr('close_px', window_radius, window)} AS around"
        ],
    )
    # Prefilter: a close within tolerance of both its lowest and its highest neighbour is also
    # within tolerance of the median.
    candidates = with_neighbours.filter(
        f"{ratio_exceeds_tolerance('close_px / array_min(around)', tolerance)}"
        f" OR {ratio_exceeds_tolerance('close_px / array_max(around)', tolerance)}"
    )
    median_expr = midpoint(
        "sorted[int((size(sorted) - 1) DIV 2)]", "sorted[int(size(sorted) DIV 2)]"
    )
    return (
        candidates.selectExpr(
            "*", f"{pushdown_barrier('sort_array(array_compact(around))')} AS sorted"
        )
        .filter(f"size(sorted) >= {min_neighbours}")
        .selectExpr(
            "instrument",
            "bar_time",
            "close_px",
            f"{median_expr} AS median_px",
            "close_px / median_px AS ratio",
        )
        .filter(ratio_exceeds_tolerance("ratio", tolerance))
    )


def find_stale_price_streaks(bars: DataFrame, min_bars: int = 6) -> DataFrame:
    """Find streaks of at least `min_bars` consecutive hourly bars with the same close.

    `min_bars` must be 2 or more.
    """
    ordering = time_ordering("instrument")
    closes = bars.filter("timeframe = '1h'").selectExpr(
        "instrument",
        "bar_time",
        "close_px",
        "open_px = close_px AND high_px = close_px AND low_px = close_px AS is_flat",
    )
    repeated_closes = stage(
        with_bounded_window(
            closes,
            ordering,
            reach=1,
            columns=lambda window: [
                f"close_px <=> lag(close_px) OVER ({window}) AS repeats",
                f"close_px <=> lead(close_px) OVER ({window}) AS is_repeated",
            ],
        ).filter("repeats OR is_repeated")
    )
    return (
        with_running_count(repeated_closes, ordering, "NOT repeats", "stretch")
        .groupBy("instrument", "stretch")
        .agg(
            expr("min(bar_time) AS first_time"),
            expr("max(bar_time) AS last_time"),
            expr("count(*) AS bars"),
            expr("count_if(is_flat) AS flat_bars"),
            expr("min_by(close_px, bar_time) AS close_px"),
        )
        .filter(f"bars >= {min_bars}")
        .drop("stretch")
    )
