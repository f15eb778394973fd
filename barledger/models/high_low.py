"""Impute missing high and low prices from open and close prices.

A wick is the distance from a bar's body to its high or low. Wick size grows with both the rolling
average body size and the bar's own body size, so bars are bucketed into cells by those two
features. The estimate is the cell's median wick, which minimizes the absolute error.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite, is_finite_positive
from barledger.functions.times import time_literal
from barledger.operators.ordered import time_ordering, with_bounded_window
from barledger.storage.scratch import stage

_WINDOW_RADIUS = 8
_MIN_WICKS_PER_CELL = 60
# Clamp bodies and wicks to this range, as a fraction of price, so bad prices cannot dominate.
_SMALLEST, _LARGEST = 1e-7, 0.05
_WICK_STEPS_PER_DOUBLING = 16
_MAX_DOUBLE = "1.7976931348623157E308"

_HAS_VALID_HIGH_LOW = (
    f"{is_finite('high_px')} AND high_px >= top AND low_px > 0 AND low_px <= bottom"
)


def estimate_highs_and_lows(bars: DataFrame, test_start: datetime) -> DataFrame:
    """Return `high_est` and `low_est` for hourly bars missing a high or low (`fold` 'fill').

    The model is trained only on highs and lows before `test_start`. Valid bars from then on are
    also estimated (`fold` 'test'), as a holdout set for measuring accuracy.
    """
    bucketed_bars = stage(_with_cells(bars))
    is_held_out = f"bar_time >= {time_literal(test_start)}"
    wick_expr = _fit_median_wicks(
        bucketed_bars.filter(f"{_HAS_VALID_HIGH_LOW} AND NOT {is_held_out}")
    )
    return bucketed_bars.selectExpr(
        "instrument",
        "bar_time",
        f"""
        CASE WHEN high_px IS NULL OR low_px IS NULL THEN 'fill'
             WHEN {_HAS_VALID_HIGH_LOW} AND {is_held_out} THEN 'test' END AS fold
        """,
        f"least(top * (1 + {wick_expr}), {_MAX_DOUBLE}) AS high_est",
        f"bottom * (1 - {wick_expr}) AS low_est",
    ).filter("fold IS NOT NULL")


def _with_cells(bars: DataFrame) -> DataFrame:
    """Bucket hourly bars that have a valid open and close, adding `level` and `cell`.

    `level` is the rolling average body size in half steps on a log2 scale. `cell` subdivides it
    by the ratio of the bar's own body to that average.
    """
    bodies = bars.filter(
        f"timeframe = '1h' AND {is_finite_positive('open_px')} AND {is_finite_positive('close_px')}"
    ).selectExpr(
        "instrument",
        "bar_time",
        "high_px",
        "low_px",
        "greatest(open_px, close_px) AS top",
        "least(open_px, close_px) AS bottom",
        f"{_clamp('1 - bottom / top')} AS body",
    )
    window_frame = (
        f"ROWS BETWEEN {_WINDOW_RADIUS} PRECEDING AND {_WINDOW_RADIUS} FOLLOWING"
    )
    return with_bounded_window(
        bodies,
        time_ordering("instrument"),
        _WINDOW_RADIUS,
        lambda window: [f"avg(body) OVER ({window} {window_frame}) AS usual_body"],
    ).selectExpr(
        "* EXCEPT (body, usual_body)",
        "int(round(2 * log2(usual_body))) AS level",
        "level * 4 + least(int(body / usual_body / 0.7), 3) AS cell",
    )


def _fit_median_wicks(training_bars: DataFrame) -> str:
    """Return a SQL expression that looks up the median wick for a bar's cell.

    Sparse cells fall back to the level's median, then to the overall median. Wicks are counted in
    about 300 histogram bins and there are about 160 cells, so the exact medians use bounded
    memory and the model is only a few hundred values.
    """
    bin_expr = f"int(round({_WICK_STEPS_PER_DOUBLING} * log2({_clamp('wick')})))"
    median_rows = (
        training_bars.selectExpr(
            "*", "stack(2, high_px / top - 1, 1 - low_px / bottom) AS wick"
        )
        .groupBy("level", "cell", expr(f"{bin_expr} AS step"))
        .agg(expr("count(*) AS tally"))
        .rollup("level", "cell")
        .agg(
            expr(
                f"power(2, percentile(step, 0.5, tally) / {_WICK_STEPS_PER_DOUBLING}) AS wick"
            ),
            expr("sum(tally) AS wicks"),
        )
        .filter(f"wicks >= {_MIN_WICKS_PER_CELL} OR level IS NULL")
        .collect()
    )
    median_by_cell = {row.cell: row.wick for row in median_rows if row.cell is not None}
    median_by_level = {row.level: row.wick for row in median_rows if row.cell is None}
    overall_median = median_by_level.pop(None, 0.0)
    lookup_exprs = [
        f"try_element_at(map({', '.join(f'{key}, {wick}D' for key, wick in medians.items())}), {key_col})"
        for key_col, medians in (("cell", median_by_cell), ("level", median_by_level))
        if medians
    ]
    return f"coalesce({', '.join([*lookup_exprs, f'{overall_median}D'])})"


def _clamp(ratio_expr: str) -> str:
    return f"least(greatest({ratio_expr}, {_SMALLEST}D), {_LARGEST}D)"
