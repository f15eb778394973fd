"""Daily and weekly rollups of hourly bars. `bars` must have unique keys and whole-second times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite
from barledger.functions.sql import struct
from barledger.functions.times import WEEK, period_start, to_seconds
from barledger.model import BAR_COLUMNS, PRICE_FIELDS, PRICES
from barledger.operators.joins import join_summary, null_safe_anti_join

_WEEK_START = period_start("bar_time", WEEK)


def roll_up(hourly_bars: DataFrame, period_expr: str) -> DataFrame:
    """Aggregate to one OHLC bar per instrument and period, with a count of its hourly bars.

    `period_expr` is an aliased SQL expression that identifies the period.
    """
    return hourly_bars.groupBy("instrument", expr(period_expr)).agg(
        expr("min_by(open_px, bar_time) AS open_px"),
        expr("max(high_px) AS high_px"),
        expr("min(low_px) AS low_px"),
        expr("max_by(close_px, bar_time) AS close_px"),
        expr("count(*) AS hourly_bars"),
    )


def derive_weekly_bars(bars: DataFrame) -> DataFrame:
    """Roll hourly bars up to weekly bars, starting at each instrument's latest stored week."""
    latest_weeks = (
        bars.filter("timeframe = '1wk'")
        .groupBy("instrument")
        .agg(expr(f"{period_start('max(bar_time)', WEEK)} AS newest_week"))
    )
    hourly_bars = bars.filter("timeframe = '1h' AND instrument IS NOT NULL")
    recent_bars = join_summary(
        hourly_bars, latest_weeks, ["instrument"], "left"
    ).filter("newest_week IS NULL OR bar_time >= newest_week")
    return (
        roll_up(recent_bars, f"{_WEEK_START} AS week")
        .selectExpr(
            "*", "week AS bar_time", "'1wk' AS timeframe", "'derived' AS vendor"
        )
        .selectExpr(*BAR_COLUMNS, "hourly_bars")
    )


def replace_weekly_bars(weekly_bars: DataFrame, derived_bars: DataFrame) -> DataFrame:
    """Upsert derived bars, replacing all existing weekly bars for the same instrument and week."""
    week_expr = f"{_WEEK_START} AS week"
    retained_bars = null_safe_anti_join(
        weekly_bars.selectExpr("*", week_expr),
        derived_bars.selectExpr("*", week_expr),
        ("instrument", "week"),
    )
    return retained_bars.drop("week").unionByName(
        derived_bars, allowMissingColumns=True
    )


def reconcile_weekly_bars(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compare each weekly bar with the hourly rollup of the seven days starting at its timestamp.

    That range covers the rest of one calendar week and the start of the next, so each weekly bar
    is exploded into both weeks' window partitions and reads a running aggregate in each. The cost
    is linear even if weekly bars overlap, whereas a range join would pair them with every hour.
    """
    bars_by_week = (
        bars.filter("timeframe IN ('1h', '1wk')")
        .selectExpr(
            "*", "explode(if(timeframe = '1wk', array(0, 1), array(0))) AS weeks_on"
        )
        .selectExpr(
            "instrument",
            "bar_time",
            *PRICES,
            "weeks_on",
            "timeframe = '1h' AS is_hourly",
            f"{to_seconds('bar_time')} + weeks_on * {WEEK} AS place",
            f"place DIV {WEEK} AS week",
        )
    )

    def running_ohlc_expr(order_by: str, open_agg: str, close_agg: str) -> str:
        over_clause = f"OVER (PARTITION BY instrument, week ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
        return struct(
            f"count_if(is_hourly) {over_clause} AS bars",
            f"{open_agg}(if(is_hourly, open_px, NULL), true) {over_clause} AS open_px",
            f"max(if(is_hourly, high_px, NULL)) {over_clause} AS high_px",
            f"min(if(is_hourly, low_px, NULL)) {over_clause} AS low_px",
            f"{close_agg}(if(is_hourly, close_px, NULL), true) {over_clause} AS close_px",
        )

    rest_of_week = running_ohlc_expr(
        "place DESC, is_hourly DESC", open_agg="last", close_agg="first"
    )
    start_of_week = running_ohlc_expr(
        "place, is_hourly", open_agg="first", close_agg="last"
    )
    rollups = (
        bars_by_week.selectExpr(
            "*", f"if(weeks_on = 0, {rest_of_week}, {start_of_week}) AS part"
        )
        .filter("NOT is_hourly AND part.bars > 0")
        .groupBy("instrument", "bar_time", *PRICES)
        .agg(
            expr("sum(part.bars) AS hourly_bars"),
            expr("min_by(part.open_px, weeks_on) AS rolled_open"),
            expr("max(part.high_px) AS rolled_high"),
            expr("min(part.low_px) AS rolled_low"),
            expr("max_by(part.close_px, weeks_on) AS rolled_close"),
        )
    )

    def mismatch_expr(weekly_col: str, rollup_col: str) -> str:
        exceeds_tolerance = (
            f"abs({weekly_col} - {rollup_col}) > {tolerance}D * abs({weekly_col})"
        )
        return f"if({is_finite(weekly_col)} AND {is_finite(rollup_col)} AND {exceeds_tolerance}, 1, 0)"

    mismatch_count_expr = " + ".join(
        mismatch_expr(f"{field}_px", f"rolled_{field}") for field in PRICE_FIELDS
    )
    return rollups.selectExpr(
        "instrument",
        "bar_time AS week_time",
        "hourly_bars",
        *(f"rolled_{field}" for field in PRICE_FIELDS),
        f"{mismatch_count_expr} AS mismatches",
    )
