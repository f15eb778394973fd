"""Reconciliation of hourly closes across sources.

`landed_bars` are mapped landed bars. Each is evaluated independently of the rest of its fetch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.prices import is_finite_positive, ratio_exceeds_tolerance
from barledger.functions.sql import pushdown_barrier, struct
from barledger.functions.times import HOUR, to_seconds, truncate_to_second
from barledger.model import LINEAGE_COLUMNS
from barledger.operators.keep_last import keep_last
from barledger.operators.median import exact_median
from barledger.sources.normalise import truncate_to_seconds, with_utc_offset
from barledger.sources.symbols import INSTANT, with_known_zone, join_symbol_map
from barledger.storage.scratch import stage

_COMPARABLE = (
    f"timeframe = '1h' AND bar_time IS NOT NULL AND {is_finite_positive('close_px')}"
)


def find_close_mismatches(
    landed_bars: DataFrame, symbol_map: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Find the UTC timestamps at which the two vendors' latest closes for an instrument differ."""
    bars = join_symbol_map(
        with_utc_offset(landed_bars.filter(_COMPARABLE)),
        with_known_zone(_filter_dual_vendor_instruments(symbol_map)),
    )
    utc_bars = bars.selectExpr(
        "*", f"{pushdown_barrier(truncate_to_second(INSTANT))} AS utc_time"
    )
    return (
        _latest_close_per_vendor(utc_bars.filter("utc_time IS NOT NULL"), "utc_time")
        .selectExpr("*", "json_close / frame_close AS ratio")
        .filter(ratio_exceeds_tolerance("ratio", tolerance))
    )


def estimate_clock_shifts(
    landed_bars: DataFrame,
    symbol_map: DataFrame,
    max_hours: int = 14,
    tolerance: float = 0.000001,
) -> DataFrame:
    """Estimate, per instrument, the whole hours to add to jsonfeed times to match the most closes.

    Uses a bucketed range join, with buckets as wide as the range of shifts. Each jsonfeed bar is
    joined to the two buckets in its range, on matching minute and second, so it is compared with a
    bounded number of framefeed bars.
    """
    bars = join_symbol_map(
        landed_bars.filter(_COMPARABLE), _filter_dual_vendor_instruments(symbol_map)
    )
    closes = stage(
        _latest_close_per_vendor(
            bars.selectExpr("*", f"{to_seconds('bar_time')} AS at"), "at"
        )
    )
    max_shift_seconds = max_hours * HOUR
    bucket_seconds = 2 * max_shift_seconds + HOUR
    second_of_hour_expr = f"at % {HOUR} AS phase"
    json_closes = closes.filter("json_close IS NOT NULL").selectExpr(
        "instrument",
        second_of_hour_expr,
        f"explode(sequence((at - {max_shift_seconds}) DIV {bucket_seconds}, (at + {max_shift_seconds}) DIV {bucket_seconds})) AS span",
        "at AS json_at",
        "json_close",
    )
    frame_closes = closes.filter("frame_close IS NOT NULL").selectExpr(
        "instrument",
        second_of_hour_expr,
        f"at DIV {bucket_seconds} AS span",
        "at",
        "frame_close",
    )
    return (
        json_closes.join(frame_closes.hint("merge"), ["instrument", "phase", "span"])
        .filter(
            f"abs(at - json_at) <= {max_shift_seconds}"
            f" AND abs(json_close - frame_close) <= {tolerance}D * frame_close"
        )
        .groupBy("instrument", expr(f"int((at - json_at) DIV {HOUR}) AS shift"))
        .agg(expr("count(*) AS matches"))
        .groupBy("instrument")
        .agg(
            expr("max_by(shift, struct(matches, -abs(shift), -shift)) AS shift_hours"),
            expr("max(matches) AS best_matches"),
            expr("sum(if(shift = 0, matches, 0)) AS unshifted_matches"),
        )
    )


def compute_price_level_drift(
    stored_bars: DataFrame, repair_frames: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compute the median ratio of mapped repair frame closes to stored closes, per instrument."""
    join_keys = ["instrument", "bar_time"]
    stored_frame_bars = stored_bars.filter(f"{_COMPARABLE} AND vendor = 'framefeed'")
    latest_repair_bars = keep_last(
        truncate_to_seconds(repair_frames.filter(_COMPARABLE)),
        join_keys,
        LINEAGE_COLUMNS,
    )
    ratios = stage(
        latest_repair_bars.join(
            stored_frame_bars.selectExpr(*join_keys, "close_px AS stored_px").hint(
                "merge"
            ),
            join_keys,
        ).selectExpr("instrument", "close_px / stored_px AS ratio")
    )
    return exact_median(ratios, ["instrument"], "ratio").selectExpr(
        "instrument",
        "size AS shared_bars",
        "median AS median_ratio",
        f"{ratio_exceeds_tolerance('median', tolerance)} AS shifted",
    )


def _filter_dual_vendor_instruments(symbol_map: DataFrame) -> DataFrame:
    other_vendor_expr = "CASE vendor WHEN 'jsonfeed' THEN 'framefeed' WHEN 'framefeed' THEN 'jsonfeed' END"
    counterparts = symbol_map.selectExpr("instrument", f"{other_vendor_expr} AS vendor")
    return symbol_map.join(counterparts, ["instrument", "vendor"], "left_semi")


def _latest_close_per_vendor(bars: DataFrame, time_col: str) -> DataFrame:
    latest_close_expr = f"max_by(close_px, {struct(*LINEAGE_COLUMNS)})"
    return bars.groupBy("instrument", time_col).agg(
        expr(f"{latest_close_expr} FILTER (WHERE vendor = 'jsonfeed') AS json_close"),
        expr(f"{latest_close_expr} FILTER (WHERE vendor = 'framefeed') AS frame_close"),
    )
