"""Gap detection for hourly series. `bars` must have unique keys and whole-second timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.times import (
    DAY,
    HOUR,
    WEEK,
    period_number,
    to_seconds,
    from_seconds,
)
from barledger.operators.joins import join_summary
from barledger.operators.ordered import time_ordering, with_lead
from barledger.sources.normalise import filter_complete_bars
from barledger.storage.scratch import stage


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find consecutive hourly bars over an hour apart, counting total and weekday hours missing."""
    timestamps = bars.filter("timeframe = '1h'").selectExpr("instrument", "bar_time")
    intervals = with_lead(
        timestamps, time_ordering("instrument"), "bar_time", "gap_end"
    )
    first_hour = f"({period_number('bar_time', HOUR)} + 1)"
    return intervals.filter("gap_end > bar_time + INTERVAL 1 HOUR").selectExpr(
        "instrument",
        "bar_time AS gap_start",
        "gap_end",
        f"({to_seconds('gap_end')} - {to_seconds('bar_time')} - 1) DIV {HOUR} AS missing_hours",
        f"{_weekday_hours_before(f'({first_hour} + missing_hours)')}"
        f" - {_weekday_hours_before(first_hour)} AS weekday_hours",
    )


def _weekday_hours_before(hour: str) -> str:
    return f"({hour} DIV (7 * 24) * (5 * 24) + least({hour} % (7 * 24), 5 * 24))"


def compute_gap_coverage(gaps: DataFrame, candidate_bars: DataFrame) -> DataFrame:
    """Count the distinct `candidate_bars` timestamps in each gap and the hours still missing.

    The range join is binned by day. Gaps do not overlap, so a timestamp is compared with at most
    25 of them.
    """
    candidate_times = (
        filter_complete_bars(candidate_bars.filter("timeframe = '1h'"))
        .selectExpr(
            "instrument AS offered_for", f"{to_seconds('bar_time')} AS offered_at"
        )
        .distinct()
    )
    gap_days = gaps.selectExpr(
        "*", f"{to_seconds('gap_start')} AS opens", f"{to_seconds('gap_end')} AS closes"
    ).selectExpr(
        "*", f"explode(sequence(opens DIV {DAY}, closes DIV {DAY})) AS gap_day"
    )
    join_condition = expr(
        f"instrument = offered_for AND gap_day = offered_at DIV {DAY}"
        " AND offered_at > opens AND offered_at < closes"
    )
    return (
        gap_days.join(candidate_times.hint("merge"), join_condition, "left")
        .groupBy("instrument", "gap_start", "gap_end", "missing_hours")
        .agg(
            expr("count(offered_at) AS recovered_times"),
            expr(
                f"missing_hours - count_if((offered_at - opens) % {HOUR} = 0) AS hours_left"
            ),
        )
    )


def find_missing_by_weekly_pattern(bars: DataFrame) -> DataFrame:
    """Find missing timestamps within a series' range that have a bar one week earlier or later.

    `evidence` counts those one or two bars. `peers_missing` counts the other instruments missing
    the same timestamp.
    """
    timestamps = bars.filter("timeframe = '1h'").selectExpr(
        "instrument", f"{to_seconds('bar_time')} AS at"
    )
    time_ranges = timestamps.groupBy("instrument").agg(
        expr("min(at) AS first"), expr("max(at) AS last")
    )
    # Each window partition covers a single time of week, so it has at most one row per week.
    weekly_window = f"OVER (PARTITION BY instrument, at % {WEEK} ORDER BY at)"
    expected = (
        timestamps.selectExpr(
            "*",
            f"coalesce((at - lag(at) {weekly_window}) DIV {WEEK}, 3) AS weeks_back",
            f"coalesce((lead(at) {weekly_window} - at) DIV {WEEK}, 3) AS weeks_ahead",
        )
        .selectExpr(
            "instrument",
            f"""
            stack(2, if(weeks_ahead > 1, at + {WEEK}, NULL), if(weeks_ahead = 2, 2, 1),
                     if(weeks_back > 2, at - {WEEK}, NULL), 1) AS (expected_at, evidence)
            """,
        )
        .filter("expected_at IS NOT NULL")
    )
    missing = stage(
        join_summary(expected, time_ranges, ["instrument"])
        .filter("expected_at > first AND expected_at < last")
        .selectExpr(
            "instrument", f"{from_seconds('expected_at')} AS bar_time", "evidence"
        )
    )
    peer_counts = missing.groupBy("bar_time").agg(expr("count(*) - 1 AS peers_missing"))
    return join_summary(missing, peer_counts, ["bar_time"]).selectExpr(
        "instrument", "bar_time", "evidence", "peers_missing"
    )
