"""Infer trading calendars from bars so that market closures are not reported as outages.

`shared_calendars` finds the hours of the week in which an instrument trades, and `holidays` finds
the days on which its whole market was closed. A bar counts as missing only during open hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.models.holidays import holiday_hours
from barledger.models.shared_calendars import with_calendars
from barledger.models.weekly_profiles import (
    SLOTS_PER_WEEK,
    get_bar_hours,
    slot_sum_expr,
    build_weekly_profiles,
)
from barledger.operators.joins import join_summary
from barledger.operators.ordered import time_ordering, with_lead
from barledger.storage.scratch import stage

# Formats a calendar as text, such as "Mon 07-16, Tue 07-16".
_SESSIONS_SQL = """
    concat_ws(', ', zip_with(
        filter(calendar, slot -> slot % 24 = 0 OR NOT array_contains(calendar, slot - 1)),
        filter(calendar, slot -> slot % 24 = 23 OR NOT array_contains(calendar, slot + 1)),
        (opening, closing) -> format_string('%s %02d-%02d',
            array('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')[int(opening DIV 24)],
            opening % 24, closing % 24 + 1)))
"""


def trading_calendars(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Return one row per instrument with hourly bars, giving its calendar and coverage counts.

    `sessions` are in UTC; see `build_weekly_profiles` for `clock`. Between the first and last bar,
    `missing_hours` counts open hours without a bar, `closed_hours` closed hours without a bar, and
    `stray_hours` closed hours with a bar. `holiday_hours` counts hours closed only for a holiday.
    """
    profiles_df, holidays_df = _infer_calendars(stage(get_bar_hours(bars, symbol_map)))
    calendar_sizes_df = profiles_df.groupBy("calendar_id").agg(
        expr("count(*) AS calendar_size")
    )
    calendar_summary_df = calendar_sizes_df.join(holidays_df, "calendar_id", "left")
    is_open = "array_contains(calendar, s.slot)"
    is_closed = f"NOT {is_open}"
    return (
        join_summary(profiles_df, calendar_summary_df, ["calendar_id"])
        .selectExpr(
            "*", f"{_count_holiday_hours('first_hour', 'last_hour')} AS holiday_hours"
        )
        .selectExpr(
            "instrument",
            "calendar_id",
            "calendar_size",
            "clock",
            f"{_SESSIONS_SQL} AS sessions",
            "size(calendar) AS weekly_hours",
            f"{slot_sum_expr('s.chances', is_open)} - holiday_hours AS expected_hours",
            f"{slot_sum_expr('s.chances - s.seen', is_open)} - holiday_hours AS missing_hours",
            f"{slot_sum_expr('s.chances - s.seen', is_closed)} + holiday_hours AS closed_hours",
            f"{slot_sum_expr('s.seen', is_closed)} AS stray_hours",
            "holiday_hours",
        )
    )


def find_outages(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Return the gaps between consecutive hourly bars that overlap open market hours."""
    hours_df = stage(get_bar_hours(bars, symbol_map))
    profiles_df, holidays_df = _infer_calendars(hours_df)
    bar_pairs_df = with_lead(
        hours_df, time_ordering("instrument"), "struct(bar_time, wall, utc)", "next"
    )
    calendars_df = profiles_df.select(
        "instrument", "clock", "shift", "calendar", "calendar_id"
    )

    def open_hours_before(hour: str) -> str:
        partial_week_hours = (
            f"size(filter(calendar, slot -> slot < {hour} % {SLOTS_PER_WEEK}))"
        )
        return f"({hour} DIV {SLOTS_PER_WEEK} * size(calendar) + {partial_week_hours})"

    scheduled_hours = (
        f"{open_hours_before('end_hour')} - {open_hours_before('first_hour')}"
    )
    gaps_df = (
        bar_pairs_df.filter("next.wall > wall + 1")
        .join(calendars_df, "instrument")
        .selectExpr(
            "*",
            f"{_to_calendar_time('wall', 'utc')} + 1 AS first_hour",
            f"{_to_calendar_time('next.wall', 'next.utc')} AS end_hour",
        )
    )
    return (
        gaps_df.join(holidays_df, "calendar_id", "left")
        .selectExpr(
            "instrument",
            "calendar_id",
            "bar_time AS gap_start",
            "next.bar_time AS gap_end",
            f"{scheduled_hours} - {_count_holiday_hours('first_hour', 'end_hour - 1')} AS missing_hours",
            "end_hour - first_hour - missing_hours AS closed_hours",
        )
        .filter("missing_hours > 0")
    )


def _infer_calendars(bar_hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the instrument profiles with their assigned calendars, and each calendar's holidays."""
    profiles_df = stage(with_calendars(stage(build_weekly_profiles(bar_hours))))
    clocks_df = profiles_df.select("instrument", "clock", "shift", "calendar_id")
    aligned_hours_df = bar_hours.join(clocks_df, "instrument").selectExpr(
        "instrument",
        "coalesce(vendor, '') AS vendor",
        "calendar_id",
        f"{_to_calendar_time('wall', 'utc')} AS hour",
    )
    calendars_df = profiles_df.select("calendar_id", "calendar").distinct()
    return profiles_df, stage(holiday_hours(aligned_hours_df, calendars_df))


def _to_calendar_time(wall_hour: str, utc_hour: str) -> str:
    return f"coalesce(if(clock = 'utc', {utc_hour}, NULL), {wall_hour} + shift)"


def _count_holiday_hours(first_hour: str, last_hour: str) -> str:
    return f"coalesce(bigint(array_size(filter(holidays, h -> h >= {first_hour} AND h <= {last_hour}))), 0)"
