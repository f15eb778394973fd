"""Profile each instrument's bars by hour of week.

A week has 168 hourly `slots`, numbered from Monday 00:00 UTC. For each slot, a profile records how
many times it occurred between the instrument's first and last bar (`chances`) and how many times
it had a bar (`seen`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.times import HOUR, period_number
from barledger.operators.keep_last import keep_last
from barledger.plans.serving import with_utc_time

SLOTS_PER_WEEK = 7 * 24

# A UTC profile requires a known UTC time for at least this fraction of the instrument's bars.
_MIN_UTC_SHARE = 0.75


def get_bar_hours(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Return each hourly bar's hour number in wall-clock time (`wall`) and, if known, in `utc`."""
    return with_utc_time(bars.filter("timeframe = '1h'"), symbol_map).selectExpr(
        "instrument",
        "vendor",
        "bar_time",
        f"{period_number('bar_time', HOUR)} AS wall",
        f"{period_number('utc_time', HOUR)} AS utc",
    )


def build_weekly_profiles(bar_hours: DataFrame) -> DataFrame:
    """Build one profile per instrument, with its `slots` classified as `open` or `closed`.

    Across daylight saving changes, sessions are fixed in either UTC or local time. Both are
    profiled, and `clock` names the one with the more consistent sessions. A local profile is
    converted to UTC using the latest bar's offset (`shift`). If no offset is known, it stays in
    wall-clock time and `clock` is 'unknown'.
    """
    clock_profiles = with_open_slots(_aggregate_slots_by_clock(bar_hours)).selectExpr(
        "*",
        f"bars >= {_MIN_UTC_SHARE} * max(bars) OVER (PARTITION BY instrument) AS has_enough",
    )
    # The score drops when a session boundary spans two slots, but missing bars barely affect it.
    alignment_score = "bars * (fill - 2) + if(clock = 'utc', 0.5, 0)"
    return keep_last(
        clock_profiles, ["instrument"], ("has_enough", alignment_score, "clock")
    ).selectExpr(
        *("instrument", "clock", "shift", "slots", "open", "closed"),
        *(f"{bound}_hour + shift AS {bound}_hour" for bound in ("first", "last")),
    )


def with_open_slots(profiles: DataFrame) -> DataFrame:
    """Add `open` and `closed` slots, the bar count (`bars`) and the bar-weighted mean `fill` rate.

    A slot is open if its fill rate is at least half that mean. A slot that never occurred is
    neither open nor closed.
    """
    is_open = "s.seen > 0 AND 2 * s.seen >= fill * s.chances"
    return profiles.selectExpr(
        "*",
        f"{slot_sum_expr('s.seen')} AS bars",
        f"{slot_sum_expr('s.seen * s.seen / greatest(s.chances, 1)', zero='0D')} / bars AS fill",
        f"filter(slots, s -> {is_open}).slot AS open",
        f"filter(slots, s -> s.chances > 0 AND NOT ({is_open})).slot AS closed",
    )


def slot_sum_expr(value_expr: str, condition: str = "true", zero: str = "0L") -> str:
    """Return a SQL expression that sums `value_expr` over each slot `s` that meets `condition`."""
    return f"aggregate(slots, {zero}, (total, s) -> total + if({condition}, {value_expr}, 0))"


def _aggregate_slots_by_clock(bar_hours: DataFrame) -> DataFrame:
    unpivoted_hours = bar_hours.selectExpr(
        "instrument",
        "stack(2, true, utc, 0L, false, wall, utc - wall) AS (on_utc, hour, to_utc)",
    ).filter("hour IS NOT NULL")
    slot_stats = unpivoted_hours.groupBy(
        "instrument", "on_utc", expr(f"hour % {SLOTS_PER_WEEK} AS slot")
    ).agg(
        expr("count(DISTINCT hour) AS seen"),
        expr("min(hour) AS first_hour"),
        expr("max(hour) AS last_hour"),
        expr("max_by(to_utc, hour) FILTER (WHERE to_utc IS NOT NULL) AS to_utc"),
    )
    clock_stats = slot_stats.groupBy("instrument", "on_utc").agg(
        expr("map_from_entries(collect_list(struct(slot, seen))) AS seen"),
        expr("min(first_hour) AS first_hour"),
        expr("max(last_hour) AS last_hour"),
        expr("max_by(to_utc, last_hour) FILTER (WHERE to_utc IS NOT NULL) AS to_utc"),
    )
    return clock_stats.selectExpr(
        "instrument",
        "CASE WHEN on_utc THEN 'utc' WHEN to_utc IS NULL THEN 'unknown' ELSE 'local' END AS clock",
        "coalesce(to_utc, 0) AS shift",
        "first_hour",
        "last_hour",
        f"""
        transform(sequence(0, {SLOTS_PER_WEEK - 1}), slot -> struct(
            slot AS slot,
            coalesce(try_element_at(seen, pmod(slot - shift, {SLOTS_PER_WEEK})), 0) AS seen,
            (last_hour + shift - slot) DIV {SLOTS_PER_WEEK} - (first_hour + shift - slot - 1) DIV {SLOTS_PER_WEEK}
                AS chances)) AS slots
        """,
    )
