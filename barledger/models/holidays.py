"""Infer market holidays: days when a market was closed although its weekly calendar says open.

A trading day is a holiday if a calendar has several member instruments, none has a bar that day,
and their vendor kept delivering data for other calendars. This rules out both single-instrument
gaps and feed-wide outages. With no other calendar to compare against, a day without bars is
treated as an outage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.models.shared_calendars import MIN_MEMBERS
from barledger.models.weekly_profiles import SLOTS_PER_WEEK
from barledger.operators.joins import join_summary
from barledger.storage.scratch import stage

# A feed is considered up if it delivers at least this fraction of the bars expected for open markets.
_MIN_FEED_SHARE = 0.5

# Trading days start at the hour the week's longest closure ends, so sessions are not split across days.
_CLOSED_HOURS_BEFORE = (
    f"pmod(slot - element_at(calendar, if(i = 0, -1, i)) - 1, {SLOTS_PER_WEEK})"
)
_OPENINGS = f"transform(calendar, (slot, i) -> struct(-{_CLOSED_HOURS_BEFORE}, slot))"
_DAY_START = f"array_min({_OPENINGS}).slot % 24"

_DAY_KEY = ["calendar_id", "day"]


def holiday_hours(bar_hours: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return the normally open hour numbers that fall on `holidays`, per `calendar_id` with any.

    `bar_hours` holds each bar's `instrument`, `vendor`, `calendar_id` and `hour` on the calendar's
    clock, and is read twice. `calendars` holds one `calendar` per id.
    """
    coverage = stage(_hourly_coverage(bar_hours, calendars))
    empty_days = stage(
        coverage.groupBy(*_DAY_KEY, "day_start")
        .agg(
            expr("sum(seen) AS seen"),
            expr("sum(members) / count(DISTINCT hour) AS members"),
        )
        .filter("seen = 0")
    )
    vendor_coverage = (
        coverage.join(empty_days, _DAY_KEY, "anti")
        .groupBy("vendor", "hour")
        .agg(expr("sum(seen) AS delivered"), expr("sum(members) AS due"))
    )

    def delivery_rate_expr(condition: str) -> str:
        return f"sum(delivered) FILTER (WHERE {condition}) / sum(due) FILTER (WHERE {condition})"

    # Measure the delivery rate during the session, or over the day if no other market is open then.
    delivery_rate = f"coalesce({delivery_rate_expr('array_contains(session, hour)')}, {delivery_rate_expr('true')})"
    return (
        coverage.join(empty_days.filter(f"members >= {MIN_MEMBERS}"), _DAY_KEY, "semi")
        .groupBy(*_DAY_KEY, "vendor", "day_start")
        .agg(expr("collect_list(hour) AS session"))
        .selectExpr("*", "24 * day + day_start AS first_hour")
        .selectExpr("*", "explode(sequence(first_hour, first_hour + 23)) AS hour")
        .join(vendor_coverage, ["vendor", "hour"])
        .groupBy(*_DAY_KEY, "vendor", "session")
        .agg(expr(f"{delivery_rate} >= {_MIN_FEED_SHARE} AS is_alive"))
        .filter("is_alive")
        .groupBy("calendar_id")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(session)))) AS holidays"
            )
        )
    )


def _hourly_coverage(bar_hours: DataFrame, calendars: DataFrame) -> DataFrame:
    """Count expected (`members`) and observed (`seen`) instruments per calendar, vendor and open hour.

    An instrument is expected from its first bar through its last. Weeks with no data from the
    vendor are excluded, as no holiday can be detected in them.
    """
    feed_key = ["calendar_id", "vendor"]
    over_clause = f"OVER (PARTITION BY {', '.join(feed_key)} ORDER BY since)"
    member_intervals = (
        bar_hours.groupBy(*feed_key, "instrument")
        .agg(expr("min(hour) AS first"), expr("max(hour) AS last"))
        .selectExpr(*feed_key, "stack(2, first, 1, last + 1, -1) AS (since, change)")
        .groupBy(*feed_key, "since")
        .agg(expr("sum(change) AS change"))
        .selectExpr(
            "*",
            f"sum(change) {over_clause} AS members",
            f"lead(since) {over_clause} - 1 AS until",
        )
        .filter("members > 0")
        .selectExpr(
            "*",
            f"explode(sequence(since DIV {SLOTS_PER_WEEK}, until DIV {SLOTS_PER_WEEK})) AS week",
        )
    )
    observed_counts = stage(
        bar_hours.groupBy(*feed_key, "hour").agg(
            expr("count(DISTINCT instrument) AS seen")
        )
    )
    active_weeks = observed_counts.selectExpr(
        "vendor", f"hour DIV {SLOTS_PER_WEEK} AS week"
    ).distinct()
    return (
        join_summary(member_intervals, active_weeks, ["vendor", "week"], "semi")
        .join(calendars.selectExpr("*", f"{_DAY_START} AS day_start"), "calendar_id")
        .selectExpr(
            "*",
            f"explode(transform(calendar, slot -> week * {SLOTS_PER_WEEK} + slot)) AS hour",
        )
        .filter("hour BETWEEN since AND until")
        .selectExpr(
            *feed_key,
            "hour",
            "members",
            "day_start",
            "(hour - day_start) DIV 24 AS day",
        )
        .join(observed_counts, [*feed_key, "hour"], "left")
        .fillna({"seen": 0})
    )
