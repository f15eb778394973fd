"""Cluster instruments by weekly calendar. A calendar is a set of open hourly slots.

1. Each pattern of open slots becomes a calendar, unless it matches a more frequent calendar apart
   from data gaps.
2. Each instrument is assigned the best-matching calendar, or keeps its own slots if none matches.
3. The calendars are re-estimated from all their members' bars, and instruments are reassigned.

An instrument with a data gap therefore gets the same calendar as its peers. Patterns are joined to
all calendars of a compatible size and compared as bitmasks, so there is no limit on their number.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.models.weekly_profiles import SLOTS_PER_WEEK, with_open_slots
from barledger.operators.joins import join_summary
from barledger.storage.scratch import stage

# An instrument matches a calendar if its extra (`stray`) and missing (`idle`) slots are at most
# these fractions of the calendar's size. Missing bars are far more common than bars in closed hours.
_MAX_OFF_CALENDAR_SHARE = 0.08
_MAX_IDLE_SHARE = 0.4
_OFF_CALENDAR_PENALTY = 5

# A pattern becomes a separate calendar, even if it matches another, when enough instruments with
# two weeks of history share it, or when it is missing the same hour on several days.
MIN_MEMBERS = 3
_MIN_MEMBER_SHARE = 0.05
_MIN_BREAK_DAYS = 4

# A bitmask is three 64-bit words, with one byte per hour of day and one bit per day of week.
_BITMAP_WORDS = range(3)
_SIZES_PER_BAND = 8
_SETS_PER_BUCKET = 2000


def with_calendars(profiles: DataFrame) -> DataFrame:
    """Add each instrument's `calendar` and `calendar_id`. `profiles` should be staged."""
    initial_assignments = _assign_calendars(profiles, _common_patterns(profiles))
    return _assign_calendars(profiles, _aggregate_shared_calendars(initial_assignments))


def _common_patterns(profiles: DataFrame) -> DataFrame:
    """Select the initial calendars greedily, from the most frequent pattern to the least.

    Each iteration selects the candidates that cannot be merged into a more frequent one, then drops
    the patterns that merge into those. Patterns shared by several instruments are processed first,
    which eliminates most noisy patterns early.
    """
    remaining = stage(
        profiles.groupBy("open")
        .agg(
            expr("count_if(array_min(slots.chances) >= 2) AS seasoned"),
            expr("count(*) AS members"),
        )
        .selectExpr(
            "open",
            f"array_except(sequence(0, {SLOTS_PER_WEEK - 1}), open) AS closed",
            "struct(seasoned, members, open) AS standing",
        )
    )
    calendar_dfs = [_patterns_to_calendars(remaining.limit(0))]
    while not remaining.isEmpty():
        shared_patterns = remaining.filter("standing.seasoned > 1")
        candidates = remaining if shared_patterns.isEmpty() else shared_patterns
        selected = stage(
            _unmatched_patterns(candidates, _patterns_to_calendars(candidates))
        )
        calendar_dfs.append(_patterns_to_calendars(selected))
        remaining = stage(
            _unmatched_patterns(remaining, calendar_dfs[-1]).join(
                selected, "open", "anti"
            )
        )
    return reduce(DataFrame.union, calendar_dfs)


def _unmatched_patterns(patterns: DataFrame, calendars: DataFrame) -> DataFrame:
    idle_days_per_hour = ", ".join(
        f"bit_count(shiftright(closed_{word} & hours_{word}, {8 * byte}) & 255)"
        for word in _BITMAP_WORDS
        for byte in range(8)
    )
    matched = _match_candidate_calendars(patterns, calendars).filter(f"""
        rank > standing AND greatest({idle_days_per_hour}) < {_MIN_BREAK_DAYS}
        AND standing.seasoned < greatest({MIN_MEMBERS}, {_MIN_MEMBER_SHARE} * rank.seasoned)
    """)
    return patterns.join(matched.select("open").distinct(), "open", "anti")


def _aggregate_shared_calendars(assignments: DataFrame) -> DataFrame:
    """Re-estimate each shared calendar from its members' combined bar counts."""
    combined_profiles = (
        assignments.filter("shared IS NOT NULL")
        .selectExpr("calendar_id", "inline(slots)")
        .groupBy("calendar_id", "slot")
        .agg(
            expr("count(*) AS members"),
            expr("sum(seen) AS seen"),
            expr("sum(chances) AS chances"),
        )
        .groupBy("calendar_id", "members")
        .agg(expr("sort_array(collect_list(struct(slot, seen, chances))) AS slots"))
    )
    ranked = with_open_slots(combined_profiles).selectExpr(
        "open", "struct(members, open) AS standing"
    )
    return _patterns_to_calendars(stage(ranked))


def _assign_calendars(profiles: DataFrame, calendars: DataFrame) -> DataFrame:
    """Add the best-matching `shared` calendar, if any, and the resulting `calendar` and its id."""
    pattern_cols = ["open", "closed"]
    best_matches = (
        _match_candidate_calendars(
            stage(profiles.select(*pattern_cols).distinct()), calendars
        )
        .groupBy(*pattern_cols)
        .agg(
            expr(
                f"max(struct(-{_OFF_CALENDAR_PENALTY} * stray - idle, rank)).rank.open AS shared"
            )
        )
    )
    return join_summary(profiles, best_matches, pattern_cols, "left").selectExpr(
        "*",
        "coalesce(shared, open) AS calendar",
        "format_string('%016x', xxhash64(calendar)) AS calendar_id",
    )


def _match_candidate_calendars(patterns: DataFrame, calendars: DataFrame) -> DataFrame:
    """Join each `open`/`closed` pattern to its matching calendars, with `stray` and `idle` counts.

    The limits on extra and missing slots bound a matching calendar's size, so the join key is a
    size band. The key is also salted (`lane`) to spread a skewed band across tasks.
    """
    num_salt_buckets = patterns.count() // _SETS_PER_BUCKET + 1
    min_size = f"floor(size(open) / {1 + _MAX_OFF_CALENDAR_SHARE})"
    max_size = f"least(ceil(({SLOTS_PER_WEEK} - size(closed)) / {1 - _MAX_IDLE_SHARE}), {SLOTS_PER_WEEK})"
    size_bands = (
        f"sequence({min_size} DIV {_SIZES_PER_BAND}, {max_size} DIV {_SIZES_PER_BAND})"
    )
    salted_patterns = patterns.selectExpr(
        "*",
        *_slot_bitmask_exprs("open"),
        *_slot_bitmask_exprs("closed"),
        f"pmod(xxhash64(open, closed), {num_salt_buckets}) AS lane",
    ).selectExpr("*", f"explode({size_bands}) AS band")
    replicated_calendars = calendars.selectExpr(
        "rank",
        *_slot_bitmask_exprs("hours"),
        "size(hours) AS size",
        f"size DIV {_SIZES_PER_BAND} AS band",
    ).selectExpr("*", f"explode(sequence(0L, {num_salt_buckets - 1})) AS lane")
    off_calendar_count = " + ".join(
        f"bit_count(open_{word} & ~hours_{word})" for word in _BITMAP_WORDS
    )
    idle_count = " + ".join(
        f"bit_count(closed_{word} & hours_{word})" for word in _BITMAP_WORDS
    )
    return (
        salted_patterns.join(replicated_calendars, ["band", "lane"])
        .selectExpr("*", f"{off_calendar_count} AS stray", f"{idle_count} AS idle")
        .filter(
            f"stray <= {_MAX_OFF_CALENDAR_SHARE} * size AND idle <= {_MAX_IDLE_SHARE} * size"
        )
    )


def _patterns_to_calendars(patterns: DataFrame) -> DataFrame:
    return patterns.selectExpr("open AS hours", "standing AS rank")


def _slot_bitmask_exprs(slots_col: str) -> list[str]:
    bit_expr = "shiftleft(1L, slot % 8 * 8 + int(slot DIV 24))"
    return [
        f"aggregate({slots_col}, 0L, (bits, slot) -> bits | if(slot % 24 DIV 8 = {word}, {bit_expr}, 0))"
        f" AS {slots_col}_{word}"
        for word in _BITMAP_WORDS
    ]
