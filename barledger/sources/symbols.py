"""Helpers for the symbol map, which maps vendor tickers to instruments and time zones.

The map grows with the number of instruments, so it has no broadcast hint. Spark broadcasts it
while it is under the size threshold; above that, adaptive query execution handles ticker skew.
"""

from pyspark.sql import DataFrame, SparkSession

from barledger.functions.times import to_utc

# Bar start time in UTC. Requires `with_utc_offset` and a join to the output of `with_known_zone`.
INSTANT = to_utc("bar_time", "utc_offset", "known_zone")

# IANA names that Spark accepts although Java does not list them.
_FIXED_OFFSET_ZONES = "EST,MST,HST"


def join_symbol_map(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Join on vendor and ticker, returning one row per bar and mapped instrument."""
    return bars.join(symbol_map, ["vendor", "ticker"])


def with_target_flag(symbol_map: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `is_target`, which flags instruments whose hourly frames should be ingested.

    Uses a semi join and an anti join because an outer join would distort Spark's size estimate.
    """
    instruments = targets.distinct()
    matched = symbol_map.join(instruments, "instrument", "left_semi").selectExpr(
        "*", "true AS is_target"
    )
    return matched.union(
        symbol_map.join(instruments, "instrument", "left_anti").selectExpr("*", "false")
    )


def with_known_zone(symbol_map: DataFrame) -> DataFrame:
    """Add `known_zone`: `clock_zone`, or null for an invalid time zone that would fail the job."""
    is_known = f"array_contains(split('{_zone_names(symbol_map.sparkSession)}', ','), clock_zone)"
    return symbol_map.selectExpr("*", f"if({is_known}, clock_zone, NULL) AS known_zone")


def _zone_names(spark: SparkSession) -> str:
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return f"{zone_ids},{_FIXED_OFFSET_ZONES}"
