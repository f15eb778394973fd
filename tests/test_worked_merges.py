"""Tests for the merge reports, using hand-computed expected results."""

import math

from barledger.queries import history
from barledger.queries.inputs import history_preflight
from tests.compare import collect_sorted
from tests.zone import bar, hour

FRACTIONAL_TIME = hour(0).replace(microsecond=700_000)


def test_hourly_run_totals_attribute_each_key_to_its_first_run(spark, zone):
    zone.lines("GOLD", bar(hour(0)), bar(hour(0)), bar(hour(1), close=None))
    zone.frame(
        zone.run(1, "hourly"),
        "G=F",
        bar(FRACTIONAL_TIME),
        bar(hour(1)),
        bar(hour(1)),
        bar(None),
    )
    zone.run(2, "hourly")
    zone.frame(zone.run(3, "repair"), "G=F", bar(hour(2)))
    zone.frame(
        zone.run(4, "hourly"), "G=F", bar(hour(1)), bar(hour(2)), bar("x"), bar(hour(3))
    )
    assert collect_sorted(history.hourly_run_totals(spark, zone.land())) == [
        (1, 4, 3, 1, 2),
        (2, 0, 0, 0, 2),
        (4, 2, 2, 1, 3),
    ]


def test_change_feed_skips_reverted_bars(spark, zone):
    zone.lines("GOLD", bar(hour(0), 1), bar(hour(1), 1))
    zone.lines("GOLD", bar(hour(2), 1), vendor="other")
    zone.frame(
        zone.run(1, "hourly"), "G=F", bar(hour(0), 9), bar(hour(1), 1, high=None)
    )
    zone.frame(
        zone.run(2, "hourly"), "G=F", bar(hour(0), 1), bar(hour(2), 1), bar(hour(3), 4)
    )
    changes_df = history.hourly_change_feed(spark, zone.land())
    assert collect_sorted(
        changes_df, "bar_time", "high_px", "change_type", "old_close_px", "old_vendor"
    ) == [
        (hour(1), None, "update", 1, "framefeed"),
        (hour(2), 1, "update", 1, "other"),
        (hour(3), 4, "insert", None, None),
    ]


def test_repair_net_added_can_be_negative_after_deduplication(spark, zone):
    zone.lines("GOLD", *[bar(hour(0))] * 3, bar("soon"))
    zone.lines(None, bar(None), timeframe=None)
    zone.frame(
        zone.run(1, "repair"),
        "G=F",
        bar(hour(0)),
        bar(FRACTIONAL_TIME),
        bar(hour(5), close=None),
    )
    assert collect_sorted(history.repair_net_added(spark, zone.land())) == [
        (None, None, 1, 0, 1, 0),
        ("GOLD", "1h", 3, 2, 2, -1),
    ]


def test_complete_only_repair_avoids_repair_damage_to_open_and_close(spark, zone):
    zone.lines("AB", bar(hour(0), 1, low=None), bar(hour(1), 2), bar(hour(2), 3))
    zone.payload(
        zone.run(1, "repair", json_enabled=False),
        "A/B",
        bar(hour(0), 7, open="nan", low="nan"),
        bar(hour(1), "nan"),
        bar(hour(1), 8),
        bar(hour(2), 9, high="nan"),
    )
    folder = zone.land()
    assert collect_sorted(history.repair_damage(spark, folder)) == [
        ("AB", "1h", hour(0), "open", 1, "jsonfeed"),
        ("AB", "1h", hour(2), "high", 3, "jsonfeed"),
    ]
    assert collect_sorted(
        history.complete_only_repair(spark, folder), "bar_time", "open_px", "high_px"
    ) == [
        (hour(0), 1, 1),
        (hour(1), 8, 8),
        (hour(2), 9, None),
    ]


def test_reseed_diff_compares_last_seed_bar_per_second(spark, zone):
    zone.lines("GOLD", *(bar(hour(n), 1) for n in range(4)), vendor="other")
    seed_bars = (
        bar(hour(0), 9),
        bar(FRACTIONAL_TIME, 1),
        bar(hour(1), 1, low=None),
        bar(hour(2), 2),
    )
    zone.frame(zone.run(1, "initial"), "G=F", *seed_bars)
    zone.frame(1, "G=F", bar(hour(0)), timeframe="1wk")
    assert collect_sorted(history.reseed_diff(spark, zone.land())) == [
        ("GOLD", "1h", 1, 0, 1, 2, hour(1)),
        ("GOLD", "1wk", 0, 1, 0, 0, None),
    ]


def test_preflight_reports_all_issues_per_line(spark, zone):
    first_line, fractional_line, retained_line, missing_open_line = zone.lines(
        "GOLD",
        bar(hour(0)),
        bar(FRACTIONAL_TIME),
        bar(hour(0), math.inf),
        bar(hour(0), open=math.nan),
    )
    blank_time_line, invalid_time_line = zone.lines(
        None, bar(" ", close=None), bar("2024-02-30")
    )
    assert collect_sorted(history_preflight(spark, zone.land())) == [
        (first_line, "superseded", retained_line),
        (fractional_line, "fractional_time", None),
        (fractional_line, "superseded", retained_line),
        (missing_open_line, "missing_open", None),
        (blank_time_line, "missing_close", None),
        (blank_time_line, "missing_time", None),
        (blank_time_line, "no_series", None),
        (invalid_time_line, "broken_time", None),
        (invalid_time_line, "no_series", None),
    ]
