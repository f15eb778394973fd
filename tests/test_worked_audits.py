"""Tests for the landing zone audits, using hand-computed expected results."""

from datetime import datetime

from barledger.queries import inputs
from tests.compare import collect_sorted
from tests.zone import bar, hour


def test_fetch_is_counted_once_under_first_matching_outcome(spark, zone):
    zone.body(zone.run(1, "initial", json_enabled=False), "B/A", None)
    zone.body(1, "A/B", '{"values": []}')
    zone.payload(1, "A/B", bar(hour(0), "x"), bar("soon"))
    zone.payload(1, "A/B", bar(hour(0), high=None))
    for _ in range(2):
        zone.payload(1, "A/B", bar(None, "nan"), fetch_id=99)
    zone.frame(2, "G=F", bar(hour(0)))
    assert collect_sorted(inputs.extract_outcomes(spark, zone.land())) == [
        (1, "framefeed", "initial", 0, 0, 0, 0, 0, 0),
        (1, "jsonfeed", "initial", 5, 1, 1, 1, 1, 1),
    ]


def test_seed_requires_only_one_usable_fetch(spark, zone):
    zone.frame(zone.run(1, "initial"), "G=F", bar(hour(0)), bar("soon"))
    zone.frame(1, "G=F", bar(hour(0)))
    zone.payload(1, "A/B", bar(hour(0), close="x"))
    zone.payload(zone.run(2, "initial", json_enabled=False), "A/B", bar(hour(0)))
    zone.frame(zone.run(3, "hourly"), "G=F", bar(hour(0)), timeframe="1wk")
    assert collect_sorted(inputs.seed_missing_extracts(spark, zone.land())) == [
        ("AB", "jsonfeed", "1h", "A/B", 2, "failed"),
        ("GOLD", "framefeed", "1wk", "G=F", 0, "not_landed"),
    ]


def test_symbol_map_audit_matches_names_exactly_per_vendor(spark, zone):
    zone.symbol("ALIAS", "jsonfeed", "A/B", target=True)
    zone.frame(1, "G=F", bar(None))
    zone.frame(1, "A/B", bar(None), bar(None))
    zone.lines("gold", bar(None), bar("soon"))
    zone.lines(None, bar(None))
    assert collect_sorted(inputs.symbol_map_audit(spark, zone.land())) == [
        ("never_fetched", "jsonfeed", "A/B", 2),
        ("orphan_history", None, "gold", 2),
        ("shared_ticker", "jsonfeed", "A/B", 2),
        ("unknown_target", None, "ALIAS", 1),
        ("unmapped_ticker", "framefeed", "A/B", 1),
    ]


def test_time_format_profile_classifies_raw_timestamp_strings(spark, zone):
    zone.lines(
        "GOLD",
        bar("2024-10-21"),
        bar(" 2024-10-22 "),
        bar(""),
        bar("2024-10-21T25:00Z"),
    )
    zone.frame(
        1, "unmapped", bar("2024-10-21T01:00-04:00"), bar("2024-10-21 02:00:00.000")
    )
    zone.payload(1, "A/B", bar("2024-10-21 03:00:00Z"))
    assert collect_sorted(inputs.time_format_profile(spark, zone.land())) == [
        ("frame_rows", "fraction", False, False, 1, hour(2), hour(2)),
        ("frame_rows", "minute", True, True, 1, hour(1), hour(1)),
        ("history_lines", "broken", False, False, 1, None, None),
        ("history_lines", "date", False, False, 2, hour(0), hour(24)),
        ("history_lines", "missing", False, False, 1, None, None),
        ("json_payloads", "second", False, True, 1, hour(3), hour(3)),
    ]


def test_failure_streak_requires_two_consecutive_failures_in_run_order(spark, zone):
    for run_id, succeeded in enumerate(
        [False, True, False, False, True, False, False, False], 1
    ):
        body = '{"values": [1]}' if succeeded else '{"values": ['
        zone.body(run_id, "A/B", body, fetch_id=100 - run_id)
    zone.body(1, "A/B", '{"values": [', fetch_id=99)
    assert collect_sorted(inputs.fetch_failure_streaks(spark, zone.land())) == [
        ("A/B", 94, 6, 8, 3, None),
        ("A/B", 97, 3, 4, 2, 5),
    ]


def test_clock_collisions_require_distinct_utc_offsets(spark, zone):
    sunday = datetime(2024, 10, 27)
    mixed_offset_times = [
        "2024-10-27 02:00+02:00",
        "2024-10-27 02:00:00.9+01:00",
        "2024-10-27 02:00",
    ]
    same_offset_times = ["2024-10-28 02:00Z", "2024-10-28 02:00-00:00"]
    zone.frame(
        1, "G=F", *(bar(text, None) for text in mixed_offset_times + same_offset_times)
    )
    assert collect_sorted(inputs.clock_collisions(spark, zone.land())) == [
        ("GOLD", "1h", sunday.replace(hour=2), 2, sunday, sunday.replace(hour=1))
    ]


def test_catch_up_plan_selects_smallest_job_with_sufficient_lookback(spark, zone):
    for name, lag_hours in {"a": 24, "b": 24.01, "c": 100, "d": 168, "e": 169}.items():
        zone.symbol(name, "jsonfeed", name)
        zone.symbol(name, "framefeed", name, target=name > "c")
        zone.lines(name, bar(hour(200 - lag_hours)), bar(hour(201)))
    plan_df = inputs.catch_up_plan(spark, zone.land(), as_of=hour(200))
    assert collect_sorted(
        plan_df, "instrument", "vendor", "hours_behind", "needed_job"
    ) == [
        ("AB", "jsonfeed", None, "initial"),
        ("GOLD", "framefeed", None, "initial"),
        ("a", "jsonfeed", 24, "hourly"),
        ("b", "jsonfeed", 25, "repair"),
        ("c", "jsonfeed", 100, "repair"),
        ("d", "framefeed", 168, "repair"),
        ("d", "jsonfeed", 168, "initial"),
        ("e", "framefeed", 169, "initial"),
        ("e", "jsonfeed", 169, "initial"),
    ]
