"""Tie-breaking and boundary tests for the quality checks, using hand-computed expected results."""

import math

from barledger.queries.quality import (
    adjustment_drift,
    cross_rate_check,
    frozen_feeds,
    gap_report,
    missing_bars,
    ohlc_violations,
    price_spikes,
    repair_coverage,
    twin_series_groups,
    vendor_clock_shift,
    vendor_disagreement,
    weekly_reconcile,
)
from barledger.queries.serving import hourly_close_grid
from tests.compare import collect_sorted
from tests.zone import bar, hour


def test_cross_rate_check_joins_on_utc_time_with_one_bar_per_pair(spark, zone):
    def add_pair(instrument: str, ticker: str, clock_zone: str, *bars: tuple) -> None:
        zone.symbol(instrument, "jsonfeed", ticker, clock_zone)
        zone.lines(instrument, *bars, vendor="jsonfeed")

    same_instant_later_wall_time = bar("2024-10-21 02:00+02:00", 99)
    add_pair("1", "X/Y", "UTC", bar(hour(0), 2), same_instant_later_wall_time)
    add_pair("2", "Y/X", "UTC", bar(hour(0), 99), bar(hour(1), 0.25), bar(hour(2), 0.5))
    add_pair(
        "3", "Y/Z", "Asia/Tokyo", bar(hour(9), 4), bar(hour(10), 4), bar(hour(11), -4)
    )
    add_pair("4", "X/Z", "UTC", *(bar(hour(n), 8) for n in range(3)))
    add_pair("0", "X/Z", "Moon/Base", bar(hour(0), 99))
    assert collect_sorted(cross_rate_check(spark, zone.land())) == [
        ("X", "Y", "Z", 2, 1, 1.0, 2.0)
    ]


def test_price_spike_must_exceed_threshold_and_have_four_neighbours(spark, zone):
    for instrument, closes in {
        "on the limits": [100, 105, 100, 95, 100, 100, 100],
        "too short": [100, 100, 200, 100],
        "spike": [98, 99, 200, 101, 102],
    }.items():
        zone.lines(
            instrument, *(bar(hour(1000 * n), close) for n, close in enumerate(closes))
        )
    assert collect_sorted(price_spikes(spark, zone.land())) == [
        ("spike", hour(2000), 200, 100, 2)
    ]


def test_clock_shift_ties_prefer_smaller_magnitude_then_negative(spark, zone):
    zone.symbol("AB", "framefeed", "AB=X")
    zone.payload(1, "A/B", bar(hour(0), 1), bar(hour(100), 2))
    out_of_range_bars = [bar(hour(15), 1), bar(hour(115), 2)]
    zone.frame(
        1, "AB=X", *(bar(hour(shift), 1) for shift in (-14, -2, 2)), *out_of_range_bars
    )
    assert collect_sorted(vendor_clock_shift(spark, zone.land())) == [("AB", -2, 1, 0)]


def test_weekly_bar_covers_seven_days_from_its_timestamp(spark, zone):
    zone.lines("GOLD", bar(hour(50), open=2, high=3, low=2, close=4), timeframe="1wk")
    zone.lines(
        "GOLD", *(bar(hour(n), price) for price, n in enumerate([49, 50, 217, 218], 1))
    )
    assert collect_sorted(weekly_reconcile(spark, zone.land())) == [
        ("GOLD", hour(50), 2, 2, 3, 2, 3, 1)
    ]


def test_three_century_gap_is_counted_and_forward_filled(spark, zone):
    zone.lines("GOLD", bar("1900-01-01 00:30", 1), bar("2199-12-30 00:00", 2))
    folder = zone.land()
    weeks = 15_653
    assert collect_sorted(
        gap_report(spark, folder), "missing_hours", "weekday_hours"
    ) == [(weeks * 168 - 1, weeks * 120 - 1)]
    counts_df = (
        hourly_close_grid(spark, folder).groupBy("close_px", "is_filled").count()
    )
    assert collect_sorted(counts_df) == [
        (1, False, 1),
        (1, True, weeks * 168 - 1),
        (2, False, 1),
    ]


def test_ohlc_bounds_are_inclusive_and_nulls_are_not_violations(spark, zone):
    _, _, inverted_line, zero_line, infinite_line = zone.lines(
        "GOLD",
        bar(hour(0), open=1, high=2, low=1, close=2),
        bar(hour(0), 5, high=None, low=math.nan),
        bar(None, open=None, high=1, low=2, close=1.5),
        bar("soon", low=0),
        bar(hour(0), open=math.inf),
    )
    assert collect_sorted(
        ohlc_violations(spark, zone.land()), "line_no", "violation"
    ) == [
        (inverted_line, "close_outside"),
        (inverted_line, "high_below_low"),
        (zero_line, "not_positive"),
        (infinite_line, "not_finite"),
        (infinite_line, "open_outside"),
    ]


def test_missing_bar_must_be_within_series_range_and_one_week_from_existing_bar(
    spark, zone
):
    zone.lines("both sides", bar(hour(0)), bar(hour(336)))
    zone.lines("one side", bar(hour(0)), bar(hour(200)))
    zone.lines("too short", bar(hour(0)), bar(hour(100)))
    assert collect_sorted(missing_bars(spark, zone.land())) == [
        ("both sides", hour(168), 2, 1),
        ("one side", hour(32), 1, 0),
        ("one side", hour(168), 1, 1),
    ]


def test_repair_coverage_counts_only_whole_hours_within_gap(spark, zone):
    zone.lines("GOLD", bar(hour(22)), bar(hour(26)), bar(hour(28)))
    repair_bars = (bar(hour(n)) for n in (22, 23, 23, 24.5, 26))
    zone.frame(
        zone.run(1, "repair"),
        "G=F",
        bar("soon"),
        *repair_bars,
        bar(hour(25), open=None),
    )
    zone.frame(zone.run(2, "hourly"), "G=F", bar(hour(27)))
    assert collect_sorted(repair_coverage(spark, zone.land())) == [
        ("GOLD", hour(22), hour(26), 3, 2, 2),
        ("GOLD", hour(26), hour(28), 1, 0, 1),
    ]


def test_frozen_feed_requires_six_equal_closes_regardless_of_gaps(spark, zone):
    zone.lines("GOLD", *(bar(hour(1000 * n), 1) for n in range(5)))
    zone.lines(
        "GOLD",
        bar(hour(5000), 1, high=None),
        *(bar(hour(5001 + n), 2) for n in range(5)),
    )
    assert collect_sorted(frozen_feeds(spark, zone.land())) == [
        ("GOLD", hour(0), hour(5000), 6, 5, 1)
    ]


def test_vendors_are_compared_on_utc_time_with_inclusive_tolerance(spark, zone):
    zone.symbol("AB", "framefeed", "AB=X", "Asia/Tokyo")
    zone.payload(
        1,
        "A/B",
        *(bar(hour(n), close) for n, close in enumerate([10_001, 9_999, 1, 1])),
    )
    zone.payload(2, "A/B", bar(hour(2), 5_000), bar(hour(2), 0))
    zone.frame(1, "AB=X", *(bar(hour(9 + n), 10_000) for n in range(3)))
    assert collect_sorted(vendor_disagreement(spark, zone.land())) == [
        ("AB", hour(2), 5_000, 10_000, 0.5)
    ]


def test_adjustment_drift_uses_median_ratio_and_flags_only_above_threshold(spark, zone):
    zone.symbol("STEADY", "framefeed", "S")
    zone.lines("STEADY", bar(hour(0), 1000))
    zone.frame(zone.run(1, "repair"), "S", bar(hour(0), 1001))
    zone.lines("GOLD", *(bar(hour(n), 2) for n in range(4)))
    zone.lines("GOLD", bar(hour(4), 2), vendor="jsonfeed")
    zone.frame(
        1, "G=F", *(bar(hour(n), close) for n, close in enumerate([1, 2, 4, 50, 50]))
    )
    assert collect_sorted(adjustment_drift(spark, zone.land())) == [
        ("GOLD", 4, 1.5, True),
        ("STEADY", 1, 1.001, False),
    ]


def test_series_sharing_ten_non_flat_bars_are_grouped_transitively(spark, zone):
    for name, hours in {
        "b": (0, 10),
        "a": (0, 20),
        "C": (10, 29),
        "nine": (20, 40),
    }.items():
        zone.lines(name, *(bar(hour(n), close=2) for n in range(*hours)))
        zone.lines(name, *(bar(hour(n), 5) for n in range(100, 120)))
    assert collect_sorted(twin_series_groups(spark, zone.land())) == [
        ("C", "C", 3, 1),
        ("a", "C", 3, 2),
        ("b", "C", 3, 1),
    ]
