"""Tests for the serving and live tables, using hand-computed expected results."""

from datetime import date

from barledger.queries import live, serving
from tests.compare import collect_sorted
from tests.zone import bar, hour


def test_last_n_bars_ranks_after_deduplication(spark, zone):
    zone.lines(
        "GOLD", bar(hour(2), 1), bar(hour(0), 2), bar(hour(2), 3), bar(hour(1), 4)
    )
    zone.lines("GOLD", bar(hour(9), open=None))
    zone.lines("Gold", bar(hour(0), 5))
    latest_df = serving.last_n_bars(spark, zone.land(), count=2)
    assert collect_sorted(latest_df, "instrument", "recency", "close_px") == [
        ("GOLD", 1, 3),
        ("GOLD", 2, 4),
        ("Gold", 1, 5),
    ]


def test_currency_values_use_lexicographically_smallest_shortest_path(spark, zone):
    closes = {
        "A/X": 2,
        "Y/A": 4,
        "Z/X": 8,
        "Y/Z": 99,
        "X/Z": 99,
        "P/Q": 3,
        "Q/Q": 1,
        "A/R": -1,
    }
    for index, (ticker, close) in enumerate(closes.items()):
        zone.symbol(f"pair {index}", "jsonfeed", ticker)
        zone.lines(f"pair {index}", bar(hour(0), close), bar(hour(1), 0))
    assert collect_sorted(serving.currency_values(spark, zone.land())) == [
        ("A", "A", 0, None, 1),
        ("P", "A", None, None, None),
        ("Q", "A", None, None, None),
        ("X", "A", 1, "A", 0.5),
        ("Y", "A", 1, "A", 4),
        ("Z", "A", 2, "X", 4),
    ]


def test_extracts_are_normalised_once_per_instrument_with_error_flags(spark, zone):
    zone.symbol("ALIAS", "framefeed", "G=F")
    for _ in range(2):
        zone.frame(1, "G=F", bar("2024-10-21T02:00+02:00", 2), fetch_id=7)
    zone.payload(1, "A/B", bar("soon", " 1e1 "), bar(None, "x"))
    zone.payload(1, "B/A", bar(hour(0)))
    columns = (
        "instrument",
        "bar_pos",
        "bar_time",
        "close_px",
        "time_broken",
        "price_broken",
    )
    assert collect_sorted(
        serving.normalised_extracts(spark, zone.land()), *columns
    ) == [
        ("AB", 0, None, 10, True, False),
        ("AB", 1, None, None, False, True),
        ("ALIAS", 0, hour(2), 2, False, False),
        ("GOLD", 0, hour(2), 2, False, False),
    ]


def test_latest_bar_is_overwritten_by_correction_but_not_by_older_bar(spark, zone):
    zone.symbol("AB", "framefeed", "AB=X")
    zone.frame(2, "AB=X", bar("soon"), bar(hour(1), 3))
    zone.payload(2, "A/B", bar("2024-10-21 01:00:00.9", 2), bar(hour(2), "nan"))
    zone.payload(3, "A/B", bar(hour(0), 4))
    assert collect_sorted(live.stream_latest_bar(spark, zone.land())) == [
        (hour(1), 3, 3, 3, 3, "AB", "1h", "framefeed", 2)
    ]


def test_correction_can_lower_daily_high(spark, zone):
    zone.frame(2, "G=F", bar(hour(23), 5, low=None))
    zone.frame(
        1,
        "G=F",
        bar(hour(0), 2, open=3),
        bar(hour(23), 99),
        bar(hour(24), 7, high=None),
    )
    assert collect_sorted(live.stream_daily_bars(spark, zone.land())) == [
        ("GOLD", date(2024, 10, 21), 3, 5, 2, 5, 2),
        ("GOLD", date(2024, 10, 22), 7, None, 7, 7, 1),
    ]


def test_fetch_is_late_only_when_delay_exceeds_one_hour(spark, zone):
    zone.payload(
        zone.run(1, "hourly"), "A/B", bar("soon", "x"), bar(None), landed_at=hour(1)
    )
    for _ in range(2):
        zone.body(1, "unmapped", None, landed_at=hour(1.5), fetch_id=7)
    zone.frame(2, "G=F", bar(hour(0), None), landed_at=hour(50))
    assert collect_sorted(live.stream_feed_health(spark, zone.land())) == [
        ("framefeed", hour(50), 1, 0, 0, 1, 0),
        ("jsonfeed", hour(1), 2, 1, 1, 2, 1),
    ]
