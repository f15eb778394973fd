"""Tests for the bar log queries, using hand-computed expected results."""

import pytest

from barledger.queries import bar_log
from tests.compare import collect_sorted
from tests.zone import bar, hour


@pytest.fixture
def corrected(zone) -> str:
    """Landing zone with revised prices: 1, 1, 2, 1 at hour 0; 5, 5, 6 at hour 1. Run 2 lands last."""
    zone.frame(zone.run(1, "initial"), "G=F", bar(hour(0), 1), landed_at=hour(1))
    zone.frame(
        zone.run(2, "hourly"),
        "G=F",
        bar(hour(0), 1),
        bar(hour(1), 5),
        landed_at=hour(9),
    )
    zone.frame(
        zone.run(3, "hourly"), "G=F", bar(hour(0), 2), bar(None), landed_at=hour(3)
    )
    bars_with_duplicate = (
        bar(hour(0), 1),
        bar(hour(1), 5),
        bar("2024-10-21 01:00:00.5", 6),
    )
    zone.frame(zone.run(4, "hourly"), "G=F", *bars_with_duplicate, landed_at=hour(4))
    return zone.land()


@pytest.mark.parametrize(("as_of", "known"), [(2, (1, False)), (3, (2, True))])
def test_history_as_of_uses_bars_landed_at_or_before_cutoff(
    spark, corrected, as_of, known
):
    as_of_df = bar_log.history_as_of(spark, corrected, hour(as_of))
    assert collect_sorted(as_of_df, "bar_time", "close_px", "revised_later") == [
        (hour(0), *known)
    ]


def test_reverted_value_creates_new_bar_version(spark, corrected):
    columns = (
        "bar_time",
        "version_no",
        "close_px",
        "from_run_id",
        "to_run_id",
        "deliveries",
    )
    assert collect_sorted(bar_log.bar_versions(spark, corrected), *columns) == [
        (hour(0), 1, 1, 1, 3, 2),
        (hour(0), 2, 2, 3, 4, 1),
        (hour(0), 3, 1, 4, None, 1),
        (hour(1), 1, 5, 2, 4, 2),
        (hour(1), 2, 6, 4, None, 1),
    ]


def test_rows_per_series_counts_null_times_as_rows_but_not_distinct_times(
    spark, corrected
):
    fractional_time = hour(1).replace(microsecond=500_000)
    assert collect_sorted(bar_log.rows_per_series(spark, corrected)) == [
        ("hourly", "framefeed", "GOLD", "1h", 3, 7, 3, hour(0), fractional_time),
        ("initial", "framefeed", "GOLD", "1h", 1, 1, 1, hour(0), hour(0)),
    ]


def test_fetch_window_yield_counts_depth_in_distinct_timestamps(spark, corrected):
    assert collect_sorted(bar_log.fetch_window_yield(spark, corrected)) == [
        ("framefeed", 0, 1, 2, 1),
        ("framefeed", 1, 0, 1, 1),
    ]


def test_quarantine_recovery_skips_keys_with_accepted_bars(spark, zone):
    zone.run(1, "initial")
    zone.frame(1, "G=F", bar(hour(1), 1), bar(hour(2), 1), bar("x"), fetch_id=7)
    quarantined = (bar(hour(0), 3), bar(hour(2), 3), bar(hour(3), open=None))
    zone.frame(
        zone.run(2, "hourly"),
        "G=F",
        bar(hour(0), 2),
        bar("x"),
        *quarantined,
        fetch_id=8,
    )
    recovered_df = bar_log.quarantine_recovery(spark, zone.land())
    assert collect_sorted(
        recovered_df, "bar_time", "close_px", "run_id", "fetch_id"
    ) == [
        (hour(1), 1, 1, 7),
        (hour(2), 3, 2, 8),
    ]


def test_bar_is_unfinished_until_full_hour_has_elapsed(spark, zone):
    zone.symbol("EAST", "framefeed", "E", "Asia/Tokyo", target=True)
    zone.symbol("NOWHERE", "framefeed", "E", None, target=True)
    zone.frame(zone.run(1, "hourly"), "G=F", bar(hour(0)), landed_at=hour(0.5))
    zone.frame(
        zone.run(2, "hourly"), "G=F", bar(hour(0)), bar(hour(2)), landed_at=hour(1)
    )
    zone.frame(2, "E", bar(hour(9)), landed_at=hour(1 - 0.5 / 3600))
    unfinished_df = bar_log.unfinished_bars(spark, zone.land())
    assert collect_sorted(unfinished_df, "instrument", "bar_time", "seconds_seen") == [
        ("EAST", hour(9), 3599),
        ("GOLD", hour(2), -3600),
    ]
