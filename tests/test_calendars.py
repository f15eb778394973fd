import random
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from barledger.queries.models import session_outages, trading_calendar_model
from tests.compare import collect_sorted
from tests.zone import LandingZoneBuilder, bar, hour


def add_hourly_bars(
    zone: LandingZoneBuilder, instrument: str, hours, vendor: str = "framefeed"
) -> None:
    zone.symbol(instrument, vendor, instrument)
    zone.lines(instrument, *(bar(hour(offset)) for offset in hours), vendor=vendor)


def test_infers_synthetic_calendars_and_distinguishes_outages_from_closures(
    spark, zone
):
    rng = random.Random(0)
    # Five weeks spanning DST transitions in both New York and Sydney.
    timestamps = [
        datetime(2024, 10, 1, tzinfo=UTC) + timedelta(hours=n)
        for n in range(5 * 168 + 48)
    ]
    new_york = ZoneInfo("America/New_York")

    def is_exchange_open(ts: datetime) -> bool:
        local_time = ts.astimezone(new_york)
        return local_time.weekday() < 5 and 9 <= local_time.hour < 16

    def is_weekday(ts: datetime) -> bool:
        return ts.weekday() < 5

    def add_instrument(
        name: str, timezone: str, is_open, timestamps=timestamps, drop_rate=0.02
    ) -> None:
        zone.symbol(name, "framefeed", name, timezone)
        sampled = [ts for ts in timestamps if is_open(ts) and rng.random() >= drop_rate]
        local_times = (
            ts.astimezone(ZoneInfo(timezone)).replace(tzinfo=None) for ts in sampled
        )
        zone.lines(name, *map(bar, local_times))

    for i, timezone in enumerate(["UTC", "UTC", "Australia/Sydney", "Asia/Tokyo"]):
        add_instrument(f"share {i}", "America/New_York", is_exchange_open)
        add_instrument(f"pair {i}", timezone, is_weekday)
    add_instrument("coin", "UTC", lambda ts: True)
    week_with_missing_day = [ts for ts in timestamps[:168] if ts.day != 3]
    add_instrument(
        "pair with outage", "UTC", is_weekday, week_with_missing_day, drop_rate=0
    )

    folder = zone.land()
    calendars = {
        row.instrument: row for row in trading_calendar_model(spark, folder).collect()
    }
    groups = {
        (name.split()[0], row.calendar_size, row.calendar_id)
        for name, row in calendars.items()
    }
    assert [group[:2] for group in sorted(groups)] == [
        ("coin", 1),
        ("pair", 5),
        ("share", 4),
    ]
    assert (
        calendars["share 0"].sessions
        == "Mon 14-21, Tue 14-21, Wed 14-21, Thu 14-21, Fri 14-21"
    )
    assert (calendars["share 0"].clock, calendars["pair 2"].clock) == ("local", "utc")
    outage = calendars["pair with outage"]
    assert (outage.missing_hours, outage.closed_hours, outage.stray_hours) == (
        24,
        48,
        0,
    )

    gaps = session_outages(spark, folder).collect()
    for name, row in calendars.items():
        assert (
            sum(gap.missing_hours for gap in gaps if gap.instrument == name)
            == row.missing_hours
        )


def test_detects_hundreds_of_calendars_and_their_outages(spark, zone):
    rng = random.Random(0)
    for calendar in range(300):
        slots = sorted(rng.sample(range(168), 20))
        three_weeks = [168 * week + slot for week in range(3) for slot in slots]
        for member in range(3):
            add_hourly_bars(zone, f"{calendar} {member}", three_weeks)
        add_hourly_bars(zone, f"{calendar} with outage", slots[:8] + slots[11:])
    folder = zone.land()
    sizes_df = trading_calendar_model(spark, folder).groupBy("calendar_id").count()
    assert collect_sorted(sizes_df, "count") == [(4,)] * 300
    assert collect_sorted(
        session_outages(spark, folder), "instrument", "missing_hours"
    ) == sorted((f"{calendar} with outage", 3) for calendar in range(300))


def test_outages_include_isolated_gaps_and_feed_failures_but_not_holidays(spark, zone):
    def get_session_hours(days) -> set[int]:
        """Return the hour offsets of a six-hour session spanning midnight for each day."""
        return {24 * day + 21 + offset for day in days for offset in range(6)}

    holiday, isolated_gap, feed_outage, other_vendor_outage = (
        get_session_hours([day]) for day in (8, 10, 15, 22)
    )
    exchange_hours = (
        get_session_hours(day for day in range(35) if day % 7 < 5)
        - holiday
        - feed_outage
    )
    weekday_hours = {offset for offset in range(35 * 24) if offset % 168 < 120}
    for member in range(4):
        add_hourly_bars(
            zone,
            f"share {member}",
            exchange_hours - (isolated_gap if member == 0 else set()),
        )
        outage_day = range(min(other_vendor_outage) - 21, min(other_vendor_outage) + 3)
        add_hourly_bars(
            zone,
            f"pair {member}",
            weekday_hours.difference(outage_day),
            vendor="jsonfeed",
        )
    add_hourly_bars(zone, "coin", set(range(35 * 24)) - feed_outage)

    folder = zone.land()
    assert collect_sorted(
        session_outages(spark, folder), "instrument", "missing_hours"
    ) == [
        ("coin", 6),
        *((f"pair {member}", 24) for member in range(4)),
        *((f"share {member}", 6) for member in (0, 0, 1, 2, 3)),
    ]
    shares_df = trading_calendar_model(spark, folder).filter("instrument LIKE 'share%'")
    assert collect_sorted(
        shares_df, "holiday_hours", "expected_hours", "missing_hours"
    ) == [
        *[(6, 144, 6)] * 3,
        (6, 144, 12),
    ]
