import random
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from barledger import Landing
from barledger.functions.times import (
    HOUR,
    WEEK,
    month_label,
    period_start,
    truncate_to_second,
)
from barledger.queries.serving import history_to_utc
from barledger.sources.history import history_lines
from barledger.sources.normalise import with_utc_offset
from tests.compare import collect_sorted
from tests.plain import parse_time
from tests.zone import bar

# Synthetic timestamp strings; most are intentionally malformed.
TIME_TEXTS = [
    *(
        None,
        "",
        "   ",
        "\t",
        "2024-01-01",
        " 2024-01-01 ",
        "2024-01-01T10:00",
        "2024-01-01t10:00",
    ),
    *(
        "2024-01-01 10:00Z",
        "2024-01-01 10:00:00.7-04:00",
        "2024-01-01 10:00:00.1234567",
    ),
    *(
        "2024-01-01Z",
        "2024-01-01-04:00",
        "2024-01-01 10:00+18:00",
        "2024-01-01 10:00-18:01",
    ),
    *(
        "2024-01-01 24:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:60",
        "2023-02-29",
        "2024-02-29",
    ),
    *(
        "1899-12-31",
        "1900-01-01 00:00+18:00",
        "2199-12-31 23:59:59.999999",
        "2200-01-01",
    ),
    *(
        "2024-1-1",
        "2024-01-01\n",
        "２０２４-01-01",
        "2024-01-01  10:00",
        "2024-03-10 02:30:00",
    ),
    *(
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00 +01:00",
        "2024-01-01 10:00+0100",
        "now",
    ),
]


def generate_mutations(text: str, count: int) -> list[str]:
    rng = random.Random(0)
    positions = [rng.randrange(len(text)) for _ in range(count)]
    return [
        text[:pos]
        + rng.choice(["", *"01239 -+:.TZ"])
        + text[pos + rng.choice([0, 1, 1, 7]) :]
        for pos in positions
    ]


def test_timestamp_parsing_matches_python_reference(spark, zone):
    texts = TIME_TEXTS + generate_mutations("2024-10-27 02:30:15.250000+01:00", 2000)
    line_nos = zone.lines("GOLD", *map(bar, texts))
    lines_df = with_utc_offset(history_lines(Landing(spark, zone.land())))
    assert collect_sorted(
        lines_df, "line_no", "time_text", "bar_time", "utc_offset", "time_broken"
    ) == [
        (line_no, text, *parse_time(text))
        for line_no, text in zip(line_nos, texts, strict=True)
    ]


def test_time_arithmetic_ignores_session_timezone(spark, zone):
    zone.lines("GOLD", bar("2024-03-10 02:30:15.7"), bar("1969-12-31 23:59:59.5"))
    result_df = history_lines(Landing(spark, zone.land())).selectExpr(
        f"string({truncate_to_second('bar_time')})",
        f"string({period_start('bar_time', HOUR)})",
        f"string({period_start('bar_time', WEEK)})",
        month_label("bar_time"),
    )
    assert collect_sorted(result_df) == [
        (
            "1969-12-31 23:59:59",
            "1969-12-31 23:00:00",
            "1969-12-29 00:00:00",
            "1969-12",
        ),
        (
            "2024-03-10 02:30:15",
            "2024-03-10 02:00:00",
            "2024-03-04 00:00:00",
            "2024-03",
        ),
    ]


def test_utc_conversion_uses_earlier_offset_at_dst_transitions(spark, zone):
    days = [
        datetime(2024, *day)
        for day in [(3, 10), (3, 31), (4, 7), (10, 6), (10, 27), (11, 3)]
    ]
    local_times = [
        day + timedelta(minutes=30 * step) for day in days for step in range(9)
    ]
    tz_names = ["America/New_York", "Australia/Lord_Howe", "EST", "Europe/Berlin"]
    for tz_name in [*tz_names, "Moon/Base", "+02:00"]:
        zone.symbol(tz_name, "framefeed", tz_name, clock_zone=tz_name)
        zone.lines(tz_name, *map(bar, local_times))

    def to_utc(tz_name: str, time: datetime) -> datetime:
        return (
            time.replace(tzinfo=ZoneInfo(tz_name)).astimezone(UTC).replace(tzinfo=None)
        )

    utc_df = history_to_utc(spark, zone.land()).filter("utc_time IS NOT NULL")
    assert collect_sorted(utc_df, "instrument", "bar_time", "utc_time") == [
        (tz_name, time, to_utc(tz_name, time))
        for tz_name in tz_names
        for time in local_times
    ]
