import random
from statistics import stdev

import pytest

from barledger.queries.serving import bar_indicators
from tests.compare import collect_sorted
from tests.zone import bar, hour


def test_indicators_match_python_reference_on_long_series_with_gaps(spark, zone):
    rng = random.Random(0)
    hours = sorted(rng.sample(range(6000), 2400)) + [500_000]
    closes = [rng.uniform(90, 110) for _ in hours]
    closes[100], closes[700:740] = 1e60, [100.0] * 40
    weekly_closes = {168 * week: float(week) for week in (1, 2, 3, 20)}
    zone.lines(
        "GOLD",
        *(
            bar(hour(offset), close)
            for offset, close in zip(hours, closes, strict=True)
        ),
    )
    zone.lines(
        "GOLD",
        *(bar(hour(offset), close) for offset, close in weekly_closes.items()),
        timeframe="1wk",
    )

    moves = [
        None,
        *(curr / prev for prev, curr in zip(closes, closes[1:], strict=False)),
    ]
    ema = closes[0]
    rows = collect_sorted(bar_indicators(spark, zone.land()).drop("instrument"))
    for i, (offset, close, row) in enumerate(zip(hours, closes, rows, strict=True)):
        ema = 0.08 * close + 0.92 * ema
        volatility = stdev(moves[i - 23 : i + 1]) if i >= 24 else None
        weekly_close = max(
            (close for start, close in weekly_closes.items() if start + 168 <= offset),
            default=None,
        )
        assert row[0] == hour(offset)
        expected = (close, moves[i], volatility, ema, weekly_close)
        assert list(row[1:]) == [
            value and pytest.approx(value, rel=1e-12) for value in expected
        ]


def test_weekly_close_applies_from_week_end_and_invalid_closes_are_skipped(spark, zone):
    zone.lines("GOLD", bar(hour(0), 7), bar(hour(1), 0), timeframe="1wk")
    zone.lines("GOLD", bar(hour(167), 100), bar(hour(167.5), -1), bar(hour(168), 200))
    zone.lines("OTHER", bar(hour(200), 5))
    assert collect_sorted(bar_indicators(spark, zone.land())) == [
        ("GOLD", hour(167), 100, None, None, 100, None),
        ("GOLD", hour(168), 200, 2, None, pytest.approx(108), 7),
        ("OTHER", hour(200), 5, None, None, 5, None),
    ]
