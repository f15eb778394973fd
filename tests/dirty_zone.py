"""Generate a small, random, fully synthetic landing zone with frequent data quality issues.

Timestamps cluster around DST transitions and the queries' default dates, and prices are drawn
from a small set, to produce key collisions and ties.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.zone import LandingZoneBuilder

_START_TIMES = [
    datetime(2024, 3, 9, 22),
    datetime(2024, 3, 30, 23),
    datetime(2024, 9, 30, 20),
    datetime(2024, 10, 9, 8),
    datetime(2024, 10, 16, 8),
    datetime(2024, 10, 23, 8),
    datetime(2024, 10, 26, 22),
    datetime(2024, 11, 2, 22),
]
_TIME_ZONES = [
    "UTC",
    "UTC",
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kolkata",
    "Moon/Base",
    None,
]
_PAIRS = [
    "A/B",
    "B/A",
    "B/C",
    "C/A",
    "C/D",
    "D/A",
    "D/É",
    "É/F",
    "X/Y",
    "A/A",
    "A/",
    "A/B/C",
]
_UNPARSEABLE_TIMES = [
    *(
        None,
        "",
        "  ",
        "pending",
        "2024-02-30 10:00:00",
        "2024-10-23 24:00:00",
        "1899-12-31",
    ),
    *(
        "2024-10-23+01:00",
        "2024-10-23 10:00+18:30",
        "2024-10-23 10:00:00\n",
        "2024-10-23 10",
    ),
]
_OFFSETS = ["Z", "+00:00", "-00:00", "+01:00", "+02:00", "-04:00", "+05:30"]
_EDGE_CASE_PRICES = [
    None,
    None,
    math.nan,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    50.0,
]
_EDGE_CASE_JSON_PRICES = [
    None,
    "",
    "n/a",
    "1.5d",
    "nan",
    "-NaN",
    "inf",
    " 2 ",
    ".5",
    "1e1",
    True,
    [1],
]
_BODIES_WITHOUT_BARS = [
    *(
        None,
        "",
        "<html>",
        '{"values": [{"datetime": "2024-10-23"}',
        '{"values": []}',
        "[]",
    ),
    *(
        '{"values": null}',
        '{"code": 429, "message": "slow down"}',
        '{"code": "7", "values": 1}',
    ),
]
_CELL_FIELDS = [
    "Open",
    "High",
    "Low",
    "Close",
    "close",
    "Close",
    "Adj Close",
    "CLOSE",
    None,
]


def build_dirty_zone(folder: Path, seed: int) -> LandingZoneBuilder:
    return _DirtyZoneBuilder(LandingZoneBuilder(folder), random.Random(seed)).build()


class _DirtyZoneBuilder:
    def __init__(self, zone: LandingZoneBuilder, chance: random.Random):
        self.zone = zone
        self.chance = chance
        self.pick = chance.choice
        self.instruments = [f"I{i}" for i in range(len(_PAIRS))] + ["i0 ", 'Ü,"x"']
        self.frame_tickers = [f"T{i}" for i in range(9)]

    def build(self) -> LandingZoneBuilder:
        self.add_symbols()
        self.add_extracts()
        self.add_history()
        self.add_triangle()
        for name in ("json_payloads", "frame_rows", "wide_frames", "hourly_targets"):
            rows = self.zone.rows[name]
            rows += self.chance.sample(rows, len(rows) // 6)
        for rows in self.zone.rows.values():
            self.chance.shuffle(rows)
        return self.zone

    def add_symbols(self) -> None:
        for instrument, pair in zip(self.instruments, [*_PAIRS, "A/B"], strict=False):
            self.zone.symbol(
                instrument, "jsonfeed", pair, self.pick(["UTC"] * 7 + _TIME_ZONES)
            )
        for instrument in self.instruments[1:]:
            ticker = self.pick(self.frame_tickers[1:])
            self.zone.symbol(
                instrument, "framefeed", ticker, self.pick(_TIME_ZONES), self.odds(0.7)
            )
        self.zone.symbol("IDLE", "framefeed", "NEVER", target=True)
        self.zone.symbol("ELSE", "thirdfeed", "T1", target=True)

    def add_extracts(self) -> None:
        jobs = ["initial", "other", *["hourly", "hourly", "repair"] * 4]
        jobs = ["hourly", "initial", *self.chance.sample(jobs, len(jobs))]
        fetch_ids = [self.chance.sample(range(1, 9000), 400) for _ in range(2)]
        for run_id, job in enumerate([*jobs, None], start=10):
            started_at = datetime(2024, 10, 23, 9) + timedelta(hours=12 * (run_id - 10))
            if job:
                self.zone.run(run_id, job, self.odds(0.8), started_at)
            for _ in range(20):
                landed_at = started_at + timedelta(
                    hours=self.pick([0.001, 1, 1, 1.5, 25, 60])
                )
                ticker = self.pick([*_PAIRS, "a/b"])
                self.zone.body(
                    run_id, ticker, self.body(), landed_at, fetch_ids[0].pop()
                )
                self.zone.frame(
                    run_id,
                    self.pick(self.frame_tickers),
                    *map(self.bar, self.times(8)),
                    timeframe=self.pick(["1h"] * 6 + ["1wk", "1wk", "1H"]),
                    landed_at=landed_at,
                    fetch_id=fetch_ids[1].pop(),
                )
            rows = [(self.time_text(time), self.cells()) for time in self.times(12)]
            self.zone.wide_frame(run_id, *rows)

    def add_history(self) -> None:
        feeds = [
            [self.bar(start + timedelta(hours=n)) for n in range(20, 44)]
            for start in _START_TIMES
        ]
        for instrument in [*self.instruments, "RETIRED", "", None]:
            for _ in range(16):
                self.zone.lines(
                    instrument,
                    *map(self.bar, self.times(12)),
                    timeframe=self.pick(["1h"] * 14 + ["1wk", "1H", "", None]),
                    vendor=self.pick(["jsonfeed"] * 4 + ["framefeed"] * 3 + ["", None]),
                )
            mondays = [
                start.date() - timedelta(start.weekday()) for start in _START_TIMES
            ]
            weekly_bars = [
                (str(monday), *self.prices())
                for monday in mondays[: self.pick(range(7))]
            ]
            self.zone.lines(instrument, *weekly_bars, timeframe="1wk")
            for feed in self.chance.sample(feeds, self.pick([0, 1, 2])):
                self.zone.lines(instrument, *feed[self.pick([0, 0, 4, 8]) :])
            stale_bars = [
                (str(time), 1.0, self.price(), 1.0, 1.0) for time in self.times(12)
            ]
            self.zone.lines(instrument, *stale_bars)

    def add_triangle(self) -> None:
        """Add time-aligned bars for a currency triangle, since random timestamps rarely align."""
        for pair in ("P/Q", "Q/R", "R/P"):
            self.zone.symbol(pair, "jsonfeed", pair)
            hours = (_START_TIMES[2] + timedelta(hours=offset) for offset in range(60))
            self.zone.lines(pair, *map(self.bar, hours), vendor="jsonfeed")

    def times(self, max_count: int) -> list[datetime]:
        start = self.pick(_START_TIMES) + timedelta(
            hours=self.pick([0, 0, 1, 2, 3, 0.5])
        )
        steps = range(self.chance.randint(1, max_count))
        return [start + timedelta(hours=step - self.odds(0.1)) for step in steps]

    def time_text(self, time: datetime) -> str | None:
        if self.odds(0.05):
            return self.pick(_UNPARSEABLE_TIMES)
        if self.odds(0.02):
            return f"{time:%Y-%m-%d}"
        text = f"{time:%Y-%m-%d}{self.pick('   T')}{time:%H:%M}"
        text += self.pick([":00"] * 8 + ["", ":00.000", ":00.7", ":00.250000"])
        text += self.pick(_OFFSETS) if self.odds(0.2) else ""
        return f" {text} " if self.odds(0.05) else text

    def price(self) -> float | None:
        return self.pick(
            _EDGE_CASE_PRICES if self.odds(0.1) else [1.0, 1.0, 1.0004, 1.03, 1.25]
        )

    def prices(self) -> list[float | None]:
        return (
            [1.0, 1.25, 1.0, 1.03]
            if self.odds(0.3)
            else [self.price() for _ in range(4)]
        )

    def bar(self, time: datetime) -> tuple:
        return (self.time_text(time), *self.prices())

    def body(self) -> str | None:
        if self.odds(0.25):
            return self.pick(_BODIES_WITHOUT_BARS)
        values = [self.element(time) for time in reversed(self.times(8))]
        return json.dumps(
            {"values": values, "status": "ok"}, indent=self.pick([None, 1])
        )

    def element(self, time: datetime):
        if self.odds(0.01):
            return self.pick([None, 5, "text", [1]])
        element = {"datetime": 7 if self.odds(0.005) else self.time_text(time)}
        for field, price in zip(
            ("open", "high", "low", "close"), self.prices(), strict=True
        ):
            if price is None or not math.isfinite(price):
                price = self.pick(_EDGE_CASE_JSON_PRICES)
            elif self.odds(0.8):
                price = str(price)
            element[field.upper() if self.odds(0.005) else field] = price
        return element | ({"extra": {"nested": 1}} if self.odds(0.05) else {})

    def cells(self) -> list | None:
        if self.odds(0.1):
            return self.pick([None, [], [None]])
        tickers = [*self.frame_tickers[:5], None, "Open"]
        headers = [[self.pick(_CELL_FIELDS), self.pick(tickers)] for _ in range(30)]
        return [(*self.chance.sample(header, 2), self.price()) for header in headers]

    def odds(self, probability: float) -> bool:
        return self.chance.random() < probability
