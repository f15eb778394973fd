"""Helpers to build small landing zones. All names, prices and malformed strings are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_PRICES = dict.fromkeys(["open_px", "high_px", "low_px", "close_px"], pa.float64())
_CELLS = pa.list_(pa.struct({"level0": _TEXT, "level1": _TEXT, "amount": pa.float64()}))
_ROW = {"fetch_id": _ID, "row_no": pa.int32(), "run_id": _ID}

TABLE_SCHEMAS = {
    "job_runs": {
        "run_id": _ID,
        "job": _TEXT,
        "started_at": _TIME,
        "json_enabled": pa.bool_(),
    },
    "symbol_map": dict.fromkeys(
        ["instrument", "vendor", "ticker", "clock_zone"], _TEXT
    ),
    "hourly_targets": {"instrument": _TEXT},
    "json_payloads": {"fetch_id": _ID, "run_id": _ID, "ticker": _TEXT}
    | {"landed_at": _TIME, "body": _TEXT},
    "frame_rows": _ROW
    | {"ticker": _TEXT, "timeframe": _TEXT, "landed_at": _TIME, "time_text": _TEXT}
    | _PRICES,
    "wide_frames": _ROW | {"landed_at": _TIME, "time_text": _TEXT, "cells": _CELLS},
    "history_lines": {"line_no": _ID, "time_text": _TEXT}
    | _PRICES
    | dict.fromkeys(["instrument", "timeframe", "vendor"], _TEXT),
    "bar_reviews": {
        "review_id": _ID,
        "line_no": _ID,
        "reviewed_at": _TIME,
        "is_bad": pa.bool_(),
    },
}

MONDAY = datetime(2024, 10, 21)


def hour(offset: float) -> datetime:
    return MONDAY + timedelta(hours=offset)


def bar(time, price=1.0, **prices) -> tuple:
    """Return (time_text, open, high, low, close). Prices not set by keyword default to `price`."""
    time_text = str(time) if isinstance(time, datetime) else time
    return (
        time_text,
        *(prices.get(field, price) for field in ("open", "high", "low", "close")),
    )


class LandingZoneBuilder:
    """Buffers rows. Each `land` call flushes them to one new Parquet file per table."""

    def __init__(self, folder: Path):
        self.folder = Path(folder)
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self._ids = count(1)
        self._drops = count()

    def run(self, run_id, job, json_enabled=True, started_at=MONDAY) -> int:
        self.rows["job_runs"].append((run_id, job, started_at, json_enabled))
        return run_id

    def symbol(
        self, instrument, vendor, ticker, clock_zone="UTC", target=False
    ) -> None:
        self.rows["symbol_map"].append((instrument, vendor, ticker, clock_zone))
        if target:
            self.rows["hourly_targets"].append((instrument,))

    def body(self, run_id, ticker, body, landed_at=MONDAY, fetch_id=None) -> int:
        fetch_id = fetch_id or next(self._ids)
        self.rows["json_payloads"].append((fetch_id, run_id, ticker, landed_at, body))
        return fetch_id

    def payload(self, run_id, ticker, *bars, **fetch_kwargs) -> int:
        fields = ("datetime", "open", "high", "low", "close")
        body = json.dumps(
            {"values": [dict(zip(fields, values, strict=True)) for values in bars]}
        )
        return self.body(run_id, ticker, body, **fetch_kwargs)

    def frame(
        self, run_id, ticker, *bars, timeframe="1h", landed_at=MONDAY, fetch_id=None
    ) -> int:
        fetch_id = fetch_id or next(self._ids)
        for row_no, values in enumerate(bars):
            row = (fetch_id, row_no, run_id, ticker, timeframe, landed_at, *values)
            self.rows["frame_rows"].append(row)
        return fetch_id

    def wide_frame(self, run_id, *times_and_cells) -> None:
        fetch_id = next(self._ids)
        for row_no, (time_text, cells) in enumerate(times_and_cells):
            self.rows["wide_frames"].append(
                (fetch_id, row_no, run_id, MONDAY, time_text, cells)
            )

    def lines(self, instrument, *bars, timeframe="1h", vendor="framefeed") -> list[int]:
        line_nos = [next(self._ids) for _ in bars]
        for line_no, values in zip(line_nos, bars, strict=True):
            self.rows["history_lines"].append(
                (line_no, *values, instrument, timeframe, vendor)
            )
        return line_nos

    def review(self, line_no, reviewed_at, is_bad) -> None:
        self.rows["bar_reviews"].append((next(self._ids), line_no, reviewed_at, is_bad))

    def land(self, without=()) -> str:
        batch_no = next(self._drops)
        for name, columns in TABLE_SCHEMAS.items():
            table_dir = self.folder / f"{name}.parquet"
            rows, self.rows[name] = self.rows[name], []
            if name not in without and (rows or not table_dir.exists()):
                table_dir.mkdir(parents=True, exist_ok=True)
                records = [dict(zip(columns, row, strict=True)) for row in rows]
                arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
                # Write to a hidden file, then rename, so a stream never reads a partial file.
                pq.write_table(arrow_table, table_dir / ".landing")
                (table_dir / ".landing").rename(
                    table_dir / f"drop-{batch_no:04d}.parquet"
                )
        return str(self.folder)
