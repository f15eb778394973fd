import math
import os
from datetime import UTC
from pathlib import Path

import pandas as pd
import pytest

from barledger import Landing
from barledger.jobs.intake import land_response_files
from barledger.model import PRICES
from barledger.sources.frames import flatten_wide_frames
from barledger.sources.landed import landed_bars
from tests.compare import collect_sorted
from tests.zone import hour


def save_vendor_response(path: Path, *lines: str) -> None:
    """Write a synthetic vendor response with its landing time (file mtime) set to hour 5."""
    path.parent.mkdir(parents=True)
    path.write_text("\n".join([*lines, ""]))
    landed_at = hour(5).replace(tzinfo=UTC).timestamp()
    os.utime(path, (landed_at, landed_at))


def test_json_and_csv_responses_are_ingested_as_landed_bars(spark, tmp_path):
    save_vendor_response(
        tmp_path / "json/run_id=1/fetch_id=1/ticker=A%2FB/answer.json",
        '{"values": [',
        '{"datetime": "2024-10-21", "open": 1, "high": 2, "low": 3, "close": 4}]}',
    )
    save_vendor_response(
        tmp_path / "frames/run_id=1/fetch_id=2/ticker=G%3DF/timeframe=1h/answer.csv",
        "Date,Adj Close,close,High,Open,Volume",
        "2024-10-21 01:00:00-04:00,9,4,2,1,100",
        "2024-10-21 02:00:00-04:00,9,5,,nan,100",
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    land_response_files(str(tmp_path / "json"), "json_payloads", landing)
    for _ in range(2):
        land_response_files(str(tmp_path / "frames"), "frame_rows", landing)

    assert collect_sorted(
        landed_bars(landing), "ticker", "bar_pos", "bar_time", *PRICES, "landed_at"
    ) == [
        ("A/B", 0, hour(0), 1, 2, 3, 4, hour(5)),
        ("G=F", 0, hour(1), 1, 2, None, 4, hour(5)),
        ("G=F", 1, hour(2), None, None, None, 5, hour(5)),
    ]


def test_wide_frame_header_rows_are_parsed_in_either_order(spark, tmp_path):
    fields = ",Open,Close,Close"
    tickers = ",X,X,Y"
    row = "2024-10-21,1,2,3"
    save_vendor_response(
        tmp_path / "wide/run_id=1/fetch_id=1/answer.csv", fields, tickers, row
    )
    save_vendor_response(
        tmp_path / "wide/run_id=1/fetch_id=2/answer.csv", tickers, fields, row
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    land_response_files(str(tmp_path / "wide"), "wide_frames", landing)

    flattened = flatten_wide_frames(landing["wide_frames"])
    assert collect_sorted(
        flattened, "fetch_id", "ticker", "bar_time", "open_px", "close_px"
    ) == [
        (fetch_id, *values)
        for fetch_id in (1, 2)
        for values in [("X", hour(0), 1, 2), ("Y", hour(0), None, 3)]
    ]
