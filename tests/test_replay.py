"""Compare replay with a reference implementation that applies runs sequentially."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from barledger import Landing
from barledger.model import BAR_COLUMNS
from barledger.plans.merges import clean_history
from barledger.queries.history import run_replay, scheduled_merge
from barledger.queries.sql import get_sql
from barledger.sources.history import history_lines
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.zone import LandingZoneBuilder, bar, hour

JOB_BY_LETTER = {"i": "initial", "h": "hourly", "r": "repair", "x": "other"}


def replay_sequentially(
    folder: str, history: list[tuple] | None = None, predicate: str = "true"
) -> list[tuple]:
    def get_key(row):
        return tuple((part is None, part) for part in (row[5], row[6], row[0]))

    def drop_incomplete(rows):
        return [row for row in rows if None not in (row[0], row[1], row[4])]

    with connect_duckdb(folder) as connection:
        accepted = (
            connection.sql(get_sql("accepted_bars"))
            .filter(predicate)
            .order("fetch_order")
        )
        log = accepted.select("run_id", "job", *BAR_COLUMNS).fetchall()
    for (_, job), rows in groupby(log, key=lambda row: row[:2]):
        delta = [row[2:] for row in rows]
        if job == "initial":
            history = sorted(drop_incomplete(delta), key=get_key) or history
        elif history is not None:
            combined = history + delta
            if job == "hourly":
                combined = [
                    (row[0].replace(microsecond=0), *row[1:])
                    for row in drop_incomplete(combined)
                ]
            history = sorted(
                {get_key(row): row for row in combined}.values(), key=get_key
            )
    return history or []


def add_runs(zone: LandingZoneBuilder, letters: str) -> None:
    """Add one run per letter, with often incomplete bars whose timestamps collide.

    An uppercase letter adds a run with no bars.
    """
    rng = random.Random(letters)

    def make_random_bar() -> tuple:
        bar_time = hour(rng.randrange(60)) + timedelta(
            seconds=rng.choice([0, 0, 0.25, 0.7])
        )
        price = rng.random()
        return bar(
            rng.choice([bar_time] * 19 + [None]), price, open=rng.choice([price, None])
        )

    for run_id, letter in enumerate(letters, start=1):
        zone.run(run_id, JOB_BY_LETTER[letter.lower()])
        bar_count = 0 if letter.isupper() else 15 if letter == "h" else 80
        zone.frame(run_id, "G=F", *(make_random_bar() for _ in range(bar_count)))


@pytest.mark.parametrize("letters", ["hr", "hiH", "irHr", "ihirrhrhhxrIh", "ihrHrhrr"])
def test_replay_matches_reference_with_colliding_timestamps(spark, zone, letters):
    add_runs(zone, letters)
    folder = zone.land()
    assert_same_rows(run_replay(spark, folder).collect(), replay_sequentially(folder))


def test_replay_matches_reference_with_hot_key_deduplication(spark, zone, monkeypatch):
    monkeypatch.setattr("barledger.operators.layout.HOT_KEY_ROWS", 1)
    add_runs(zone, "ihrrhhrhrr")
    folder = zone.land()
    assert_same_rows(run_replay(spark, folder).collect(), replay_sequentially(folder))


@pytest.mark.parametrize("tables", ["sample_folder", "dirty_folder"])
def test_replay_matches_reference_on_full_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run_replay(spark, folder).collect(), replay_sequentially(folder))


def test_scheduled_merge_matches_reference_at_each_cutoff(spark, sample_folder):
    base_history = collect_sorted(
        clean_history(history_lines(Landing(spark, sample_folder)))
    )
    lines = collect_sorted(scheduled_merge(spark, sample_folder))
    for start_no, cutoff in enumerate(
        ["2024-10-25 12:00", "2024-11-05 16:00", "9999-01-01"], 1
    ):
        expected = replay_sequentially(
            sample_folder, base_history, f"job <> 'initial' AND landed_at <= '{cutoff}'"
        )
        expected_lines = [
            (start_no, line_no, *row) for line_no, row in enumerate(expected, start=1)
        ]
        assert [row for row in lines if row[0] == start_no] == expected_lines
