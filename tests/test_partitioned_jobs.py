from datetime import datetime

import pytest

from barledger import Landing, Store
from barledger.jobs.partitioned import (
    load_partitions,
    refresh_weekly,
    repair_partitions,
    row_changes,
    upsert_hourly,
)
from barledger.sources.history import history_lines
from tests.compare import collect_sorted
from tests.stops import SimulatedCrash, crash_before_publishing
from tests.zone import bar, hour

HOURLY_SEPTEMBER = {"timeframe_part=1h/bar_month=2024-09"}


def test_upsert_requires_existing_history(spark, zone, store):
    with pytest.raises(FileNotFoundError):
        upsert_hourly(Landing(spark, zone.land()), store)


def test_interrupted_upsert_preserves_data_and_completes_on_retry(spark, zone, store):
    zone.lines("GOLD", bar("2024-09-02", 1), bar(hour(0), 2), bar(hour(1), 3))
    zone.frame(zone.run(1, "hourly"), "G=F", bar(hour(1), 4), bar("2024-11-01", 5))
    landing = Landing(spark, zone.land())
    load_partitions(history_lines(landing), store)
    unaffected_files = store.bars.read(HOURLY_SEPTEMBER).inputFiles()

    with crash_before_publishing(store.bars), pytest.raises(SimulatedCrash):
        upsert_hourly(landing, store)
    store = Store(spark, store.root)
    assert collect_sorted(store.bars.read(), "close_px") == [(1,), (2,), (3,)]

    upsert_hourly(landing, store)
    assert collect_sorted(store.bars.read(), "close_px") == [(1,), (2,), (4,), (5,)]
    assert (
        unaffected_files
        and store.bars.read(HOURLY_SEPTEMBER).inputFiles() == unaffected_files
    )


def test_late_repair_backfills_gap_without_overwriting_later_runs(spark, zone, store):
    zone.frame(zone.run(1, "repair"), "G=F", bar(hour(0), 1), bar(hour(1), 1))
    zone.frame(zone.run(2, "hourly"), "G=F", bar(hour(1), 2))
    landing = Landing(spark, zone.land())
    load_partitions(history_lines(landing), store)
    upsert_hourly(landing, store)
    upsert_hourly(landing.of_runs(1, 1), store, with_repairs=True)
    assert collect_sorted(store.bars.read(), "bar_time", "close_px") == [
        (hour(0), 1),
        (hour(1), 2),
    ]


def test_nonstandard_timeframes_get_separate_partitions(spark, zone, store):
    timeframes = [None, "", "../x", "1H", "1h", "__HIVE_DEFAULT_PARTITION__", "é" * 300]
    for timeframe in timeframes:
        zone.lines("GOLD", bar(hour(0)), timeframe=timeframe)
    load_partitions(history_lines(Landing(spark, zone.land())), store)
    assert collect_sorted(store.bars.read(), "timeframe") == [
        (timeframe,) for timeframe in timeframes
    ]
    assert len(store.bars.versions.current.folders) == len(timeframes)


def test_weekly_refresh_spans_month_boundary_without_rewriting_hourly_files(
    spark, zone, store
):
    zone.lines("GOLD", bar("2024-09-30 09:00", 1), bar("2024-10-04 17:00", 2))
    zone.lines("GOLD", bar("2024-09-23", 8), bar("2024-10-01", 9), timeframe="1wk")
    load_partitions(history_lines(Landing(spark, zone.land())), store)
    hourly_files = store.bars.read(HOURLY_SEPTEMBER).inputFiles()

    for _ in range(2):
        refresh_weekly(store)
        weekly_df = store.bars.read().filter("timeframe = '1wk'")
        assert collect_sorted(
            weekly_df, "bar_time", "open_px", "close_px", "hourly_bars"
        ) == [
            (datetime(2024, 9, 23), 8, 8, None),
            (datetime(2024, 9, 30), 1, 2, 2),
        ]
    assert store.bars.read(HOURLY_SEPTEMBER).inputFiles() == hourly_files
