import pytest

from barledger import Landing, Store
from barledger.jobs.bar_log import (
    RollbackError,
    append_to_log,
    compact_log,
    read_log,
    rebuild_history,
    roll_back,
)
from barledger.jobs.partitioned import load_partitions, upsert_hourly
from barledger.plans.bar_log import REBUILT_COLUMNS, compacted, rebuild
from barledger.sources.history import history_lines
from barledger.storage.scratch import scratch_scope
from tests.compare import collect_sorted
from tests.costs import get_sorts_and_shuffles, count_staged_rows, steps_of_writes
from tests.stops import SimulatedCrash, crash_before_publishing
from tests.zone import bar, hour

HOURLY_SEPTEMBER = {"timeframe_part=1h/bar_month=2024-09"}


def roll_back_run(store: Store, run_id: int):
    return roll_back(
        read_log(store), store.spark.sql(f"SELECT {run_id} AS run_id"), store
    )


@pytest.fixture
def three_runs(spark, zone, store) -> Landing:
    """Log runs 1, 2 and 3 an hour apart, each delivering the same bar priced at its run ID."""
    for run_id in (1, 2, 3):
        zone.frame(
            zone.run(run_id, "hourly"),
            "G=F",
            bar(hour(0), run_id),
            landed_at=hour(run_id),
        )
    landing = Landing(spark, zone.land())
    append_to_log(landing, store)
    return landing


def test_reloading_run_appends_only_late_arriving_fetches(spark, zone, store):
    zone.frame(zone.run(1, "hourly"), "G=F", bar(hour(0), 1))
    append_to_log(Landing(spark, zone.land()), store)
    zone.payload(1, "A/B", bar(hour(0), 2))
    log = append_to_log(Landing(spark, zone.land()), store)
    assert collect_sorted(log, "instrument", "close_px") == [("AB", 2), ("GOLD", 1)]


def test_rollback_matches_rebuild_without_withdrawn_runs(spark, zone, store):
    zone.frame(zone.run(1, "hourly"), "G=F", bar(hour(0), 1))
    zone.frame(
        zone.run(2, "repair"),
        "G=F",
        bar("2024-09-02"),
        bar(hour(0), 2),
        bar(hour(1), 2),
    )
    zone.frame(zone.run(3, "hourly"), "G=F", bar(hour(1), 3))
    log = append_to_log(Landing(spark, zone.land()), store)
    rebuild_history(log, store)

    actions = roll_back(log, spark.sql("SELECT 2L AS run_id"), store)
    assert collect_sorted(actions, "undo_action", "close_px") == [
        ("delete", None),
        ("restore", 1),
    ]
    rebuilt = rebuild(log.filter("run_id <> 2"))
    assert collect_sorted(store.bars.read(), *REBUILT_COLUMNS) == collect_sorted(
        rebuilt
    )
    assert store.bars.read(HOURLY_SEPTEMBER).inputFiles() == []


def test_withdrawn_run_is_not_restored_by_rollback_rebuild_or_upsert(three_runs, store):
    rebuild_history(read_log(store), store)
    assert roll_back_run(store, 2).isEmpty()
    assert collect_sorted(roll_back_run(store, 3), "close_px", "restored_run_id") == [
        (1, 1)
    ]
    assert collect_sorted(store.bars.read(), "close_px", "deliveries") == [(1, 1)]
    rebuild_history(read_log(store), store)
    upsert_hourly(three_runs, store)
    assert collect_sorted(store.bars.read(), "close_px") == [(1,)]


def test_rollback_rejects_history_not_built_from_log(three_runs, zone, store):
    rebuild_history(read_log(store), store)
    zone.lines("GOLD", bar(hour(0), 7))
    zone.land()
    load_partitions(history_lines(three_runs), store)
    upsert_hourly(three_runs.of_runs(1, 1), store)
    with pytest.raises(RollbackError, match="rebuild"):
        roll_back_run(store, 1)
    assert not store.withdrawn_runs.exists()


def test_only_runs_after_compaction_horizon_can_be_rolled_back(three_runs, store):
    rebuild_history(compact_log(store, hour(2)), store)
    with pytest.raises(RollbackError, match="compacted"):
        roll_back_run(store, 2)
    assert collect_sorted(roll_back_run(store, 3), "close_px") == [(2,)]


def test_compaction_merges_appends_and_dropped_rows_are_not_reloaded(
    three_runs, zone, store
):
    subsecond_time = hour(1).replace(microsecond=500_000)
    zone.frame(
        1,
        "G=F",
        bar(hour(1), 4),
        bar(subsecond_time, 5),
        bar(None, 6),
        landed_at=hour(2),
    )
    zone.frame(1, "G=F", bar(None, 7), landed_at=hour(2.01))
    zone.land()
    append_to_log(three_runs, store)
    with crash_before_publishing(store.bar_log), pytest.raises(SimulatedCrash):
        compact_log(store, hour(2))
    store = Store(store.spark, store.root)
    assert read_log(store).count() == 7

    expected = [(2, hour(0)), (3, hour(0)), (5, subsecond_time), (7, None)]
    assert (
        collect_sorted(compact_log(store, hour(2)), "close_px", "bar_time") == expected
    )
    assert (
        collect_sorted(append_to_log(three_runs, store), "close_px", "bar_time")
        == expected
    )
    assert len(read_log(store).inputFiles()) == 1


def test_append_reads_only_its_run_range_and_skips_write_without_new_rows(
    three_runs, zone, store, tmp_path
):
    data_dir = tmp_path / "store/bar_log/data"
    append_to_log(three_runs, store)
    assert len(list(data_dir.iterdir())) == store.bar_log.version == 1

    # Corrupt the earlier runs' files so that any attempt to read them fails.
    for file in data_dir.rglob("*.parquet"):
        file.write_text("damaged")
    zone.frame(zone.run(5000, "hourly"), "G=F", bar(hour(9)))
    zone.land()
    assert append_to_log(three_runs.of_runs(5000, 5000), store).inputFiles()
    assert store.bar_log.version == 2


def test_new_runs_are_appended_without_log_comparison_or_staging(
    three_runs, zone, store
):
    zone.frame(zone.run(4, "hourly"), "G=F", bar(hour(4)), bar(hour(5)))
    zone.frame(zone.run(5, "hourly"), "UNMAPPED", bar(hour(4)))
    zone.land()
    with scratch_scope(store.spark):
        assert append_to_log(three_runs.of_runs(4, 4), store).count() == 5
        assert count_staged_rows(store.spark) == 0
    assert append_to_log(three_runs.of_runs(5, 5), store).count() == 5
    assert store.bar_log.version == 2


def test_compaction_sorts_before_shuffle_only_for_hot_keys(
    three_runs, store, monkeypatch
):
    default_df = compacted(read_log(store))
    monkeypatch.setattr("barledger.operators.layout.HOT_KEY_ROWS", 2)
    hot_key_df = compacted(read_log(store))
    assert get_sorts_and_shuffles(default_df) == ["Exchange", "Sort"]
    assert get_sorts_and_shuffles(hot_key_df) == ["Sort", "Exchange", "Sort"]
    assert (
        collect_sorted(default_df)
        == collect_sorted(hot_key_df)
        == collect_sorted(read_log(store).filter("run_id = 3"))
    )


def test_rebuild_and_rollback_each_shuffle_and_sort_history_once(three_runs, store):
    with steps_of_writes("parquet", store.bars.path) as writes:
        rebuild_history(read_log(store), store)
        roll_back_run(store, 3)
    assert writes == [["Exchange", "Sort"]] * 2
    assert collect_sorted(store.bars.read(), "close_px", "deliveries") == [(2, 2)]


def test_rebuild_deduplicates_hot_key_before_shuffle(three_runs, store, monkeypatch):
    monkeypatch.setattr("barledger.operators.layout.HOT_KEY_ROWS", 2)
    with steps_of_writes("parquet", store.bars.path) as writes:
        rebuild_history(read_log(store), store)
    roll_back_run(store, 3)
    assert writes[0][:2] == ["Sort", "Exchange"]
    assert collect_sorted(store.bars.read(), "close_px", "deliveries") == [(2, 2)]
