"""Streams match the batch result regardless of micro-batching, restarts and late duplicates."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from barledger import Landing, Store
from barledger.jobs.partitioned import load_partitions, upsert_with_fetch_accounts
from barledger.plans.fetch_accounts import compute_fetch_totals, batch_accounts
from barledger.queries.sql import get_sql
from barledger.sources.history import history_lines
from barledger.sources.landing import EXTRACT_TABLES
from barledger.streaming import bars, monitoring
from barledger.streaming.follow import TriggerConfig
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
)
from tests.dirty_zone import build_dirty_zone
from tests.plain import read_bars
from tests.stops import crash_before_publishing
from tests.zone import bar, hour

SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> Landing:
    """Dirty landing zone written in two unordered batches, with a third of the fetches in both."""
    zone = build_dirty_zone(tmp_path_factory.mktemp("drops"), seed=2)
    extracts = {name: zone.rows[name] for name in EXTRACT_TABLES}
    for batch in range(2):
        for name, rows in extracts.items():
            zone.rows[name] = [
                row for row in rows if random.Random(row[0]).randrange(3) != batch
            ]
        folder = zone.land()
    return Landing(spark, folder)


def run_with_crash_and_resume(start_stream, landing: Landing, store: Store, table: str):
    """Crash the first micro-batch just before it publishes `table`, resume, and read the table."""
    with crash_before_publishing(getattr(store, table)), pytest.raises(
        StreamingQueryException
    ):
        start_stream(landing, store, SINGLE_FILE_TRIGGER).awaitTermination()
    resumed_query = start_stream(
        landing, Store(store.spark, store.root), SINGLE_FILE_TRIGGER
    )
    resumed_query.awaitTermination()
    assert resumed_query.lastProgress.batchId == 1
    return getattr(Store(store.spark, store.root), table).read()


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (bars.stream_history, "bars", "hourly_update"),
        (bars.stream_latest_bars, "latest_bars", "stream_latest_bar"),
        (bars.stream_daily_bars, "daily_bars", "stream_daily_bars"),
        (monitoring.stream_feed_health, "feed_health", "stream_feed_health"),
        (monitoring.stream_silence_alerts, "silence_alerts", "stream_silence_alerts"),
    ],
)
def test_stream_matches_batch_result_after_restart(landing, store, stream, table, sql):
    if table == "bars":
        load_partitions(history_lines(landing), store)
    result_df = run_with_crash_and_resume(stream, landing, store, table)
    with connect_duckdb(landing.folder) as connection:
        columns = connection.sql(get_sql(sql)).columns
    assert_matches_sql(result_df.select(*columns), get_sql(sql), landing.folder)


def test_each_payload_is_ingested_or_quarantined_exactly_once(spark, landing, store):
    bars_df = run_with_crash_and_resume(
        bars.stream_payload_bars, landing, store, "payload_bars"
    )
    payloads = set(
        collect_sorted(landing["json_payloads"], "fetch_id", "run_id", "ticker", "body")
    )
    assert_same_rows(
        bars_df.collect(),
        [
            (fetch_id, position, run_id, ticker, *values)
            for fetch_id, run_id, ticker, body in payloads
            for position, *values in read_bars(body)
        ],
    )
    assert_same_rows(
        Store(spark, store.root)
        .rejected_payloads.read()
        .select("fetch_id", "body")
        .collect(),
        [(fetch_id, body) for fetch_id, _, _, body in payloads if not read_bars(body)],
    )


def test_history_stream_requires_existing_history(landing, store):
    with pytest.raises(FileNotFoundError):
        bars.stream_history(landing, store)


def test_running_stream_picks_up_new_runs_and_skips_batches_without_bars(
    spark, zone, store
):
    zone.lines("GOLD", bar("2020-01-06", 1))
    zone.body(zone.run(1, "hourly"), "A/B", None)
    landing = Landing(spark, zone.land())
    load_partitions(history_lines(landing), store)
    query = bars.stream_history(landing, store, TriggerConfig(every="100 milliseconds"))
    try:
        query.processAllAvailable()
        assert store.bars.version == 1
        zone.frame(zone.run(2, "hourly"), "G=F", bar("2020-01-06", 2))
        zone.land()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.bars.read(), "close_px") == [(2,)]


def test_late_arriving_heartbeat_retracts_silence_alert(spark, zone, store):
    def collect_alerts_after_heartbeats(*hours: int) -> list[tuple]:
        for offset in hours:
            zone.frame(1, "G=F", bar(None), landed_at=hour(offset))
        monitoring.stream_silence_alerts(
            Landing(spark, zone.land()), store
        ).awaitTermination()
        return collect_sorted(store.silence_alerts.read(), "silent_from", "resumed_at")

    assert collect_alerts_after_heartbeats(0, 48) == [(hour(0), hour(48))]
    zone.body(1, "A/B", None, landed_at=hour(73))
    assert collect_alerts_after_heartbeats(24) == [(hour(48), None)]


def test_new_daily_bar_does_not_rewrite_other_month_partitions(spark, zone, store):
    def ingest_and_list_september_files(*new_bars: tuple) -> list[str]:
        zone.frame(1, "G=F", *new_bars)
        bars.stream_daily_bars(Landing(spark, zone.land()), store).awaitTermination()
        return store.daily_bars.read({"bar_month=2024-09"}).inputFiles()

    assert ingest_and_list_september_files(
        bar("2024-09-02"), bar(hour(0))
    ) == ingest_and_list_september_files(bar(hour(24)))
    assert store.daily_bars.read().count() == 3


@pytest.mark.parametrize("stopped_at", ["fetch_accounts", "bars"])
def test_fetch_accounts_track_rows_overwritten_by_later_fetches(
    spark, zone, store, stopped_at
):
    zone.lines("GOLD", bar(hour(0)))
    zone.symbol("ALIAS", "framefeed", "G=F", target=True)
    zone.run(1, "hourly")
    zone.run(900, "hourly", json_enabled=False)
    zone.frame(1, "G=F", bar("2024-09-02"), bar(hour(0)), bar(None), fetch_id=11)
    zone.body(1, "A/B", "{}", fetch_id=12)
    zone.land()
    zone.frame(900, "G=F", bar(hour(0)), bar("x"), bar(hour(1)), fetch_id=13)
    zone.payload(900, "A/B", bar(hour(0)), fetch_id=14)
    zone.body(900, "B/A", None, fetch_id=15)
    landing = Landing(spark, zone.land())
    load_partitions(history_lines(landing), store)

    run_with_crash_and_resume(bars.stream_fetch_accounts, landing, store, stopped_at)
    store = Store(spark, store.root)
    totals_df = compute_fetch_totals(store.fetch_accounts.read())
    assert collect_sorted(totals_df.drop("vendor", "run_id", "ticker")) == [
        (11, "sound", 3, 2, 1, 2),
        (12, "no_bars", 0, 0, 0, 0),
        (13, "cut_short", 3, 1, 2, 2),
        (14, "not_eligible", 1, 0, 1, 0),
        (15, "unknown_ticker", 0, 0, 0, 0),
    ]
    quarantined_ids = collect_sorted(store.rejected_bars.read(), "fetch_id")
    assert quarantined_ids == [(11,), (12,), (13,), (13,), (14,), (15,)]


def test_fetch_accounts_aggregate_without_reranking_bars(
    spark, zone, store, monkeypatch, capsys
):
    def explain_batch_accounts(*tables):
        accounts_df = batch_accounts(*tables)
        accounts_df.explain()
        return accounts_df

    monkeypatch.setattr(
        "barledger.jobs.partitioned.batch_accounts", explain_batch_accounts
    )
    zone.lines("GOLD", bar(hour(0)))
    zone.symbol("ALIAS", "framefeed", "G=F", target=True)
    zone.frame(
        zone.run(1, "hourly"), "G=F", *(bar(hour(n)) for n in range(130)), bar(None)
    )
    landing = Landing(spark, zone.land())
    load_partitions(history_lines(landing), store)
    upsert_with_fetch_accounts(landing, store)

    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Window" not in plan
    totals_df = compute_fetch_totals(store.fetch_accounts.read())
    assert collect_sorted(totals_df, "landed_bars", "merged_bars", "held_rows") == [
        (131, 130, 260)
    ]
