"""Streaming jobs that monitor the feeds. Each job starts and returns a streaming query."""

from pyspark.sql.streaming import StreamingQuery

from barledger.plans.monitoring import (
    combine_ledgers,
    build_daily_sessions,
    fetch_ledger,
    compute_hourly_health,
    merge_sessions,
    find_inactivity_gaps,
)
from barledger.sources.landed import landed_bars, deduplicate_payloads
from barledger.sources.landing import Landing
from barledger.storage.scratch import stage
from barledger.storage.store import Store
from barledger.streaming.follow import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    start_landing_stream,
)


def stream_feed_health(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Track landed, failed and late fetch counts per vendor and hour in `store.feed_health`."""

    def process_batch(batch: Landing) -> None:
        landed_df = landed_bars(batch, copies_once=False, keep_empty=True)
        ledger_df = stage(fetch_ledger(landed_df, batch["job_runs"]))
        partitions = store.fetch_ledger.merge(ledger_df, combine_ledgers)
        health_df = compute_hourly_health(store.fetch_ledger.read(partitions))
        store.feed_health.upsert(health_df, ("vendor", "window_start"))

    return start_landing_stream(
        landing, store.stream_checkpoint("feed_health"), process_batch, pace
    )


def stream_silence_alerts(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Track each ticker's inactivity gaps of more than a day in `store.silence_alerts`.

    The state has one row per ticker and session of continuous deliveries. Any batch advances
    the clock for all tickers, so alerts are recomputed from the sessions on every batch.
    """

    def process_batch(batch: Landing) -> None:
        sessions_df = build_daily_sessions(
            deduplicate_payloads(batch["json_payloads"]), batch["frame_rows"]
        )
        if store.live_spells.exists():
            sessions_df = sessions_df.unionByName(store.live_spells.read())
        store.live_spells.replace(merge_sessions(sessions_df))
        store.silence_alerts.replace(find_inactivity_gaps(store.live_spells.read()))

    return start_landing_stream(
        landing, store.stream_checkpoint("silence_alerts"), process_batch, pace
    )
