"""Streaming jobs that maintain the bar tables. Each job starts and returns a streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barledger.jobs.intake import PAYLOAD_KEY, quarantine_payloads
from barledger.jobs.partitioned import upsert_hourly, upsert_with_fetch_accounts
from barledger.model import (
    BAR_COLUMNS,
    FETCH_ORDER,
    KEY,
    LINEAGE_COLUMNS,
    PRICES,
    SERIES,
)
from barledger.operators.joins import join_summary
from barledger.operators.keep_last import keep_last
from barledger.plans.rollups import roll_up
from barledger.sources.landed import landed_bars, deduplicate_payloads
from barledger.sources.landing import Landing
from barledger.sources.normalise import filter_complete_bars
from barledger.sources.payloads import payload_bars
from barledger.sources.symbols import join_symbol_map
from barledger.storage.scratch import stage
from barledger.storage.store import Store
from barledger.streaming.follow import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    start_landing_stream,
)

PAYLOAD_BAR_COLUMNS = (
    "fetch_id",
    "bar_pos",
    "run_id",
    "ticker",
    "bar_time",
    *PRICES,
    "time_broken",
    "price_broken",
)


def stream_history(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Upsert incoming hourly extracts into the partitioned history table, which must exist.

    Each micro-batch quarantines its rejected records and logs the table's total row count.
    """
    store.bars.require()
    return start_landing_stream(
        landing,
        store.stream_checkpoint("history"),
        lambda batch: upsert_hourly(batch, store),
        pace,
    )


def stream_fetch_accounts(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Like `stream_history`, but also write per-fetch audit records to `store.fetch_accounts`."""
    store.bars.require()
    checkpoint = store.stream_checkpoint("fetch_accounts")
    return start_landing_stream(
        landing,
        checkpoint,
        lambda batch: upsert_with_fetch_accounts(batch, store),
        pace,
    )


def stream_payload_bars(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Idempotently append bars to `store.payload_bars` and quarantine payloads without bars."""

    def process_batch(batch: Landing) -> None:
        quarantine_payloads(batch, store)
        payloads_df = batch["json_payloads"]
        bars_df = payload_bars(deduplicate_payloads(payloads_df)).selectExpr(
            *PAYLOAD_BAR_COLUMNS
        )
        store.payload_bars.append_new(bars_df, PAYLOAD_KEY, made_from=payloads_df)

    return start_landing_stream(
        landing,
        store.stream_checkpoint("payload_bars"),
        process_batch,
        pace,
        ["json_payloads"],
    )


def stream_latest_bars(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Upsert the latest bar of each series into `store.latest_bars`."""
    order_by = ("bar_time", *FETCH_ORDER)

    def process_batch(batch: Landing) -> None:
        store.latest_bars.upsert(
            stage(keep_last(_get_complete_mapped_bars(batch), SERIES, order_by)),
            SERIES,
            order_by,
        )

    return start_landing_stream(
        landing, store.stream_checkpoint("latest_bars"), process_batch, pace
    )


def stream_daily_bars(
    landing: Landing, store: Store, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain `store.daily_bars` as a rollup of the latest version of each hourly bar.

    A correction can lower a day's high, so each affected day is recomputed from the bars in
    `store.hourly_bars`.
    """
    date_expr = "CAST(bar_time AS DATE) AS bar_date"
    daily_key = ["instrument", "bar_date"]

    def process_batch(batch: Landing) -> None:
        hourly_df = stage(
            keep_last(
                _get_complete_mapped_bars(batch).filter("timeframe = '1h'"),
                KEY,
                FETCH_ORDER,
            )
        )
        partitions = store.hourly_bars.upsert(hourly_df, KEY, FETCH_ORDER)
        stored_df = store.hourly_bars.read(partitions).selectExpr("*", date_expr)
        affected_df = join_summary(
            stored_df,
            hourly_df.selectExpr("instrument", date_expr).distinct(),
            daily_key,
            "semi",
        )
        store.daily_bars.upsert(stage(roll_up(affected_df, "bar_date")), daily_key)

    return start_landing_stream(
        landing, store.stream_checkpoint("daily_bars"), process_batch, pace
    )


def _get_complete_mapped_bars(landing: Landing) -> DataFrame:
    """Return complete, symbol-mapped bars from any run, validating each bar independently."""
    bars_df = join_symbol_map(
        landed_bars(landing, copies_once=False), landing["symbol_map"]
    )
    return filter_complete_bars(bars_df).selectExpr(*BAR_COLUMNS, *LINEAGE_COLUMNS)
