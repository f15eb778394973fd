"""Queries over the bar log, which records every accepted delivery of a bar."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.sql import struct
from barledger.functions.times import HOUR, to_seconds, time_literal
from barledger.model import (
    BAR_COLUMNS,
    FETCH_ORDER,
    IS_COMPLETE,
    KEY,
    LINEAGE_COLUMNS,
    PRICES,
    SERIES,
)
from barledger.operators.keep_last import keep_last
from barledger.operators.layout import repartition_unless_skewed
from barledger.operators.ordered import (
    SKEWED_GROUP_ROWS,
    TIME_BLOCK,
    Ordering,
    apply_with_skew_split,
    with_bounded_window,
    with_lag,
    with_running_count,
)
from barledger.plans.merges import deduplicate_delta
from barledger.sources.normalise import filter_complete_bars, with_utc_offset
from barledger.sources.symbols import INSTANT, with_known_zone
from barledger.storage.scratch import stage

REBUILT_COLUMNS = (*BAR_COLUMNS, "run_id", "fetch_id", "deliveries")

_PRICES = struct(*PRICES)
_CONTENT = struct(*PRICES, "vendor")
_DELIVERY = struct(*PRICES, "vendor", "run_id", "fetch_id")
_ORDER = struct(*FETCH_ORDER)

_DELIVERY_ORDERING = Ordering(
    KEY,
    FETCH_ORDER,
    block=struct(*FETCH_ORDER[:2], "shiftright(fetch_id, 10)"),
    finer_block=struct("fetch_id", "shiftright(bar_pos, 12)"),
)
_FETCH_BARS_DESC_ORDERING = Ordering(
    ("vendor", "fetch_id", "instrument"),
    ("bar_time DESC", "bar_pos"),
    block=f"-{TIME_BLOCK}",
    finer_block=struct(f"-{to_seconds('bar_time')}", "shiftright(bar_pos, 12)"),
)


def rebuild(log: DataFrame) -> DataFrame:
    """Return the latest complete delivery and the count of complete deliveries for each key."""
    return get_latest_deliveries_by(filter_complete_bars(log), KEY)


def get_latest_deliveries_by(bars: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Like `rebuild`, for complete bars. `key_columns` may add columns derived from the bar key."""
    return (
        bars.groupBy(*key_columns)
        .agg(
            expr(f"max_by({_DELIVERY}, {_ORDER}) AS winner"),
            expr("count(*) AS deliveries"),
        )
        .selectExpr("*", "winner.*")
        .selectExpr(*dict.fromkeys([*REBUILT_COLUMNS, *key_columns]))
    )


def compacted(log: DataFrame) -> DataFrame:
    """Return the latest complete delivery per key unmodified, preserving fractional seconds.

    `log` is scanned more than once, so it should be backed by a table.
    """
    key_columns = (*SERIES, "second")
    bars = log.filter(IS_COMPLETE).selectExpr(
        "*", f"{to_seconds('bar_time')} AS second"
    )
    return keep_last(
        repartition_unless_skewed(bars, key_columns), key_columns, FETCH_ORDER
    ).drop("second")


def rebuild_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild the history from deliveries landed by `as_of`, flagging bars that were revised later."""
    landed_by_cutoff = f"landed_at <= {time_literal(as_of)}"
    return (
        filter_complete_bars(log)
        .groupBy(*KEY)
        .agg(
            expr(
                f"max_by({_CONTENT}, {_ORDER}) FILTER (WHERE {landed_by_cutoff}) AS known"
            ),
            expr(f"max_by({_PRICES}, {_ORDER}) AS final"),
        )
        .filter("known IS NOT NULL")
        .selectExpr("*", "known.*")
        .selectExpr(*BAR_COLUMNS, f"final <> {_PRICES} AS revised_later")
    )


def rebuild_excluding_runs(log: DataFrame, withdrawn_runs: DataFrame) -> DataFrame:
    """Rebuild every key affected by the withdrawn runs, excluding those runs' deliveries.

    A key delivered only by withdrawn runs has zero `deliveries` and null values. `withdrawn_run_id`
    is set if the key's latest delivery came from a withdrawn run. `log` is scanned more than once,
    so it should be backed by a table.
    """
    withdrawn_ids = withdrawn_runs.selectExpr(
        "run_id", "run_id AS withdrawn_id"
    ).distinct()
    is_retained = "withdrawn_id IS NULL"
    return (
        repartition_unless_skewed(
            filter_complete_bars(log).join(withdrawn_ids, "run_id", "left"), KEY
        )
        .groupBy(*KEY)
        .agg(
            expr(
                f"max_by({_DELIVERY}, {_ORDER}) FILTER (WHERE {is_retained}) AS winner"
            ),
            expr(f"count_if({is_retained}) AS deliveries"),
            expr("max(withdrawn_id) AS last_withdrawn"),
        )
        .filter("last_withdrawn IS NOT NULL")
        .selectExpr("*", "winner.*")
        .selectExpr(
            *REBUILT_COLUMNS,
            "if(run_id > last_withdrawn, NULL, last_withdrawn) AS withdrawn_run_id",
        )
    )


def get_rollback_actions(rebuilt_bars: DataFrame) -> DataFrame:
    """Return a restore or delete action for each bar changed by `rebuild_excluding_runs`."""
    return rebuilt_bars.filter("withdrawn_run_id IS NOT NULL").selectExpr(
        *BAR_COLUMNS,
        "if(deliveries > 0, 'restore', 'delete') AS undo_action",
        "withdrawn_run_id",
        "run_id AS restored_run_id",
    )


def versions(log: DataFrame, crowded_rows: int = SKEWED_GROUP_ROWS) -> DataFrame:
    """Collapse a key's consecutive deliveries with equal prices and vendor into SCD Type 2 rows.

    `log` is scanned more than once, so it should be backed by a table.
    """

    def build_versions(deliveries: DataFrame, ordering: Ordering) -> DataFrame:
        flagged_deliveries = with_bounded_window(
            deliveries,
            ordering,
            reach=1,
            columns=lambda window: [
                f"NOT {_CONTENT} <=> lag({_CONTENT}) OVER ({window}) AS starts_version",
                f"lead(run_id) OVER ({window}) AS next_run_id",
            ],
        )
        return (
            with_running_count(
                flagged_deliveries, ordering, "starts_version", "version_no"
            )
            .groupBy(*BAR_COLUMNS, "version_no")
            .agg(
                expr("min(run_id) AS from_run_id"),
                expr(
                    "if(bool_or(next_run_id IS NULL), NULL, max(next_run_id)) AS to_run_id"
                ),
                expr("count(*) AS deliveries"),
            )
        )

    deliveries = filter_complete_bars(log).selectExpr(*BAR_COLUMNS, *LINEAGE_COLUMNS)
    return apply_with_skew_split(
        deliveries, _DELIVERY_ORDERING, build_versions, crowded_rows
    )


def window_yield(log: DataFrame, crowded_rows: int = SKEWED_GROUP_ROWS) -> DataFrame:
    """Count new, revised and unchanged bars by vendor and lookback depth within an hourly fetch.

    `log` is scanned more than once, so it should be backed by a table.
    """

    def flag_revisions(deliveries: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_deliveries = with_lag(deliveries, ordering, _PRICES, "earlier")
        return lagged_deliveries.filter("job = 'hourly'").selectExpr(
            *_FETCH_BARS_DESC_ORDERING.key,
            "bar_time",
            "bar_pos",
            f"earlier <> {_PRICES} AS revised",
        )

    def rank_times(bars: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_bars = with_lag(bars, ordering, "bar_time", "newer_time")
        return with_running_count(
            lagged_bars, ordering, "bar_time < newer_time", "window_depth"
        )

    deliveries = filter_complete_bars(log).selectExpr(
        *BAR_COLUMNS, *LINEAGE_COLUMNS, "job"
    )
    hourly_deliveries = stage(
        apply_with_skew_split(
            deliveries, _DELIVERY_ORDERING, flag_revisions, crowded_rows
        )
    )
    return (
        apply_with_skew_split(
            hourly_deliveries, _FETCH_BARS_DESC_ORDERING, rank_times, crowded_rows
        )
        .groupBy("vendor", "window_depth")
        .agg(
            expr("count_if(revised IS NULL) AS new_bars"),
            expr("count_if(revised) AS revised_bars"),
            expr("count_if(NOT revised) AS unchanged_bars"),
        )
    )


def summarise_ingestion_by_series(log: DataFrame) -> DataFrame:
    """Return the ingested fetch count, bar count and time range per job, vendor and series."""
    return log.groupBy("job", "vendor", *SERIES).agg(
        expr("count(DISTINCT fetch_id) AS fetches"),
        expr("count(*) AS bars"),
        expr("count(DISTINCT bar_time) AS distinct_times"),
        expr("min(bar_time) AS first_time"),
        expr("max(bar_time) AS last_time"),
    )


def find_unfinished_bars(accepted_bars: DataFrame) -> DataFrame:
    """Find hourly bars whose latest delivery landed before the bar's hour ended.

    Expects the output of `accepted_bars`, which unlike the stored log still includes the raw
    timestamp string and time zone.
    """
    latest_bars = deduplicate_delta(
        with_utc_offset(accepted_bars.filter("timeframe = '1h'"))
    )
    # No UTC offset exceeds 18 hours, so bars that landed a day later need no time zone conversion.
    candidates = latest_bars.filter("landed_at < bar_time + INTERVAL 1 DAY")
    return (
        with_known_zone(candidates)
        .selectExpr(
            "instrument",
            "bar_time",
            "vendor",
            "close_px",
            "fetch_id",
            f"{to_seconds('landed_at')} - {to_seconds(INSTANT)} AS seconds_seen",
        )
        .filter(f"seconds_seen < {HOUR}")
    )


def find_recoverable_bars(eligible_bars: DataFrame) -> DataFrame:
    """Find complete bars from failed fetches whose keys have no accepted bar.

    Expects validated bars that have been passed through `join_eligible_instruments`.
    """
    bars = filter_complete_bars(
        eligible_bars.filter("fault IS NULL OR fault = 'fetch_failed'")
    )
    # Accepted bars only serve to exclude their keys, so their other columns skip the sort and shuffle.
    failed_delivery = struct(f"{_ORDER} AS place", f"{_DELIVERY} AS delivery")
    candidates = bars.selectExpr(
        *KEY, f"if(fault IS NULL, NULL, {failed_delivery}) AS lost"
    )
    return (
        keep_last(candidates, KEY, ("lost IS NULL", "lost.place"))
        .filter("lost IS NOT NULL")
        .selectExpr(*KEY, "lost.delivery.*")
        .selectExpr(*BAR_COLUMNS, "run_id", "fetch_id")
    )
