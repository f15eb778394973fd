"""Jobs that maintain the bar log and use it to rebuild or roll back the history."""

from datetime import datetime

from pyspark.sql import DataFrame

from barledger.functions.times import time_literal
from barledger.model import KEY
from barledger.operators.joins import null_safe_anti_join
from barledger.operators.layout import has_hot_key
from barledger.plans.admission import LOG_COLUMNS, accepted_bars
from barledger.plans.bar_log import (
    compacted,
    get_rollback_actions,
    versions,
    get_latest_deliveries_by,
    rebuild_excluding_runs,
)
from barledger.sources.landed import get_distinct_fetches
from barledger.sources.landing import Landing
from barledger.sources.normalise import filter_complete_bars
from barledger.storage.scratch import stage
from barledger.storage.store import Store

_FETCH_KEY = ("run_id", "vendor", "fetch_id", "instrument")


class RollbackError(ValueError):
    """Raised when the log cannot reconstruct the history without the given runs."""


def append_to_log(landing: Landing, store: Store) -> DataFrame:
    """Append accepted bars that have never been logged, and return the full log.

    Reloading a run adds only rows that have landed since its last load. Only the partitions of the
    landing zone's selected runs are read, and only rows from those runs are compared. Runs that are
    new to the log are appended directly.
    """
    runs_df = landing["job_runs"]
    bars_df = accepted_bars(landing).selectExpr(*LOG_COLUMNS)
    is_reload = False
    for table, join_keys in (
        (store.compacted_fetches, _FETCH_KEY),
        (store.bar_log, (*_FETCH_KEY, "bar_pos")),
    ):
        if table.exists():
            existing_df = table.read(table.partitions_of(runs_df)).join(
                runs_df, "run_id", "left_semi"
            )
            if not existing_df.isEmpty():
                bars_df = null_safe_anti_join(bars_df, existing_df, join_keys)
                is_reload = True
    if is_reload:
        store.bar_log.append(stage(bars_df, dense=True))
    elif not (
        store.bar_log.exists()
        and get_distinct_fetches(landing).join(runs_df, "run_id", "semi").isEmpty()
    ):
        store.bar_log.append_unseen(bars_df)
    return read_log(store)


def read_log(store: Store) -> DataFrame:
    return store.bar_log.read().selectExpr(*LOG_COLUMNS)


def compact_log(store: Store, horizon: datetime) -> DataFrame:
    """Compact the log's files, dropping superseded deliveries that landed at or before `horizon`.

    Fetches up to the horizon are recorded first, so later loads cannot reinsert their rows. Old rows
    from withdrawn runs are also dropped. Runs that landed by the horizon can no longer be rolled back.
    """
    log_df = read_log(store)
    is_old = f"landed_at <= {time_literal(horizon)}"
    store.compacted_fetches.append_new(
        stage(log_df.filter(is_old).select(*_FETCH_KEY).distinct()), _FETCH_KEY
    )
    compacted_df = compacted(exclude_withdrawn_runs(log_df.filter(is_old), store))
    store.bar_log.replace(compacted_df.unionByName(log_df.filter(f"NOT {is_old}")))
    return read_log(store)


def rebuild_history(log_df: DataFrame, store: Store) -> None:
    """Overwrite the partitioned history with the latest complete delivery per key.

    Withdrawn runs are excluded. A single shuffle handles both deduplication and file layout, unless
    a hot key must be deduplicated first. `log_df` is scanned more than once, so it should be backed
    by a table.
    """
    bars_df = filter_complete_bars(exclude_withdrawn_runs(log_df, store))
    bars_df, dedup_key = (
        (bars_df, KEY)
        if has_hot_key(bars_df, KEY)
        else store.bars.in_ranges(bars_df, KEY)
    )
    store.bars.replace(
        get_latest_deliveries_by(bars_df, dedup_key), **_log_sync_metadata(store)
    )


def roll_back(
    log_df: DataFrame, withdrawn_runs_df: DataFrame, store: Store
) -> DataFrame:
    """Permanently withdraw runs from the history, and return the restore and delete actions.

    `withdrawn_runs_df` must have a `run_id` column. The runs' rows stay in the log, but later
    rollbacks, rebuilds and upserts skip them. Raises `RollbackError` before any write if the history
    contains bars that did not come from the log, or if compaction has dropped rows a run replaced.
    """
    store.bars.require()
    if store.bars.notes.get("from_log_at") != store.bars.version:
        raise RollbackError(
            "the history was not built from the bar log alone; rebuild it first"
        )
    runs_df = stage(withdrawn_runs_df.selectExpr("bigint(run_id) AS run_id").distinct())
    if store.compacted_fetches.lacking(runs_df, ["run_id"]).count() < runs_df.count():
        raise RollbackError("the bar log is compacted beyond one of these runs")

    active_log_df = exclude_withdrawn_runs(log_df, store, but_for=runs_df)
    store.withdrawn_runs.append_new(runs_df, ["run_id"])
    revised_df = stage(rebuild_excluding_runs(active_log_df, runs_df), dense=True)

    def apply_rollback(existing_df: DataFrame) -> DataFrame:
        merged_df = store.bars.overlaid(
            existing_df, revised_df.drop("withdrawn_run_id"), KEY
        )
        return merged_df.filter("deliveries > 0")

    store.bars.rewrite(revised_df, apply_rollback, **_log_sync_metadata(store))
    return get_rollback_actions(revised_df)


def exclude_withdrawn_runs(
    df: DataFrame, store: Store, but_for: DataFrame | None = None
) -> DataFrame:
    """Filter out rows whose `run_id` has been rolled back, unless it is listed in `but_for`."""
    if not store.withdrawn_runs.exists():
        return df
    withdrawn_runs_df = store.withdrawn_runs.read()
    if but_for is not None:
        withdrawn_runs_df = withdrawn_runs_df.subtract(but_for)
    return df.join(withdrawn_runs_df, "run_id", "left_anti")


def compact_versions(log_df: DataFrame, store: Store) -> None:
    """Overwrite the version table, which records the range of runs each bar value was valid for."""
    store.bar_versions.replace(versions(log_df))


def _log_sync_metadata(store: Store) -> dict:
    """Return metadata marking the next version as built from the log; other writes invalidate it."""
    return {"from_log_at": store.bars.version + 1}
