"""Jobs that maintain the history partitioned by timeframe and month.

Writes replace only the affected partitions, so the cost of an hourly run is independent of history
size. Bars are stored with their lineage, so a late-arriving or replayed fetch never overwrites one
that is later in fetch order. Withdrawn runs are never merged.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barledger.functions.sql import struct
from barledger.functions.times import month_label
from barledger.jobs.bar_log import exclude_withdrawn_runs
from barledger.jobs.intake import ingest_extracts
from barledger.jobs.reports import RunReport, report_repair, reported
from barledger.model import BAR_COLUMNS, FETCH_ORDER, IS_COMPLETE, KEY, LINEAGE_COLUMNS
from barledger.operators.joins import null_safe_anti_join
from barledger.operators.keep_last import keep_last
from barledger.operators.reshape import count_by
from barledger.plans.fetch_accounts import batch_accounts, combine_accounts
from barledger.plans.merges import (
    clean_history,
    deduplicate_delta,
    deduplicate_history_for_repair,
)
from barledger.plans.rollups import derive_weekly_bars, replace_weekly_bars
from barledger.sources.landing import Landing
from barledger.storage.scratch import stage
from barledger.storage.store import Store


@dataclass(frozen=True)
class UpsertResult:
    """The incoming bars (`offered`) and the affected partitions before and after an upsert."""

    offered: DataFrame
    before: DataFrame
    after: DataFrame
    written: bool


def load_partitions(
    history_df: DataFrame, store: Store, keep_incomplete: bool = False
) -> None:
    """Overwrite the partitioned history with the last complete row per key.

    With `keep_incomplete`, apply the repair rules instead: keep the last row per key, even if it is
    incomplete, unless its timestamp is malformed. Fractional seconds are then preserved.
    """
    store.bars.replace(
        deduplicate_history_for_repair(history_df)
        if keep_incomplete
        else clean_history(history_df)
    )


def upsert_hourly(
    landing: Landing, store: Store, with_repairs: bool = False
) -> tuple[RunReport, UpsertResult]:
    """Upsert hourly runs into the partitioned history, and quarantine dropped rows.

    `with_repairs` also includes complete bars from repair runs, using the hourly rules.
    """
    validated_df = _ingest_runs(
        landing, store, ["hourly", "repair"] if with_repairs else ["hourly"]
    )
    result = _upsert_bars(
        _stage_incoming_bars(deduplicate_delta(validated_df.filter("is_accepted"))),
        store,
    )
    return _build_upsert_report(result, store), result


def upsert_with_fetch_accounts(landing: Landing, store: Store) -> RunReport:
    """Upsert like `upsert_hourly`, and record per-fetch row counts in `store.fetch_accounts`.

    The counts are computed from the new files and committed before them, while the history still
    shows which fetches have rows being replaced.
    """
    validated_df = _ingest_runs(landing, store, ["hourly"])
    incoming_df = _stage_incoming_bars(
        deduplicate_delta(validated_df.filter("is_accepted"))
    )
    affected_partitions = store.bars.partitions_of(incoming_df)
    with store.bars.upserting(incoming_df, KEY, FETCH_ORDER, affected_partitions) as (
        before_df,
        after_df,
    ):
        store.fetch_accounts.merge(
            stage(batch_accounts(validated_df, before_df, after_df)), combine_accounts
        )
    return _build_upsert_report(
        UpsertResult(
            incoming_df, before_df, after_df, written=bool(affected_partitions)
        ),
        store,
    )


def repair_partitions(landing: Landing, store: Store) -> tuple[RunReport, UpsertResult]:
    """Upsert repair runs into the partitioned history, and quarantine dropped rows.

    A recovered bar, even an incomplete one, replaces any version requested earlier and keeps its
    fractional seconds. Per-series counts for the affected partitions go to `store.repair_report`.
    """
    recovered_df = _ingest_runs(landing, store, ["repair"]).filter("is_accepted")
    result = _upsert_bars(
        _stage_incoming_bars(keep_last(recovered_df, KEY, FETCH_ORDER)), store
    )
    if not result.written:
        return RunReport(written=False), result
    totals = report_repair(store, result.before, recovered_df, result.after)
    return reported("repair", **totals | {"total_rows": store.bars.row_count()}), result


def partition_changes(result: UpsertResult, bars_df: DataFrame) -> DataFrame:
    """Count rows before and after an upsert, and matched keys, for each partition of `bars_df`."""
    month_expr = f"{month_label('bar_time')} AS bar_month"
    counts_df = count_by(
        ("timeframe", "bar_month"),
        touched_before=result.before,
        rows_after=bars_df,
        offered=result.offered.selectExpr("timeframe", month_expr),
    )
    return counts_df.selectExpr(
        "timeframe",
        "bar_month",
        "if(offered > 0, touched_before, rows_after) AS rows_before",
        "rows_after",
        "rows_before + offered - rows_after AS replaced",
        "offered > 0 AS rewritten",
    )


def row_changes(result: UpsertResult, bars_df: DataFrame) -> DataFrame:
    """Label each bar with its post-upsert `row_state` and whether its partition was `rewritten`.

    Only the affected partitions are compared; the others are passed through.
    """
    affected_partitions_df = result.after.select(
        "timeframe_part", "bar_month"
    ).distinct()
    unaffected_df = null_safe_anti_join(
        bars_df, affected_partitions_df, ("timeframe_part", "bar_month")
    )
    key_counts_df = count_by(KEY, held=result.before, offered=result.offered).filter(
        "offered > 0"
    )
    join_key = f"{struct(*KEY)} AS key"
    states_df = key_counts_df.selectExpr(
        join_key, "if(held > 0, 'replaced', 'added') AS state"
    )
    rewritten_df = result.after.selectExpr("*", join_key).join(states_df, "key", "left")
    columns = (*BAR_COLUMNS, f"{month_label('bar_time')} AS bar_month")
    return rewritten_df.selectExpr(
        *columns, "coalesce(state, 'kept') AS row_state", "true AS rewritten"
    ).union(unaffected_df.selectExpr(*columns, "'kept'", "false"))


def refresh_weekly(store: Store) -> None:
    """Recompute weekly bars from hourly bars without rewriting the hourly files."""
    weekly_df = stage(derive_weekly_bars(store.bars.read().filter(IS_COMPLETE)))
    # A week can span two months, so the stored bar it replaces may be in the next month's partition.
    week_bounds_df = weekly_df.selectExpr(
        "timeframe", "explode(array(bar_time, bar_time + INTERVAL 6 DAYS)) AS bar_time"
    )
    store.bars.rewrite(
        week_bounds_df, lambda existing_df: replace_weekly_bars(existing_df, weekly_df)
    )


def _ingest_runs(landing: Landing, store: Store, jobs: list[str]) -> DataFrame:
    store.bars.require()
    runs_df = exclude_withdrawn_runs(landing["job_runs"], store)
    return ingest_extracts(landing.with_tables(job_runs=runs_df), store, jobs)


def _upsert_bars(incoming_df: DataFrame, store: Store) -> UpsertResult:
    previous_version = store.bars.version
    affected_partitions = store.bars.upsert(incoming_df, KEY, FETCH_ORDER)
    before_df = store.bars.read_version(previous_version, affected_partitions)
    return UpsertResult(
        incoming_df,
        before_df,
        store.bars.read(affected_partitions),
        written=bool(affected_partitions),
    )


def _build_upsert_report(result: UpsertResult, store: Store) -> RunReport:
    return replace(
        reported("upsert", total_rows=store.bars.row_count()), written=result.written
    )


def _stage_incoming_bars(bars_df: DataFrame) -> DataFrame:
    return stage(bars_df.selectExpr(*BAR_COLUMNS, *LINEAGE_COLUMNS))
