"""Queries that seed, merge and repair the history, and reports on the effects of those jobs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barledger.jobs import partitioned
from barledger.jobs.csv_exchange import current_csv, export_csv, refresh_csv
from barledger.jobs.history import (
    merge_landed,
    repair,
    repair_from_wide_frames,
    replay,
    seed,
    start_history,
    update_hourly,
)
from barledger.model import BAR_COLUMNS
from barledger.plans import merges
from barledger.plans.admission import accepted_bars
from barledger.sources.history import (
    read_history_bars,
    history_lines,
    read_history_prices,
    empty_history,
)
from barledger.sources.history_csv import HEADER, read_csv
from barledger.sources.landing import Landing
from barledger.sources.normalise import normalise_bars
from barledger.storage.store import Store


def seed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the history from both vendors' initial extracts."""
    store = Store.temporary(spark)
    seed(Landing(spark, folder), store)
    return _read_stored_history(store)


def hourly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the hourly runs into the history, keeping the latest complete bar per key."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    if update_hourly(landing, store).written:
        return _read_stored_history(store)
    return merges.clean_history(history_lines(landing))


def backfill_repair(
    spark: SparkSession, folder: str, complete_only: bool = False
) -> DataFrame:
    """Merge the repair runs into the history, overwriting stored bars with recovered ones."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    if repair(landing, store, complete_only=complete_only).written:
        return _read_stored_history(store)
    return merges.deduplicate_history_for_repair(history_lines(landing))


def complete_only_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the history, allowing only complete bars to overwrite stored ones."""
    return backfill_repair(spark, folder, complete_only=True)


def scheduled_merge(
    spark: SparkSession,
    folder: str,
    first_start: datetime = datetime(2024, 10, 25, 12),
    second_start: datetime = datetime(2024, 11, 5, 16),
) -> DataFrame:
    """Trigger the scheduled merge three times and return the CSV lines after each trigger.

    The triggers are at `first_start`, `second_start` and now. Each sees only the data landed by
    then, so later ones encounter late-arriving fetches for runs that were already merged.
    """
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    start_history(merges.clean_history(history_lines(landing)), store)
    exports = []
    for snapshot in (
        landing.landed_by(first_start),
        landing.landed_by(second_start),
        landing,
    ):
        if not merge_landed(snapshot, store, csv=True).written and not exports:
            refresh_csv(store, always=True)
        lines = normalise_bars(read_csv(spark, current_csv(store)))
        start_no_expr = f"{len(exports) + 1} AS start_no"
        exports.append(
            lines.selectExpr(start_no_expr, "line_no AS file_line", *BAR_COLUMNS)
        )
    return reduce(DataFrame.union, exports)


def run_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history from scratch by replaying every run in order."""
    store = Store.temporary(spark)
    replay(Landing(spark, folder), store)
    return _read_stored_history(store)


def wide_frame_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars upserted into the history by a repair from multi-ticker frames."""
    _, upserts = repair_from_wide_frames(Landing(spark, folder), Store.temporary(spark))
    return upserts.selectExpr(*BAR_COLUMNS, "is_new")


def partition_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the hourly runs into the partitioned history and report changes per partition."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    partitioned.load_partitions(history_lines(landing), store)
    _, upsert = partitioned.upsert_hourly(landing, store)
    return partitioned.partition_changes(upsert, store.bars.read())


def partition_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partitioned history after the repair runs, with each row's change type."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    partitioned.load_partitions(history_lines(landing), store, keep_incomplete=True)
    _, upsert = partitioned.repair_partitions(landing, store)
    return partitioned.row_changes(upsert, store.bars.read())


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly history after refreshing it from the hourly bars."""
    store = Store.temporary(spark)
    bars = read_history_bars(Landing(spark, folder))
    store.bars.replace(bars.selectExpr(*BAR_COLUMNS, "bigint(NULL) AS hourly_bars"))
    partitioned.refresh_weekly(store)
    return (
        store.bars.read()
        .filter("timeframe_part = '1wk'")
        .selectExpr(*BAR_COLUMNS, "hourly_bars")
    )


def history_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the history to sorted CSV files and read back every line with its line number."""
    path = export_csv(history_lines(Landing(spark, folder)), Store.temporary(spark))
    return read_csv(spark, path).selectExpr("line_no AS file_line", *HEADER.values())


def hourly_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report each hourly run's ingested bar count and the resulting history size."""
    landing = Landing(spark, folder)
    delta = accepted_bars(landing, ["hourly"])
    return merges.compute_hourly_growth(
        history_lines(landing), delta, landing["job_runs"]
    )


def hourly_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly merge's inserts and updates as a change feed for downstream replicas."""
    landing = Landing(spark, folder)
    delta = accepted_bars(landing, ["hourly"], copies_once=False)
    return merges.get_hourly_changes(history_lines(landing), delta)


def repair_net_added(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bars recovered by repairs and the net number added, per series."""
    landing = Landing(spark, folder)
    return merges.reconcile_repair_counts(
        history_lines(landing), accepted_bars(landing, ["repair"])
    )


def repair_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored prices that would be lost if repairs overwrote them with incomplete bars."""
    landing = Landing(spark, folder)
    delta = accepted_bars(landing, ["repair"], copies_once=False)
    return merges.find_prices_lost_in_repair(history_lines(landing), delta)


def reseed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report what reseeding the history would remove, add and change, per series."""
    landing = Landing(spark, folder)
    seed_bars = accepted_bars(landing, ["initial"], copies_once=False)
    return merges.compare_with_seed(read_history_prices(landing), seed_bars)


def _read_stored_history(store: Store) -> DataFrame:
    history = (
        store.history.read() if store.history.exists() else empty_history(store.spark)
    )
    return history.selectExpr(*BAR_COLUMNS)
