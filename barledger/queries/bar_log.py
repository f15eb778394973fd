"""The bar log, the quarantines, and what can be told from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.jobs.bar_log import (
    append_to_log,
    compact_log,
    compact_versions,
    rebuild_history,
    roll_back,
)
from barledger.jobs.intake import quarantine_bars, quarantine_payloads
from barledger.model import BAR_COLUMNS, JOBS, LINEAGE_COLUMNS
from barledger.plans import bar_log
from barledger.plans.admission import (
    accepted_bars,
    join_eligible_instruments,
    validate_landed_bars,
)
from barledger.sources.landing import Landing
from barledger.storage.scratch import stage
from barledger.storage.store import Store


def bar_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The bar log: every accepted bar of every run, with where it came from."""
    return append_to_log(Landing(spark, folder), Store.temporary(spark))


def bar_log_compaction(
    spark: SparkSession, folder: str, horizon: datetime = datetime(2024, 11, 2)
) -> DataFrame:
    """The bar log, loaded job by job, less what was superseded by a horizon in UTC."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    runs = landing["job_runs"]
    for job in JOBS:
        append_to_log(landing.with_tables(job_runs=runs.filter(runs.job == job)), store)
    return compact_log(store, horizon)


def history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """A clean history with unique keys, rebuilt from the accepted bars."""
    store = Store.temporary(spark)
    accepted = accepted_bars(Landing(spark, folder)).selectExpr(
        *BAR_COLUMNS, *LINEAGE_COLUMNS
    )
    rebuild_history(stage(accepted, dense=True), store)
    return store.bars.read().selectExpr(*bar_log.REBUILT_COLUMNS)


def history_as_of(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 10, 28, 6)
) -> DataFrame:
    """The history as it was known at a past moment in UTC, without later corrections."""
    return bar_log.rebuild_as_of(
        accepted_bars(Landing(spark, folder), copies_once=False), as_of
    )


def run_rollback(
    spark: SparkSession, folder: str, withdrawn_job: str = "repair"
) -> DataFrame:
    """The restores and deletes that take one job's runs out of the rebuilt history."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    log = append_to_log(landing, store)
    rebuild_history(log, store)
    runs = landing["job_runs"]
    return roll_back(log, runs.filter(runs.job == withdrawn_job), store)


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a bar has had, with the runs between which it held."""
    store = Store.temporary(spark)
    compact_versions(append_to_log(Landing(spark, folder), store), store)
    return store.bar_versions.read()


def rows_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The bars that each job took in, per vendor and series."""
    return bar_log.summarise_ingestion_by_series(accepted_bars(Landing(spark, folder)))


def fetch_window_yield(spark: SparkSession, folder: str) -> DataFrame:
    """How deep into the overlapping hourly windows new bars and corrections still turn up."""
    return bar_log.window_yield(bar_log_append(spark, folder))


def unfinished_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars that were captured before their hour ended and never refreshed."""
    return bar_log.find_unfinished_bars(
        accepted_bars(Landing(spark, folder), copies_once=False)
    )


def bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bar that ingestion rejects, with the reason."""
    store = Store.temporary(spark)
    quarantine_bars(Landing(spark, folder), store)
    return store.rejected_bars.read().selectExpr(
        "vendor", "fetch_id", "bar_pos", "run_id", "ticker", "bar_time", "reason"
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload that gives no bars, with the reason and the vendor's error."""
    store = Store.temporary(spark)
    quarantine_payloads(Landing(spark, folder), store)
    return store.rejected_payloads.read().drop("landed_at", "body", "run_range")


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sound bars that were lost with a failed fetch and that no other fetch supplied."""
    landing = Landing(spark, folder)
    judged = validate_landed_bars(landing, copies_once=False)
    return bar_log.find_recoverable_bars(join_eligible_instruments(judged, landing))
