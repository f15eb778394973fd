"""What to fetch, and audits of what landed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.plans import audits, estimates, requests
from barledger.sources.frames import frame_bars
from barledger.sources.history import history_lines, filter_usable_lines
from barledger.sources.landed import (
    filter_landing_by_job,
    get_distinct_fetches,
    landed_bars,
    read_landed_bars_with_duplicates,
    deduplicate_payloads,
)
from barledger.sources.landing import Landing


def fetch_plan(
    spark: SparkSession, folder: str, json_enabled: bool = True
) -> DataFrame:
    """The vendor requests that one run of each job makes."""
    landing = Landing(spark, folder)
    return requests.plan_requests(
        landing["symbol_map"], landing["hourly_targets"], json_enabled
    )


def catch_up_plan(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 10, 24, 18)
) -> DataFrame:
    """How stale each hourly series is at a wall time, and the smallest job that catches it up."""
    lines = filter_usable_lines(history_lines(Landing(spark, folder)))
    return requests.plan_catch_up(fetch_plan(spark, folder), lines, as_of)


def seed_missing_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The configured series that the seed left without bars."""
    landing = filter_landing_by_job(Landing(spark, folder), "initial")
    landed = landed_bars(landing, copies_once=False, keep_empty=True)
    return requests.find_unfulfilled_seed_requests(
        fetch_plan(spark, folder), landed, landing["job_runs"]
    )


def extract_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The good, skipped and failed extracts of each run and vendor."""
    landing = Landing(spark, folder)
    landed = landed_bars(landing, copies_once=False, keep_empty=True)
    return audits.count_fetch_outcomes(
        landed, landing["symbol_map"], landing["job_runs"]
    )


def fetch_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches in which a ticker's JSON fetches failed again and again."""
    return audits.find_failure_streaks(
        deduplicate_payloads(Landing(spark, folder)["json_payloads"])
    )


def history_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """The history lines that a merge would drop, change or stop on."""
    return audits.validate_history_lines(history_lines(Landing(spark, folder)))


def symbol_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where the symbol map, the targets, the extracts and the history disagree on names."""
    landing = Landing(spark, folder)
    return audits.find_symbol_mismatches(
        landing["symbol_map"],
        landing["hourly_targets"],
        get_distinct_fetches(landing),
        landing["history_lines"],
    )


def time_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The time formats that each input holds."""
    landing = Landing(spark, folder)
    return audits.profile_time_formats(history_lines(landing), landed_bars(landing))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """By day, the fields and JSON types that the vendor's bars carry."""
    return audits.profile_payload_fields(
        deduplicate_payloads(Landing(spark, folder)["json_payloads"])
    )


def clock_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bars that fall on one key once their offsets are dropped."""
    landing = Landing(spark, folder)
    return audits.find_offset_collisions(
        frame_bars(landing["frame_rows"]), landing["symbol_map"]
    )


def approx_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Roughly how many distinct bars and instruments the extracts hold per history partition."""
    landing = Landing(spark, folder)
    return estimates.estimate_partition_sizes(
        read_landed_bars_with_duplicates(landing), landing["symbol_map"]
    )


def approx_bar_age(spark: SparkSession, folder: str) -> DataFrame:
    """Roughly how old hourly bars are when they land, per job and vendor."""
    landing = Landing(spark, folder)
    return estimates.estimate_bar_age_quantiles(
        landed_bars(landing), landing["symbol_map"], landing["job_runs"]
    )
