"""Jobs that ingest landed extracts and write rejected records to quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barledger.model import PRICE_FIELDS, INCOMPLETE_REASON
from barledger.plans.admission import (
    LOG_COLUMNS,
    validate_landed_bars,
    with_instruments,
    with_rejection_reason,
)
from barledger.sources.answer_files import READERS
from barledger.sources.landed import get_distinct_fetches
from barledger.sources.landing import Landing
from barledger.sources.payloads import rejected_payloads
from barledger.storage.scratch import stage
from barledger.storage.store import Store

PAYLOAD_KEY = ("run_id", "fetch_id")

_RAW_TEXT_COLUMNS = ("time_text", *(f"{field}_text" for field in PRICE_FIELDS))
_LANDED_BAR_KEY = ("run_id", "vendor", "fetch_id", "bar_pos")


def land_response_files(path: str, table: str, landing: Landing) -> None:
    """Append saved vendor responses to a landing table. Reloading a file only adds duplicates."""
    READERS[table](landing.spark, path).write.mode("append").parquet(
        landing.path(table)
    )


def ingest_extracts(landing: Landing, store: Store, jobs: Sequence[str]) -> DataFrame:
    """Parse the extracts for `jobs` once, quarantine dropped rows, and return all rows, staged.

    A bar with `is_accepted` set has one row per instrument. Other bars and payloads without bars
    have one row each. Rows with a non-null `loss` are quarantined: rejected rows, and accepted rows
    that a seed or an hourly merge will drop as incomplete.
    """
    validated_df = with_rejection_reason(
        validate_landed_bars(landing, jobs, keep_empty=True), landing
    )
    staged_df = stage(
        with_instruments(validated_df, landing).selectExpr(
            *LOG_COLUMNS,
            "ticker",
            "if(vendor = 'jsonfeed', 'json_payloads', 'frame_rows') AS origin",
            "reason IS NULL AS is_accepted",
            f"coalesce(reason, if(job <> 'repair', {INCOMPLETE_REASON}, NULL)) AS loss",
            *(
                f"if(loss IS NULL, NULL, {column}) AS {column}"
                for column in _RAW_TEXT_COLUMNS
            ),
        ),
        dense=True,
    )
    quarantine_df = _quarantine_rows(
        staged_df.withColumnRenamed("loss", "reason")
    ).distinct()
    store.rejected_bars.append_new(quarantine_df, _LANDED_BAR_KEY, made_from=staged_df)
    return staged_df


def quarantine_bars(landing: Landing, store: Store) -> None:
    """Quarantine every landed bar that no job accepts, along with its raw values."""
    validated_df = with_rejection_reason(
        validate_landed_bars(landing, jobs=None), landing
    )
    store.rejected_bars.append_new(
        _quarantine_rows(validated_df), _LANDED_BAR_KEY, get_distinct_fetches(landing)
    )


def quarantine_payloads(landing: Landing, store: Store) -> None:
    """Quarantine every payload that yields no bars, along with its raw body."""
    payloads_df = landing["json_payloads"]
    store.rejected_payloads.append_new(
        rejected_payloads(payloads_df), PAYLOAD_KEY, payloads_df
    )


def _quarantine_rows(validated_df: DataFrame) -> DataFrame:
    raw_price_exprs = (
        f"coalesce({field}_text, string({field}_px)) AS {field}_text"
        for field in PRICE_FIELDS
    )
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        "vendor",
        "fetch_id",
        "bar_pos",
        "run_id",
        "ticker",
        "bar_time",
        "reason",
        "timeframe",
        "landed_at",
        "time_text",
        *raw_price_exprs,
    )
