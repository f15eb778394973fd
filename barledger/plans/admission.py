"""Validate landed bars, deciding which ones a job accepts and why it rejects the rest.

A malformed bar fails only its own fetch. An initial run rejects that entire fetch, while hourly
and repair runs keep the bars that precede the malformed one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.model import BAR_COLUMNS, JOBS
from barledger.operators.joins import join_summary
from barledger.operators.layout import repartition_for_parallelism
from barledger.sources.frames import frame_bars
from barledger.sources.landed import deduplicate_frames, deduplicate_payloads
from barledger.sources.landing import Landing
from barledger.sources.payloads import payload_bars
from barledger.sources.symbols import join_symbol_map, with_target_flag

LOG_COLUMNS = (*BAR_COLUMNS, "run_id", "job", "fetch_id", "bar_pos", "landed_at")

_FAULT_EXPR = """
    CASE WHEN payload_fault IS NOT NULL THEN payload_fault
         WHEN time_broken THEN 'broken_time'
         WHEN price_broken AND job <> 'initial' THEN 'broken_price'
         WHEN close_px IS NULL AND (job = 'initial' OR job = 'repair' AND vendor = 'framefeed')
             THEN 'no_close'
         WHEN first_break IS NOT NULL AND (job = 'initial' OR bar_pos > first_break)
             THEN 'fetch_failed' END
"""

# Repair runs use jsonfeed even where that vendor is disabled for the other jobs.
_IS_ELIGIBLE = """
    CASE WHEN vendor = 'jsonfeed' THEN json_enabled OR job = 'repair'
         WHEN timeframe = '1h' THEN is_target
         ELSE timeframe = '1wk' AND job = 'initial' END
"""


def validate_landed_bars(
    landing: Landing,
    jobs: Sequence[str] | None = JOBS,
    copies_once: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Return the bars landed by runs of `jobs`, with their `job` and any validation error (`fault`).

    `jobs=None` returns all landed bars, with a null `job` for those from an unknown run. See
    `landed_bars` for the other options.
    """
    runs = landing["job_runs"].filter(f"job IN ({', '.join(map(repr, jobs or JOBS))})")
    payloads, frames = landing["json_payloads"], landing["frame_rows"]
    if jobs:
        payloads, frames = (
            df.join(runs, "run_id", "left_semi") for df in (payloads, frames)
        )
    bars = _payload_bars_with_first_error(payloads, runs, keep_empty).unionByName(
        _frame_bars_with_first_error(frames, runs, copies_once)
    )
    return bars.selectExpr("*", f"{_FAULT_EXPR} AS fault")


def join_eligible_instruments(validated_bars: DataFrame, landing: Landing) -> DataFrame:
    """Return one row per bar and mapped instrument eligible for its job, vendor and timeframe."""
    return join_symbol_map(validated_bars, _get_symbol_routes(landing)).filter(
        _IS_ELIGIBLE
    )


def accepted_bars(
    landing: Landing, jobs: Sequence[str] = JOBS, copies_once: bool = True
) -> DataFrame:
    """Return the bars accepted by runs of `jobs`, keeping duplicate keys, null times and null prices."""
    valid_bars = validate_landed_bars(landing, jobs, copies_once).filter(
        "fault IS NULL"
    )
    return join_eligible_instruments(valid_bars, landing)


def with_rejection_reason(validated_bars: DataFrame, landing: Landing) -> DataFrame:
    """Add the rejection `reason`, which is null if the bar is accepted for any instrument."""
    tickers = (
        _get_symbol_routes(landing)
        .groupBy("vendor", "ticker")
        .agg(expr("bool_or(is_target) AS is_target"))
    )
    # Repartition the aggregate so adaptive query execution can split a skewed ticker in the join.
    return validated_bars.join(
        repartition_for_parallelism(tickers), ["vendor", "ticker"], "left"
    ).selectExpr(
        "* EXCEPT (is_target)",
        f"""
        CASE WHEN job IS NULL THEN 'unknown_run'
             WHEN is_target IS NULL THEN 'unknown_ticker'
             WHEN NOT {_IS_ELIGIBLE} THEN 'not_eligible'
             ELSE fault END AS reason
        """,
    )


def with_instruments(bars_with_reason: DataFrame, landing: Landing) -> DataFrame:
    """Join accepted bars to each eligible `instrument`. Rejected bars appear once, with null."""
    routes = _get_symbol_routes(landing).selectExpr(
        "instrument", "is_target", "vendor AS route_vendor", "ticker AS route_ticker"
    )
    join_condition = expr(
        f"vendor = route_vendor AND ticker = route_ticker AND reason IS NULL AND {_IS_ELIGIBLE}"
    )
    return bars_with_reason.join(routes, join_condition, "left")


def _payload_bars_with_first_error(
    payloads: DataFrame, runs: DataFrame, keep_empty: bool
) -> DataFrame:
    # A payload is a single row, so its bars form a bounded window and are already co-located.
    is_malformed = "time_broken OR price_broken AND job <> 'initial'"
    bars = payload_bars(
        deduplicate_payloads(payloads.join(runs, "run_id", "left")), keep_empty
    )
    return bars.selectExpr(
        "*",
        f"min(if({is_malformed}, bar_pos, NULL)) OVER (PARTITION BY fetch_id) AS first_break",
    )


def _frame_bars_with_first_error(
    frames: DataFrame, runs: DataFrame, copies_once: bool
) -> DataFrame:
    # A frame fetch can be arbitrarily large, so only its malformed rows are grouped by fetch.
    bars_with_duplicates = frame_bars(frames)
    first_errors = (
        bars_with_duplicates.filter("time_broken")
        .groupBy("fetch_id")
        .agg(
            expr("min(bar_pos) AS first_broken"),
            expr(
                "min(bar_pos) FILTER (WHERE close_px IS NOT NULL) AS first_broken_with_close"
            ),
        )
    )
    bars = (
        frame_bars(deduplicate_frames(frames)) if copies_once else bars_with_duplicates
    )
    # Repair runs drop frame rows with no close price before validating timestamps.
    return join_summary(
        bars.join(runs, "run_id", "left"), first_errors, ["fetch_id"], "left"
    ).selectExpr(
        "* EXCEPT (first_broken, first_broken_with_close)",
        "if(job = 'repair', first_broken_with_close, first_broken) AS first_break",
    )


def _get_symbol_routes(landing: Landing) -> DataFrame:
    return with_target_flag(landing["symbol_map"], landing["hourly_targets"])
