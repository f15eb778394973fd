"""Feed health and inactivity monitoring, using summaries that merge idempotently in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.times import HOUR, period_start
from barledger.sources.payloads import parse_envelopes

# Matches the lookback window of an hourly fetch; a longer gap requires a repair.
_INACTIVITY_THRESHOLD = "INTERVAL 24 HOURS"

_LEDGER_KEY = ("vendor", "window_start", "fetch_id", "chunk")
_SESSION_WINDOW_PREFIX = (
    "OVER (PARTITION BY vendor, ticker ORDER BY first_sign, last_sign"
)


def fetch_ledger(landed_bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Build bitmaps of each fetch's `seen` and `broken` bar positions, with 64 positions per row.

    Setting a bit is idempotent, so a duplicated bar is counted once, even across batches.
    """
    return _merge_ledger_entries(
        landed_bars.join(runs, "run_id", "left").selectExpr(
            "vendor",
            f"{period_start('landed_at', HOUR)} AS window_start",
            "fetch_id",
            "shiftright(bar_pos, 6) AS chunk",
            "landed_at > started_at + INTERVAL 1 HOUR AS is_late",
            "coalesce(shiftleft(1L, bar_pos & 63), 0) AS seen",
            "if(time_broken OR price_broken, seen, 0) AS broken",
        )
    )


def combine_ledgers(held: DataFrame, new: DataFrame) -> DataFrame:
    return _merge_ledger_entries(held.unionByName(new))


def compute_hourly_health(ledger: DataFrame) -> DataFrame:
    """Count fetches (total, empty, late) and bars (total, malformed) per vendor and landing hour."""
    fetches = ledger.groupBy("vendor", "window_start", "fetch_id").agg(
        expr("bool_or(is_late) AS is_late"),
        expr("sum(bit_count(seen)) AS bars"),
        expr("sum(bit_count(broken)) AS broken_bars"),
    )
    return fetches.groupBy("vendor", "window_start").agg(
        expr("count(*) AS fetches"),
        expr("count_if(bars = 0) AS empty_fetches"),
        expr("count_if(is_late) AS late_fetches"),
        expr("sum(bars) AS bars"),
        expr("sum(broken_bars) AS broken_bars"),
    )


def build_daily_sessions(payloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the first and last activity and the last landing of any kind, per ticker and day.

    Activity (`is_sign`) is an hourly fetch with at least one bar. A gap within a day cannot exceed
    the inactivity threshold, so intermediate activity can be ignored.
    """
    payload_events = parse_envelopes(payloads).selectExpr(
        "'jsonfeed' AS vendor",
        "ticker",
        "landed_at",
        "payload_fault IS NULL AS is_sign",
    )
    frame_events = frames.selectExpr(
        "'framefeed'", "ticker", "landed_at", "timeframe = '1h'"
    )
    return (
        payload_events.union(frame_events)
        .groupBy("vendor", "ticker", expr("CAST(landed_at AS DATE) AS landed_day"))
        .agg(
            expr("min(landed_at) FILTER (WHERE is_sign) AS first_sign"),
            expr("max(landed_at) FILTER (WHERE is_sign) AS last_sign"),
            expr("max(landed_at) AS last_landing"),
        )
        .drop("landed_day")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a ticker's sessions that are within the inactivity threshold of each other.

    Rows without activity are combined into one separate session.
    """
    previous_end = f"max(last_sign) {_SESSION_WINDOW_PREFIX} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"first_sign IS NOT NULL AND (first_sign <= {previous_end} + {_INACTIVITY_THRESHOLD}) IS NOT TRUE"
    return (
        sessions.selectExpr("*", f"{is_new_session} AS starts")
        .selectExpr("*", f"count_if(starts) {_SESSION_WINDOW_PREFIX}) AS spell")
        .groupBy("vendor", "ticker", "spell")
        .agg(
            expr("min(first_sign) AS first_sign"),
            expr("max(last_sign) AS last_sign"),
            expr("max(last_landing) AS last_landing"),
        )
        .drop("spell")
    )


def find_inactivity_gaps(sessions: DataFrame) -> DataFrame:
    """Return the gap after each merged session, once it has ended or exceeded the threshold."""
    latest_landing = sessions.selectExpr("max(last_landing)").scalar()
    return (
        sessions.filter("last_sign IS NOT NULL")
        .selectExpr(
            "vendor",
            "ticker",
            "last_sign AS silent_from",
            f"lead(first_sign) {_SESSION_WINDOW_PREFIX}) AS resumed_at",
        )
        .filter(expr(f"silent_from + {_INACTIVITY_THRESHOLD}") < latest_landing)
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_LEDGER_KEY).agg(
        expr("bool_or(is_late) AS is_late"),
        expr("bit_or(seen) AS seen"),
        expr("bit_or(broken) AS broken"),
    )
