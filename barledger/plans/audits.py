"""Data quality checks on the inputs: fetch outcomes, format profiling and symbol consistency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.sql import struct
from barledger.functions.times import to_utc, is_blank, truncate_to_second
from barledger.model import KEY, VENDORS
from barledger.operators.joins import join_summary
from barledger.operators.ordered import (
    SKEWED_GROUP_ROWS,
    Ordering,
    apply_with_skew_split,
    with_running_count,
)
from barledger.operators.reshape import count_by, one_row_per_label
from barledger.sources.history import HAS_SERIES
from barledger.sources.normalise import (
    filter_complete_bars,
    truncate_to_seconds,
    with_utc_offset,
)
from barledger.sources.payloads import parse_envelopes, with_document
from barledger.sources.symbols import join_symbol_map
from barledger.storage.scratch import stage

_LINE_VALIDATION_RULES = {
    "missing_time": is_blank("time_text"),
    "broken_time": "time_broken",
    "fractional_time": f"bar_time <> {truncate_to_second('bar_time')}",
    "no_series": f"NOT {HAS_SERIES}",
    "missing_open": "open_px IS NULL",
    "missing_close": "close_px IS NULL",
}

_FETCH_OUTCOMES = {
    "unknown_ticker": "is_mapped IS NULL",
    "no_bars": "bars = 0",
    "broken_time": "time_broken",
    "broken_price": "price_broken",
    "sound": "true",
}

_TICKER_FETCH_ORDERING = Ordering(
    ("ticker",),
    ("run_id", "fetch_id"),
    block="shiftright(run_id, 10)",
    finer_block="struct(run_id, shiftright(fetch_id, 12))",
)


def validate_history_lines(lines: DataFrame) -> DataFrame:
    """Return one row per history line and problem that would make a merge drop it, alter it or fail."""
    rule_violations = one_row_per_label(
        lines, "problem", _LINE_VALIDATION_RULES
    ).selectExpr("line_no", "problem", "CAST(NULL AS BIGINT) AS winner_line_no")
    # Wrap the join key in a struct so that its fields are compared null-safely.
    keyed_lines = filter_complete_bars(lines).selectExpr(
        "line_no", f"{struct(*KEY)} AS key"
    )
    duplicate_keys = (
        keyed_lines.groupBy("key")
        .agg(expr("max(line_no) AS winner_line_no"), expr("count(*) AS contenders"))
        .filter("contenders > 1")
    )
    superseded = (
        join_summary(keyed_lines, duplicate_keys, ["key"])
        .filter("line_no < winner_line_no")
        .selectExpr("line_no", "'superseded' AS problem", "winner_line_no")
    )
    return rule_violations.union(superseded)


def count_fetch_outcomes(
    landed_bars: DataFrame, symbol_map: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count fetches per run and vendor, classifying each by its first matching outcome.

    `landed_bars` must also include a row for each payload without bars, and may contain duplicates.
    """
    fetches = landed_bars.groupBy("vendor", "fetch_id", "run_id", "ticker").agg(
        expr("count(bar_pos) AS bars"),
        expr("bool_or(time_broken) AS time_broken"),
        expr("bool_or(price_broken) AS price_broken"),
    )
    mapped_tickers = symbol_map.selectExpr(
        "vendor", "ticker", "true AS is_mapped"
    ).distinct()
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _FETCH_OUTCOMES.items()
    )
    counts = (
        join_summary(fetches, mapped_tickers, ["vendor", "ticker"], "left")
        .selectExpr("run_id", "vendor", f"CASE {when_clauses} END AS outcome")
        .groupBy("run_id", "vendor")
        .agg(
            expr("count(*) AS fetches"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in _FETCH_OUTCOMES
            ),
        )
    )
    run_vendor_pairs = runs.selectExpr(
        "run_id", f"explode(array{VENDORS}) AS vendor", "job"
    )
    return run_vendor_pairs.join(counts, ["run_id", "vendor"], "left").fillna(0)


def find_symbol_mismatches(
    symbol_map: DataFrame, targets: DataFrame, fetches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find mismatches between the symbol map, the targets, the distinct `fetches` and the history."""
    ticker_findings = one_row_per_label(
        count_by(("vendor", "ticker"), fetches=fetches, instruments=symbol_map),
        "finding",
        {
            "unmapped_ticker": "instruments = 0",
            "never_fetched": "fetches = 0",
            "shared_ticker": "instruments > 1",
        },
    ).selectExpr(
        "finding",
        "vendor",
        "ticker AS subject",
        "if(finding = 'unmapped_ticker', fetches, instruments) AS occurrences",
    )
    instrument_findings = one_row_per_label(
        count_by(
            ("instrument",),
            targets=targets,
            lines=lines.filter("instrument IS NOT NULL"),
            tickers=symbol_map,
            frame_tickers=symbol_map.filter("vendor = 'framefeed'"),
        ),
        "finding",
        {
            "unknown_target": "targets > 0 AND frame_tickers = 0",
            "orphan_history": "lines > 0 AND tickers = 0",
        },
    ).selectExpr(
        "finding",
        "NULL",
        "instrument",
        "if(finding = 'unknown_target', targets, lines)",
    )
    return ticker_findings.union(instrument_findings)


def profile_time_formats(lines: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """Return the count and time range of timestamp strings for each source and format."""
    time_columns = ("time_text", "bar_time", "time_broken")
    timestamps = lines.selectExpr("'history_lines' AS origin", *time_columns).union(
        landed_bars.selectExpr(
            "if(vendor = 'jsonfeed', 'json_payloads', 'frame_rows')", *time_columns
        )
    )
    time_format = """
        CASE WHEN time_broken THEN 'broken'
             WHEN bar_time IS NULL THEN 'missing'
             WHEN contains(time_text, '.') THEN 'fraction'
             WHEN substr(ltrim(time_text), length('yyyy-MM-dd HH:mm:'), 1) = ':' THEN 'second'
             WHEN contains(time_text, ':') THEN 'minute'
             ELSE 'date' END
    """
    return (
        with_utc_offset(timestamps)
        .groupBy(
            "origin",
            expr(f"{time_format} AS shape"),
            expr("bar_time IS NOT NULL AND contains(time_text, 'T') AS t_separator"),
            expr("utc_offset IS NOT NULL AS has_offset"),
        )
        .agg(
            expr("count(*) AS texts"),
            expr("min(bar_time) AS first_time"),
            expr("max(bar_time) AS last_time"),
        )
    )


def profile_payload_fields(payloads: DataFrame) -> DataFrame:
    """Profile bar fields and their JSON types per landing day. `payloads` must be deduplicated."""
    json_type = """
        CASE WHEN spark_type = 'STRING' THEN 'string'
             WHEN spark_type = 'BOOLEAN' THEN 'boolean'
             WHEN spark_type = 'VOID' THEN 'null'
             WHEN startswith(spark_type, 'ARRAY') THEN 'array'
             WHEN startswith(spark_type, 'OBJECT') THEN 'object'
             ELSE 'number' END
    """
    bar_objects = "try_variant_get(document, '$.values', 'ARRAY<MAP<STRING, VARIANT>>')"
    return (
        with_document(payloads)
        .selectExpr(
            "fetch_id",
            "CAST(landed_at AS DATE) AS landed_day",
            f"explode({bar_objects}) AS bar",
        )
        .selectExpr("fetch_id", "landed_day", "explode(bar) AS (field_name, content)")
        .selectExpr("*", "schema_of_variant(content) AS spark_type")
        .groupBy("landed_day", "field_name", expr(f"{json_type} AS json_type"))
        .agg(expr("count(*) AS bars"), expr("count(DISTINCT fetch_id) AS payloads"))
    )


def find_failure_streaks(
    payloads: DataFrame, min_failures: int = 2, crowded_rows: int = SKEWED_GROUP_ROWS
) -> DataFrame:
    """Find streaks of payloads without bars for each ticker. `payloads` must be deduplicated."""
    outcomes = stage(
        parse_envelopes(payloads).selectExpr(
            "ticker", "run_id", "fetch_id", "payload_fault IS NOT NULL AS failed"
        )
    )

    def count_successes(fetches: DataFrame, ordering: Ordering) -> DataFrame:
        return with_running_count(fetches, ordering, "NOT failed", "successes")

    # Group each successful fetch with the failure streak that it ends.
    return (
        apply_with_skew_split(
            outcomes, _TICKER_FETCH_ORDERING, count_successes, crowded_rows
        )
        .groupBy("ticker", expr("successes - if(failed, 0, 1) AS streak"))
        .agg(
            expr("min(struct(run_id, fetch_id)).fetch_id AS first_fetch_id"),
            expr("min(run_id) AS first_run_id"),
            expr("max(run_id) FILTER (WHERE failed) AS last_run_id"),
            expr("count_if(failed) AS failures"),
            expr("max(run_id) FILTER (WHERE NOT failed) AS recovered_run_id"),
        )
        .filter(f"failures >= {min_failures}")
        .drop("streak")
    )


def find_offset_collisions(frames: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Find keys shared by frame bars with different UTC offsets, and therefore different instants."""
    utc_time = to_utc("bar_time", "utc_offset", zone="NULL")
    collisions = (
        truncate_to_seconds(with_utc_offset(frames))
        .groupBy("vendor", "ticker", "timeframe", "bar_time")
        .agg(
            expr("count(DISTINCT utc_offset) AS instants"),
            expr(f"min({utc_time}) AS first_utc"),
            expr(f"max({utc_time}) AS last_utc"),
        )
        .filter("instants > 1")
    )
    # An instrument has one ticker per vendor, so the symbol map can be joined after aggregating.
    return join_symbol_map(collisions, symbol_map).selectExpr(
        *KEY, "instants", "first_utc", "last_utc"
    )
