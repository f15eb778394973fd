"""Merge deltas into the history and report the resulting changes.

`lines` are history lines with a `line_no`; a `delta` contains accepted bars with their lineage.
History lines sort first, followed by the delta in fetch order, and the last row per key is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.sql import struct
from barledger.model import (
    BAR_COLUMNS,
    FETCH_ORDER,
    IS_COMPLETE,
    KEY,
    LINEAGE_COLUMNS,
    PRICE_FIELDS,
    PRICES,
    SERIES,
)
from barledger.operators.keep_last import keep_last
from barledger.operators.reshape import count_by
from barledger.sources.normalise import filter_complete_bars, truncate_to_seconds

# History lines have a null `run_id`, so they sort first.
MERGE_ORDER = ("run_id", "line_no", *FETCH_ORDER[1:])


def union_history_and_delta(
    lines: DataFrame, delta: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union history lines and delta bars into a DataFrame that can be sorted by `MERGE_ORDER`."""
    return lines.selectExpr(*BAR_COLUMNS, "line_no").unionByName(
        delta.selectExpr(*BAR_COLUMNS, *LINEAGE_COLUMNS, *extra_columns),
        allowMissingColumns=True,
    )


def clean_history(lines: DataFrame) -> DataFrame:
    """Deduplicate the history for an hourly merge, keeping the last complete line per key."""
    return keep_last(filter_complete_bars(lines), KEY, ("line_no",)).selectExpr(
        *BAR_COLUMNS
    )


def deduplicate_delta(delta: DataFrame) -> DataFrame:
    """Return the last complete bar per key in fetch order, with timestamps truncated to seconds."""
    return keep_last(filter_complete_bars(delta), KEY, FETCH_ORDER)


def deduplicate_history_for_repair(lines: DataFrame) -> DataFrame:
    """Return the last history line per key for a repair, excluding malformed timestamps.

    Incomplete bars and fractional seconds are preserved.
    """
    return keep_last(_filter_repairable(lines), KEY, ("line_no",)).selectExpr(
        *BAR_COLUMNS
    )


def get_hourly_changes(lines: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the bars that an hourly merge inserts or updates, with the previous close and vendor."""
    value_struct = struct(*PRICES, "vendor")
    return (
        _join_old_values(
            deduplicate_delta(delta), clean_history(lines), value_struct, "left"
        )
        .filter(f"NOT old <=> {value_struct}")
        .selectExpr(
            *BAR_COLUMNS,
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "old.close_px AS old_close_px",
            "old.vendor AS old_vendor",
        )
    )


def compute_hourly_growth(
    lines: DataFrame, delta: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the ingested bar count, new key count and cumulative total for each hourly run.

    The history is treated as a run with a null id. Both grouping sets share one scan of the input.
    """
    rows = truncate_to_seconds(union_history_and_delta(lines, delta)).selectExpr(
        *KEY, "run_id", "run_id AS of_run", f"{IS_COMPLETE} AS valid"
    )
    grouped_counts = rows.groupingSets([["of_run"], list(KEY)], "of_run", *KEY).agg(
        expr("grouping(of_run) = 0 AS per_run"),
        expr("count(*) AS row_count"),
        expr("count_if(valid) AS valid_count"),
        expr("bool_or(valid AND run_id IS NULL) AS in_history"),
        expr("min(if(valid, run_id, NULL)) AS first_run"),
    )
    attributed_counts = grouped_counts.selectExpr(
        "CASE WHEN per_run THEN of_run WHEN NOT in_history THEN first_run END AS run_id",
        "if(per_run, row_count, 0) AS delta_rows",
        "if(per_run, valid_count, 0) AS valid_rows",
        "if(NOT per_run AND valid_count > 0, 1, 0) AS new_keys",
    )
    zero_counts = runs.filter("job = 'hourly'").selectExpr("run_id", "0", "0", "0")
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in ("delta_rows", "valid_rows", "new_keys")
    ]
    run_totals = attributed_counts.union(zero_counts).groupBy("run_id").agg(*sums)
    # The unpartitioned window processes only one row per run, regardless of the number of bars.
    return run_totals.selectExpr(
        "*", "sum(new_keys) OVER (ORDER BY run_id) AS total_rows"
    ).filter("run_id IS NOT NULL")


def reconcile_repair_counts(lines: DataFrame, delta: DataFrame) -> DataFrame:
    """Return a repair's initial, recovered, final and net added row counts per series."""
    return (
        count_by(KEY, held=_filter_repairable(lines), recovered=delta)
        .groupBy(*SERIES)
        .agg(
            expr("sum(held) AS history_rows"),
            expr("sum(recovered) AS recovered_rows"),
            expr("count(*) AS final_rows"),
            expr("count(*) - sum(held) AS net_added"),
        )
    )


def find_prices_lost_in_repair(lines: DataFrame, delta: DataFrame) -> DataFrame:
    """Find stored prices that a repair would overwrite with null."""
    stored_bars = keep_last(lines.filter("bar_time IS NOT NULL"), KEY, ("line_no",))
    incomplete_updates = keep_last(delta, KEY, FETCH_ORDER).filter(
        " OR ".join(f"{price} IS NULL" for price in PRICES)
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}_px, {field}_px" for field in PRICE_FIELDS
    )
    return (
        _join_old_values(incomplete_updates, stored_bars, struct(*PRICES), "inner")
        .selectExpr(
            *KEY,
            f"stack(4, {stack_args}) AS (price_field, lost_px, new_px)",
            "vendor AS new_vendor",
        )
        .filter("lost_px IS NOT NULL AND new_px IS NULL")
        .drop("new_px")
    )


def compare_with_seed(stored_bars: DataFrame, seed_delta: DataFrame) -> DataFrame:
    """Count the history-only, seed-only, matching and changed bars in each series."""
    prices = struct(*PRICES)
    seed_bars = deduplicate_delta(seed_delta).selectExpr(*KEY, f"{prices} AS new")
    return (
        _join_old_values(seed_bars, stored_bars, prices, "full")
        .groupBy(*SERIES)
        .agg(
            expr("count_if(new IS NULL) AS only_stored"),
            expr("count_if(old IS NULL) AS only_fresh"),
            expr("count_if(old = new) AS same_bars"),
            expr("count_if(old <> new) AS changed_bars"),
            expr("min(if(old <> new, bar_time, NULL)) AS first_changed"),
        )
    )


def _filter_repairable(lines: DataFrame) -> DataFrame:
    return lines.filter("NOT time_broken")


def _join_old_values(
    new: DataFrame, old: DataFrame, value_struct: str, how: str
) -> DataFrame:
    # Sort-merge join: both sides grow with the data and are already partitioned by their unique key.
    return new.join(
        old.selectExpr(*KEY, f"{value_struct} AS old").hint("merge"), list(KEY), how
    )
