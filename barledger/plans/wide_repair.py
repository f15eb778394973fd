"""History repair from wide (multi-ticker) frames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.model import BAR_COLUMNS, KEY, LINEAGE_COLUMNS
from barledger.operators.joins import join_summary
from barledger.operators.keep_last import keep_last
from barledger.sources.symbols import join_symbol_map, with_target_flag
from barledger.storage.scratch import stage


def build_wide_frame_upserts(
    flattened_bars: DataFrame,
    symbol_map: DataFrame,
    targets: DataFrame,
    history_lines: DataFrame,
) -> DataFrame:
    """Return the latest recovered bar per key for target instruments; `is_new` flags inserts.

    Each ticker's slice of a fetch is treated as a single-ticker repair frame: rows with a null
    close are dropped, and then the slice is truncated at its first malformed timestamp.
    """
    bars_with_close = stage(
        flattened_bars.filter("close_px IS NOT NULL").drop("time_text")
    )
    slice_keys = ["fetch_id", "ticker"]
    first_malformed_rows = (
        bars_with_close.filter("time_broken")
        .groupBy(*slice_keys)
        .agg(expr("min(row_no) AS first_break"))
    )
    valid_bars = (
        join_summary(bars_with_close, first_malformed_rows, slice_keys, "left")
        .filter(
            "bar_time IS NOT NULL AND (first_break IS NULL OR row_no < first_break)"
        )
        .selectExpr(
            "*", "row_no AS bar_pos", "'framefeed' AS vendor", "'1h' AS timeframe"
        )
    )
    target_bars = join_symbol_map(
        valid_bars, with_target_flag(symbol_map, targets).filter("is_target")
    )
    existing_keys = history_lines.selectExpr(*KEY, "true AS is_held").distinct()
    return (
        keep_last(target_bars, KEY, LINEAGE_COLUMNS)
        .join(existing_keys.hint("merge"), list(KEY), "left")
        .selectExpr(*BAR_COLUMNS, *LINEAGE_COLUMNS, "is_held IS NULL AS is_new")
    )
