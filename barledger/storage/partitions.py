"""SQL expressions for table partition columns."""

from barledger.functions.times import month_label

RUNS_PER_PARTITION = 200


def timeframe_partition_expr(timeframe: str) -> str:
    """Return SQL for the partition value: the timeframe if it is path-safe, otherwise its hash.

    Dirty timeframes may be null, empty or differ only in case, which directory names cannot
    distinguish. The data files retain the original value.
    """
    is_path_safe = (
        rf"{timeframe} IN ('1h', '1wk') OR {timeframe} RLIKE r'\A[0-9a-z]{{1,16}}\z'"
    )
    return (
        f"if({is_path_safe}, {timeframe}, concat('other-', hex(xxhash64({timeframe}))))"
    )


BY_MONTH = {"bar_month": f"coalesce({month_label('bar_time')}, 'none')"}
BY_TIMEFRAME_AND_MONTH = {
    "timeframe_part": timeframe_partition_expr("timeframe"),
    **BY_MONTH,
}
BY_MONTH_OF_DATE = {"bar_month": month_label("bar_date")}
BY_LANDING_DAY = {"landed_day": "CAST(window_start AS DATE)"}
BY_RUN_RANGE = {"run_range": f"run_id DIV {RUNS_PER_PARTITION}"}
BY_VERSION_RANGE = {"version_range": f"history_version DIV {RUNS_PER_PARTITION}"}
