"""Fetch accounts: the outcome of each hourly fetch and the number of history rows sourced from it.

An account stores its retained row counts by history month. A batch overwrites the counts for the
months that it affects, so it reads no other months and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.model import IS_COMPLETE

_FETCH_KEY = ["vendor", "fetch_id", "run_id"]
_FACT_COLUMNS = ("ticker", "outcome", "landed_bars", "merged_bars")


def batch_accounts(
    validated_bars: DataFrame, before_upsert: DataFrame, after_upsert: DataFrame
) -> DataFrame:
    """Build accounts for a batch's fetches and for any fetch with bars in the affected partitions.

    `validated_bars` is the batch from `ingest_extracts`. `before_upsert` and `after_upsert` are
    snapshots of the affected partitions. Fact columns are null for fetches from other batches.
    """
    return _aggregate_fetch_outcomes(validated_bars).join(
        _count_retained_rows_by_month(before_upsert, after_upsert), _FETCH_KEY, "full"
    )


def combine_accounts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new accounts into the stored ones, preferring non-null new facts and monthly counts."""
    old = stored.selectExpr(
        *_FETCH_KEY, f"struct({', '.join(_FACT_COLUMNS)}, held_by_month) AS old"
    )
    merged_counts = "map_zip_with(held_by_month, old.held_by_month, (month, now, then) -> nvl(now, then))"
    return new.join(old, _FETCH_KEY, "full").selectExpr(
        *_FETCH_KEY,
        *(f"coalesce({column}, old.{column}) AS {column}" for column in _FACT_COLUMNS),
        f"coalesce({merged_counts}, held_by_month, old.held_by_month) AS held_by_month",
    )


def compute_fetch_totals(accounts: DataFrame) -> DataFrame:
    """Return the reporting view of the accounts, with `quarantined_bars` and `held_rows` totals."""
    total_retained = (
        "aggregate(map_values(held_by_month), 0L, (total, rows) -> total + rows)"
    )
    return accounts.filter("outcome IS NOT NULL").selectExpr(
        *_FETCH_KEY,
        *_FACT_COLUMNS,
        "landed_bars - merged_bars AS quarantined_bars",
        f"coalesce({total_retained}, 0) AS held_rows",
    )


def _aggregate_fetch_outcomes(validated_bars: DataFrame) -> DataFrame:
    outcome = """
        CASE WHEN bool_or(loss = 'unknown_ticker') THEN 'unknown_ticker'
             WHEN bool_or(loss = 'not_eligible') THEN 'not_eligible'
             WHEN sum(bars) = 0 THEN 'no_bars'
             WHEN bool_or(loss IN ('broken_time', 'broken_price')) THEN 'cut_short'
             ELSE 'sound' END
    """
    is_merged = f"is_accepted AND {IS_COMPLETE} AS is_merged"
    # A bar has one row per instrument. A bitmap of 64-bit words counts it once without shuffling it.
    return (
        validated_bars.selectExpr("*", is_merged, "shiftright(bar_pos, 6) AS word")
        .groupBy(*_FETCH_KEY, "ticker", "loss", "is_merged", "word")
        .agg(expr("nvl(bit_count(bit_or(shiftleft(1L, bar_pos & 63))), 0) AS bars"))
        .groupBy(*_FETCH_KEY, "ticker")
        .agg(
            expr(f"{outcome} AS outcome"),
            expr("sum(bars) AS landed_bars"),
            expr("sum(if(is_merged, bars, 0)) AS merged_bars"),
        )
    )


def _count_retained_rows_by_month(
    before_upsert: DataFrame, after_upsert: DataFrame
) -> DataFrame:
    """Count each fetch's retained rows by month, with 0 for a month whose rows were all replaced."""
    return (
        after_upsert.selectExpr("*", "true AS wins")
        .unionByName(before_upsert, allowMissingColumns=True)
        .filter("fetch_id IS NOT NULL")
        .withColumnRenamed("bar_month", "month")
        .groupBy(*_FETCH_KEY, "month")
        .agg(expr("count_if(wins) AS rows"))
        .groupBy(*_FETCH_KEY)
        .agg(
            expr("map_from_entries(collect_list(struct(month, rows))) AS held_by_month")
        )
    )
