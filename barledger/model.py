"""Shared data model: the bar schema, its key columns and the deduplication order."""

VENDORS = ("jsonfeed", "framefeed")
JOBS = ("initial", "hourly", "repair")

PRICE_FIELDS = ("open", "high", "low", "close")
PRICES = tuple(f"{field}_px" for field in PRICE_FIELDS)

SERIES = ("instrument", "timeframe")
# The vendor is not part of the key, so one vendor's bar can replace the other's.
KEY = (*SERIES, "bar_time")

BAR_COLUMNS = ("bar_time", *PRICES, *SERIES, "vendor")
BAR_SCHEMA = """
    bar_time TIMESTAMP_NTZ, open_px DOUBLE, high_px DOUBLE, low_px DOUBLE, close_px DOUBLE,
    instrument STRING, timeframe STRING, vendor STRING
"""

# The run, fetch and position that a bar came from.
LINEAGE_COLUMNS = ("run_id", "fetch_id", "bar_pos")
# The order in which bars were requested. Within a run, jsonfeed is fetched before framefeed.
FETCH_ORDER = ("run_id", "vendor = 'framefeed'", "fetch_id", "bar_pos")

# High and low may be null in a complete bar.
IS_COMPLETE = "(bar_time IS NOT NULL AND open_px IS NOT NULL AND close_px IS NOT NULL)"
INCOMPLETE_REASON = """
    CASE WHEN time_broken THEN 'broken_time'
         WHEN bar_time IS NULL THEN 'missing_time'
         WHEN open_px IS NULL THEN 'missing_open'
         WHEN close_px IS NULL THEN 'missing_close' END
"""
