"""Job output tables stored under a single root folder."""

from typing import Self

from pyspark.sql import SparkSession

from barledger.storage.partitions import (
    BY_LANDING_DAY,
    BY_MONTH,
    BY_MONTH_OF_DATE,
    BY_RUN_RANGE,
    BY_TIMEFRAME_AND_MONTH,
    BY_VERSION_RANGE,
)
from barledger.storage.scratch import scratch_path
from barledger.storage.table import Table
from barledger.storage.versions import VersionLog

_FETCH_LAYOUT = (BY_RUN_RANGE, ("run_id", "fetch_id"))
_DELIVERY_LAYOUT = (BY_RUN_RANGE, ("run_id", "fetch_id", "bar_pos"))
_BAR_ORDER = ("instrument", "bar_time")


class Store:
    """Registry of all output tables. Nothing is read or created until a table is used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        # The history has two layouts: a full sorted snapshot and a table updated per partition.
        self.history = self._table("history")
        self.bars = self._table(
            "bars", BY_TIMEFRAME_AND_MONTH, _BAR_ORDER, counted=True
        )
        self.csv_export = VersionLog(spark, f"{root}/csv_export")
        self.merged_fetches = self._table("merged_fetches", *_DELIVERY_LAYOUT)

        self.bar_log = self._table("bar_log", *_DELIVERY_LAYOUT)
        self.compacted_fetches = self._table("compacted_fetches", *_FETCH_LAYOUT)
        self.withdrawn_runs = self._table("withdrawn_runs")
        self.bar_versions = self._table("bar_versions")
        self.seed_report = self._table("seed_report")
        self.repair_report = self._table("repair_report")

        self.rejected_bars = self._table("rejected_bars", *_DELIVERY_LAYOUT)
        self.rejected_payloads = self._table("rejected_payloads", *_FETCH_LAYOUT)
        self.rejected_lines = self._table(
            "rejected_lines", BY_VERSION_RANGE, ("line_no",)
        )
        self.rejected_csv_lines = self._table("rejected_csv_lines")

        self.payload_bars = self._table("payload_bars", *_DELIVERY_LAYOUT)
        self.latest_bars = self._table("latest_bars")
        self.hourly_bars = self._table("hourly_bars", BY_MONTH, _BAR_ORDER)
        self.daily_bars = self._table(
            "daily_bars", BY_MONTH_OF_DATE, ("instrument", "bar_date")
        )
        self.fetch_accounts = self._table("fetch_accounts", *_FETCH_LAYOUT)
        self.fetch_ledger = self._table(
            "fetch_ledger", BY_LANDING_DAY, ("fetch_id", "chunk")
        )
        self.feed_health = self._table("feed_health")
        self.live_spells = self._table("live_spells")
        self.silence_alerts = self._table("silence_alerts")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in scratch space, to run a job without modifying a real store."""
        return cls(spark, scratch_path(spark, "store"))

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version of any table or the CSV export."""
        version_logs = [
            table.versions for table in vars(self).values() if isinstance(table, Table)
        ]
        return [
            folder
            for log in (*version_logs, self.csv_export)
            for folder in log.unused_folders()
        ]

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/stream_checkpoints/{name}"

    def _table(self, name: str, *layout, counted: bool = False) -> Table:
        return Table(self.spark, f"{self.root}/{name}", *layout, counted=counted)
