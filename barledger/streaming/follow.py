"""Run a job on each micro-batch of newly landed extracts.

Corrections can arrive weeks late and must still be applied, so there is no watermark and a state
store would grow unbounded. Instead, jobs keep their state in tables and merge each batch
idempotently. Combined with checkpoint replay of unfinished batches, this prevents both data loss
and duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barledger.sources.landing import EXTRACT_TABLES, Landing
from barledger.sources.payloads import allow_duplicate_json_keys
from barledger.storage.scratch import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per table in a micro-batch, and the trigger interval.

    `every` is an interval such as "1 minute". If unset, the query stops after processing all
    available data.
    """

    files_per_batch: int = 1000
    every: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def start_landing_stream(
    landing: Landing,
    checkpoint: str,
    on_batch: Callable[[Landing], object],
    trigger_config: TriggerConfig,
    tables: Sequence[str] = EXTRACT_TABLES,
) -> StreamingQuery:
    """Start a query that calls `on_batch` with a `Landing` containing only the new extracts.

    Runs, the symbol map and targets are reloaded for each micro-batch. Files are never split
    across batches, so a fetch's rows are processed together if they land in one file.
    """
    allow_duplicate_json_keys(landing.spark)
    streams = {
        name: landing.stream(name, trigger_config.files_per_batch) for name in tables
    }
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.selectExpr("*", f"'{name}' AS origin") for name, df in streams.items()),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        extracts = {
            name: batch_df.filter(f"origin = '{name}'").selectExpr(*df.columns)
            for name, df in streams.items()
        }
        with scratch_scope(landing.spark):
            on_batch(landing.with_tables(**extracts))

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = union_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
