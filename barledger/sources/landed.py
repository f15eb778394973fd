"""Read both vendors' landed bars into a common schema, before any job-specific rules."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.model import PRICES
from barledger.operators.layout import repartition_for_parallelism
from barledger.sources.frames import frame_bars
from barledger.sources.landing import Landing
from barledger.sources.payloads import payload_bars

BODY_BYTES_PER_TASK = 32 << 20


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered payloads by `fetch_id`.

    The shuffle costs a tenth as much as parsing and balances that work by body size rather than
    file size. Spark would size partitions by compressed bytes, which expand many times over in
    downstream sorts, so the partition count is derived from the uncompressed body size instead.
    """
    fetch_stats = payloads.groupBy("fetch_id").agg(
        expr("max(octet_length(body)) AS bytes"), expr("count(*) - 1 AS copies")
    )
    total_bytes, max_duplicate_bytes = fetch_stats.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(max(bytes * copies), 0)"
    ).first()
    deduplicated = payloads.dropDuplicates(["fetch_id"])
    if total_bytes <= BODY_BYTES_PER_TASK:
        return deduplicated
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * ceil(total_bytes / BODY_BYTES_PER_TASK / parallelism)
    if max_duplicate_bytes > BODY_BYTES_PER_TASK:
        # One fetch's duplicates would overload a partition, so deduplicate before repartitioning.
        return deduplicated.repartition(num_partitions, "fetch_id")
    return payloads.repartition(num_partitions, "fetch_id").dropDuplicates(["fetch_id"])


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate redelivered frame rows.

    Duplicates match on all columns. Grouping by the string columns too keeps this a hash aggregate.
    """
    return frames.dropDuplicates(
        [column for column in frames.columns if column not in PRICES]
    )


def landed_bars(
    landing: Landing, copies_once: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Read all landed bars, identified by vendor ticker.

    If duplicates cannot affect the result, pass `copies_once=False` to skip deduplicating frame
    rows and avoid a shuffle. See `payload_bars` for `keep_empty`.
    """
    payloads = deduplicate_payloads(landing["json_payloads"])
    frames = landing["frame_rows"]
    return payload_bars(payloads, keep_empty).unionByName(
        frame_bars(deduplicate_frames(frames) if copies_once else frames)
    )


def read_landed_bars_with_duplicates(landing: Landing) -> DataFrame:
    """Read all landed bars without deduplication."""
    payloads = repartition_for_parallelism(landing["json_payloads"])
    return payload_bars(payloads).unionByName(frame_bars(landing["frame_rows"]))


def filter_by_job(extracts: DataFrame, runs: DataFrame, job: str) -> DataFrame:
    """Keep only the extracts requested by runs of `job`."""
    return extracts.join(runs.filter(runs.job == job), "run_id", "left_semi")


def filter_landing_by_job(landing: Landing, job: str) -> Landing:
    """Restrict the landing zone to one job's payloads and frames before they are parsed."""
    runs = landing["job_runs"]
    return landing.with_tables(
        json_payloads=filter_by_job(landing["json_payloads"], runs, job),
        frame_rows=filter_by_job(landing["frame_rows"], runs, job),
    )


def get_distinct_fetches(landing: Landing) -> DataFrame:
    """Return one row per fetch, with its vendor, ticker and run ID."""
    columns = ("ticker", "fetch_id", "run_id")
    payloads = landing["json_payloads"].selectExpr("'jsonfeed' AS vendor", *columns)
    frames = landing["frame_rows"].selectExpr("'framefeed' AS vendor", *columns)
    return payloads.union(frames).distinct()
