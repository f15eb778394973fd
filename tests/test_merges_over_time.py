"""Test the sorted history and its CSV export across job executions with late-arriving fetches."""

from datetime import datetime

import pytest

from barledger import Landing, Store
from barledger.operators.layout import read_in_write_order
from barledger.queries.history import scheduled_merge
from tests.compare import collect_sorted
from tests.zone import bar, hour


@pytest.fixture
def closes_after(spark, zone, store):
    """Land new data, run a job on a reopened store, and return the closes in time order."""

    def run_job(job) -> list[float]:
        job(Landing(spark, zone.land()), reopened := Store(spark, store.root))
        return [
            close
            for _, close in collect_sorted(
                reopened.history.read(), "bar_time", "close_px"
            )
        ]

    return run_job


def test_each_scheduled_merge_reads_only_data_landed_by_its_start_time(spark, zone):
    first_arrival = datetime(2024, 10, 25, 12)
    second_arrival = datetime(2024, 11, 1)
    last_arrival = datetime(2024, 11, 6)
    subsecond_time = hour(1).replace(microsecond=700_000)
    zone.lines("GOLD", bar(hour(0), 1), bar(hour(0), None))
    zone.frame(
        zone.run(1, "hourly"),
        "G=F",
        bar(hour(0), 2),
        bar(hour(2), 2),
        landed_at=second_arrival,
    )
    repair_bars = (bar(hour(0), open=None), bar(subsecond_time, 3))
    zone.frame(zone.run(2, "repair"), "G=F", *repair_bars, landed_at=first_arrival)
    zone.frame(zone.run(3, "hourly"), "G=F", bar(hour(2), 4), landed_at=last_arrival)
    lines_df = scheduled_merge(spark, zone.land())
    assert collect_sorted(lines_df, "start_no", "file_line", "bar_time", "open_px") == [
        (1, 1, hour(0), None),
        (1, 2, subsecond_time, 3),
        (2, 1, hour(0), None),
        (2, 2, subsecond_time, 3),
        (2, 3, hour(2), 2),
        (3, 1, hour(1), 3),
        (3, 2, hour(2), 4),
    ]


def test_read_in_write_order_sorts_unsorted_files(spark, tmp_path):
    spark.range(50).repartition(4).write.parquet(path := str(tmp_path / "unsorted"))
    ordered_df = read_in_write_order(spark.read.parquet(path), "id")
    assert [row.id for row in ordered_df.collect()] == list(range(50))
