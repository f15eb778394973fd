"""Test the physical plan properties that scalability depends on."""

import random
import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from barledger import Landing
from barledger.jobs.partitioned import load_partitions
from barledger.operators.joins import join_summary
from barledger.plans import twins
from barledger.plans.admission import accepted_bars
from barledger.plans.merges import clean_history
from barledger.plans.serving import filter_trailing_bars
from barledger.queries import catalogue
from barledger.queries.quality import gap_report, twin_series_groups
from barledger.queries.serving import last_n_bars, trailing_period
from barledger.queries.sql import get_sql
from barledger.sources.history import history_lines
from barledger.storage.scratch import stage
from tests.compare import assert_matches_sql, collect_sorted
from tests.settings import spark_settings
from tests.zone import bar, hour


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_keep_last_partially_deduplicates_before_single_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(clean_history(history_lines(Landing(spark, sample_folder))))
    assert re.findall(r"Final\n|Exchange|Partial\n", plan) == [
        "Final\n",
        "Exchange",
        "Partial\n",
    ]


def test_payloads_are_parsed_once_and_run_filter_is_pushed_down(
    spark, sample_folder, plan_of
):
    plan = plan_of(
        accepted_bars(Landing(spark, sample_folder, first_run=7400), ["hourly"])
    )
    assert plan.count("from_json") == 1
    scans = re.findall("FileScan.*(?:json_payloads|frame_rows).*", plan)
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(run_id,7400)" in scan for scan in scans
    )


def test_blockwise_window_scans_once_and_prunes_columns(spark, sample_folder, plan_of):
    gaps_df = gap_report(spark, sample_folder)
    gaps_df.collect()
    plan = plan_of(gaps_df)
    assert plan.count("FileScan") == 1 and "high_px" not in plan


def test_trailing_period_prunes_month_partitions_per_timeframe(
    spark, zone, store, tmp_path
):
    for timeframe in ("1h", "1wk", "1H"):
        zone.lines(
            "GOLD",
            *map(bar, ["2019-09-30", "2024-09-30", hour(0)]),
            timeframe=timeframe,
        )
    load_partitions(history_lines(Landing(spark, zone.land())), store)
    # Corrupt all files outside the expected partitions so that reading them would fail.
    for file in (tmp_path / "store").rglob("*.parquet"):
        if not re.search("=1h/bar_month=2024-10|=1wk/bar_month=2024", str(file)):
            file.write_text("damaged")
    recent_df = filter_trailing_bars(store.bars.read(), datetime(2024, 10, 23))
    assert collect_sorted(recent_df, "timeframe") == [("1h",), ("1wk",), ("1wk",)]


def test_trailing_period_filter_is_pushed_down_to_raw_lines(
    spark, sample_folder, plan_of
):
    pushed_filters = plan_of(trailing_period(spark, sample_folder)).split(
        "PushedFilters"
    )[1]
    assert "EqualTo(timeframe,1h)" in pushed_filters
    assert "GreaterThanOrEqual(time_text,2024-10-16)" in pushed_filters


def test_last_n_bars_selects_from_latest_blocks_for_large_n(spark, zone):
    zone.lines("GOLD", *(bar(hour(offset), offset) for offset in range(3000)))
    latest_df = last_n_bars(spark, zone.land(), count=1500)
    assert collect_sorted(latest_df, "recency", "close_px") == [
        (n, 3000 - n) for n in range(1, 1501)
    ]


def test_join_summary_uses_skew_join_when_too_large_to_broadcast(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    with spark_settings(spark, settings):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    ["hourly_close_grid", "repair_coverage", "weekly_reconcile", "extract_outcomes"],
)
def test_range_and_grid_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, sample_folder, plan_of, name
):
    plan = plan_of(catalogue()[name](spark, sample_folder))
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)


def test_duplicate_series_groups_handle_near_duplicates_chains_and_shared_placeholders(
    spark, zone
):
    def make_bars(price: float, hours: range) -> list[tuple]:
        return [bar(hour(offset), price, close=price + 1) for offset in hours]

    placeholders = make_bars(1, range(-9, 0))
    for copy in range(40):
        bars = make_bars(2, range(150))
        del bars[copy * 4 : copy * 4 + 4]
        zone.lines(f"copy {copy}", *bars, *placeholders)
    for link in range(12):
        zone.lines(f"chain {link}", *make_bars(3, range(link * 10, link * 10 + 20)))
    zone.lines("placeholders and one more", *placeholders, *make_bars(2, range(1)))
    zone.lines("placeholders only", *placeholders, *make_bars(9, range(30)))
    folder = zone.land()
    assert_matches_sql(
        twin_series_groups(spark, folder), get_sql("twin_series_groups"), folder
    )


def test_duplicate_series_counts_are_exact_at_varying_sparsity(spark, zone):
    rng = random.Random(0)
    for copy in range(120):
        sampled_hours = [
            offset for offset in range(copy % 3 * 30, 100) if rng.random() < copy / 120
        ]
        zone.lines(
            f"copy {copy}", *(bar(hour(offset), close=2) for offset in sampled_hours)
        )
    folder = zone.land()
    assert_matches_sql(
        twin_series_groups(spark, folder), get_sql("twin_series_groups"), folder
    )


def test_duplicate_detection_scales_linearly_on_series_with_random_gaps(spark):
    def count_staged_rows(num_copies: int) -> int:
        bars_df = spark.range(num_copies * 70).filter("pmod(xxhash64(id), 7) > 0")
        bars_df = bars_df.selectExpr(
            "string(id DIV 70) AS instrument",
            "TIMESTAMP_NTZ '2024-10-21' + make_dt_interval(0, int(id % 70)) AS bar_time",
            *("'1h' AS timeframe", "1D AS open_px", "2D AS close_px"),
        )
        counts = []

        def stage_and_count(df: DataFrame) -> DataFrame:
            counts.append((staged_df := stage(df)).count())
            return staged_df

        with (
            patch.object(twins, "stage", stage_and_count),
            patch.object(
                twins, "_twins_per_family", wraps=twins._twins_per_family
            ) as spy,
        ):
            groups_df = twins.find_duplicate_series_groups(bars_df)
        assert collect_sorted(groups_df.groupBy("direct_twins").count()) == [
            (num_copies - 1, num_copies)
        ]
        return sum(counts) + spy.call_args.args[0].count()

    assert count_staged_rows(2000) < 4.5 * count_staged_rows(500)
