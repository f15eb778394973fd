import json

import pytest

from barledger import Store
from barledger.cli import main
from tests.compare import read_csv_lines, collect_sorted
from tests.zone import bar, hour


@pytest.fixture
def folders(zone, store) -> list[str]:
    zone.frame(zone.run(1, "initial"), "G=F", bar(hour(0), 1))
    zone.frame(zone.run(2, "hourly"), "G=F", bar(hour(2), 2))
    zone.frame(zone.run(3, "repair"), "G=F", bar(hour(1), 3))
    return ["--landing", zone.land(without=["history_lines"]), "--store", store.root]


def test_seed_then_hourly_then_repair_then_export(folders, store, capsys):
    for command, total_rows in [("seed", 1), ("hourly", 2), ("repair", 3)]:
        assert main([command, *folders]) == 0
        assert json.loads(capsys.readouterr().out)["total_rows"] == total_rows
    assert main(["export-csv", "--store", store.root]) == 0
    exported_lines = read_csv_lines(capsys.readouterr().out.strip())
    assert [line.split(",")[4] for line in exported_lines] == ["1.0", "3.0", "2.0"]


def test_merge_bootstraps_from_landed_csv_history(spark, folders, store, tmp_path):
    csv_path = tmp_path / "history.csv"
    csv_path.write_text(
        "DateTime,Open,High,Low,Close,Instrument,TimeFrame,Source\n"
        f"{hour(2)},7,7,7,7,GOLD,1h,old\n"
        f"{hour(-1)},8,,,8,GOLD,1h,old\n"
    )
    assert main(["land-csv", str(csv_path), *folders[:2]]) == 0
    assert main(["hourly", *folders]) == 0
    history_df = Store(spark, store.root).history.read()
    assert collect_sorted(history_df, "bar_time", "close_px") == [
        (hour(-1), 8),
        (hour(2), 2),
    ]


def test_partitioned_commands_end_to_end(spark, folders, store, capsys):
    store_args = folders[2:]
    for command in (
        ["replay", *folders, "--last-run", "1"],
        ["partition", *folders],
        ["stream", "history", *folders],
        ["upsert", *folders, "--with-repairs"],
        ["repair-partitions", *folders, "--csv"],
        ["refresh-weekly", *store_args],
        ["quarantine", *folders],
        ["export-csv", "--partitioned", *store_args],
    ):
        assert main(command) == 0
    export_path = capsys.readouterr().out.splitlines()[-1]
    assert (
        read_csv_lines(export_path)[-1]
        == "2024-10-21 00:00:00,1.0,3.0,1.0,2.0,GOLD,1wk,derived"
    )
    assert main(["import-csv", export_path, *store_args]) == 0
    assert Store(spark, store.root).bars.read().count() == 4


def test_log_then_rebuild_then_rollback(spark, folders, store):
    assert main(["log", *folders]) == 0
    assert main(["versions", "--store", store.root]) == 0
    assert main(["rebuild", "--store", store.root]) == 0
    assert main(["rollback", "2", "--store", store.root]) == 0
    assert collect_sorted(Store(spark, store.root).bars.read(), "close_px") == [
        (1,),
        (3,),
    ]
    assert main(["compact-log", "2024-11-01", "--store", store.root]) == 0
    assert main(["rollback", "3", "--store", store.root]) == 1


def test_scheduled_merge_is_incremental(folders, capsys):
    for command in ("seed", "merge", "merge"):
        assert main([command, *folders]) == 0
    assert list(map(json.loads, capsys.readouterr().out.splitlines()[1:])) == [
        {"written": True, "total_rows": 3},
        {"written": False},
    ]


def test_failures_return_exit_code_one(folders, capsys):
    assert main(["hourly", *folders]) == 1
    assert "no history" in capsys.readouterr().err
    assert main(["seed", *folders, "--first-run", "2"]) == 1


def test_query_accepts_parameters(spark, zone, tmp_path):
    output_path = str(tmp_path / "plan")
    main(
        [
            "query",
            "fetch_plan",
            zone.land(),
            "--set",
            "json_enabled=false",
            "--output",
            output_path,
        ]
    )
    requests_df = spark.read.parquet(output_path).filter("vendor = 'jsonfeed'")
    assert collect_sorted(requests_df, "job", "bar_count") == [("repair", 100)]
