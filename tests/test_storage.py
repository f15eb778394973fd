from pathlib import Path
from types import SimpleNamespace

import pytest

from barledger.storage.scratch import scratch_path, scratch_scope, stage
from barledger.storage.table import MAX_FOLDERS_PER_PARTITION, Table
from tests.compare import collect_sorted
from tests.stops import SimulatedCrash, crash_before_publishing


def open_table(spark, tmp_path, counted: bool = False) -> Table:
    return Table(
        spark, str(tmp_path / "a table, spaced"), {"tens": "id DIV 10"}, ["id"], counted
    )


def values(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS rows (id, text)")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = open_table(spark, tmp_path)
    table.replace(values(spark, (1, "a"), (2, "b"), (11, "c")))
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, tmp_path).read()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    unaffected_files = table.read({"tens=1"}).inputFiles()
    assert table.upsert(values(spark, (2, "new"), (25, "d")), ["id"]) == {
        "tens=0",
        "tens=2",
    }
    reopened = open_table(spark, tmp_path)
    assert collect_sorted(reopened.read(), "id", "text") == [
        (1, "a"),
        (2, "new"),
        (11, "c"),
        (25, "d"),
    ]
    assert reopened.read({"tens=1"}).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in reopened.versions.unused_folders()] == [
        "tens=0"
    ]


def test_reopened_table_counts_rows_without_scanning_unaffected_partitions(
    spark, tmp_path, table
):
    open_table(spark, tmp_path, counted=True).upsert(values(spark, (3, "d")), ["id"])
    unaffected_files = list(Path(table.path).glob("data/*/tens=1/*.parquet"))
    # Deliberately corrupt these files so that reading them again would raise.
    for file in unaffected_files:
        file.write_bytes(b"not Parquet")
    reopened = open_table(spark, tmp_path, counted=True)
    reopened.upsert(values(spark, (3, "new"), (4, "e"), (25, "f")), ["id"])
    assert unaffected_files and open_table(spark, tmp_path).row_count() == 6


def test_new_version_invalidates_cached_row_count(spark, tmp_path, table):
    counted_table = open_table(spark, tmp_path, counted=True)
    counted_table.rewrite(
        values(spark, (11, "")), lambda existing_df: existing_df.filter("id <> 11")
    )
    assert counted_table.row_count() == 2
    counted_table.replace(values(spark, (7, "only")))
    assert counted_table.row_count() == 1


def test_rewrite_drops_empty_partition(spark, table):
    table.rewrite(
        values(spark, (11, "")), lambda existing_df: existing_df.filter("id <> 11")
    )
    assert collect_sorted(table.read(), "id") == [(1,), (2,)]


def test_append_new_is_idempotent(spark, table):
    df = spark.sql("VALUES (2, 'b'), (2, NULL), (3, 'c') AS rows (id, text)")
    table.append_new(df, ["id", "text"])
    table.append_new(df, ["id", "text"])
    assert collect_sorted(table.read().filter("id < 10"), "id", "text") == [
        (1, "a"),
        (2, None),
        (2, "b"),
        (3, "c"),
    ]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, table):
    with crash_before_publishing(table), pytest.raises(SimulatedCrash):
        table.replace(values(spark, (7, "lost")))
    assert collect_sorted(open_table(spark, tmp_path).read(), "id") == [
        (1,),
        (2,),
        (11,),
    ]


def test_write_from_stale_version_is_rejected(spark, tmp_path, table):
    open_table(spark, tmp_path).append(values(spark, (3, "first")))
    with pytest.raises(FileExistsError):
        table.append(values(spark, (4, "second")))


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file://")) for file in stage(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_repeated_appends_trigger_partition_compaction(spark, table):
    for i in range(MAX_FOLDERS_PER_PARTITION):
        table.append(values(spark, (3, str(i))))
    assert len(table.versions.current.folders) == 3
    assert table.row_count() == 3 + MAX_FOLDERS_PER_PARTITION
