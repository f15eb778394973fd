import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import col

from barledger.llm import queries
from barledger.llm.sharding import assign_shards, text_size, write_shards
from tests.compare import collect_sorted
from tests.llm.made_up import (
    make_documents_df,
    documents,
    make_prose,
    with_conflicting_columns,
)


def collect_by_shard(rows: list) -> list[list]:
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


def test_shards_are_size_balanced_ranges_despite_key_skew(spark):
    rng = random.Random(0)
    rows = [
        (n, "k5" if n % 3 == 0 else f"k{rng.randrange(10_000)}", rng.randint(1, 40))
        for n in range(30_000)
    ]
    records = spark.createDataFrame(rows, "doc_id LONG, name STRING, weight LONG")
    sharded = assign_shards(records, 7, col("name"), col("weight"), fan_out=40)
    shards = collect_by_shard(sharded.collect())

    assert sorted(row[:3] for shard in shards for row in shard) == rows
    names = [row.name for shard in shards for row in shard]
    assert names == sorted(names)
    target_size = sum(weight for _, _, weight in rows) / 7
    assert all(
        abs(sum(row.weight for row in shard) - target_size) < 0.01 * target_size
        for shard in shards
    )
    split_keys = {
        a[-1].name for a, b in zip(shards, shards[1:]) if a[-1].name == b[0].name
    }
    assert split_keys == {"k5"}


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(spark):
    rows = [(1, None), (2, ""), (None, "b"), (3, "a"), (3, "a"), (4, "z" * 3_000_000)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    small, large = collect_by_shard(
        assign_shards(docs, 4, col("text"), text_size()).collect()
    )
    assert [(row.doc_id, row.range) for row in small] == [
        (n, "mine") for n in (1, 2, 3, 3, None)
    ]
    assert [row.doc_id for row in large] == [4]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8, col("text"), text_size()).isEmpty()


def test_written_shards_contain_every_document(spark, tmp_path):
    docs = documents(spark, [make_prose(20, seed % 150) for seed in range(200)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written, "doc_id", "text") == collect_sorted(docs)
    assert len(collect_by_shard(written.collect())) == 3


def test_sample_is_sharded_without_python_udfs(spark, sample_folder, capsys):
    texts = (
        queries.table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sharded = queries.document_shards(spark, sample_folder)
    rows = sharded.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    sizes = [sum(row.size for row in shard) for shard in collect_by_shard(rows)]
    assert len(sizes) == 8
    assert max(abs(size - sum(sizes) / 8) for size in sizes) <= max(
        row.size for row in rows
    )
    sharded.explain()
    assert "Python" not in capsys.readouterr().out
