"""Sharding into ranges of a key with near-equal bytes, by sampled splitters.

Keys are sampled in proportion to their records' sizes, and the sample's quantiles cut the key order
into ranges. The ranges are then measured exactly. One that is overfull, because it is too large
for a task or sticks out of its shard, is sampled and cut again. Shards are runs of whole ranges.
Everything is done with DataFrame functions. The search works on keys and sizes alone, and the
records are shuffled once as long as the splitters are small enough to broadcast.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from barledger.llm.rows import wrap_rows, unwrap_rows
from barledger.llm.sampling import uniform
from barledger.llm.sums import with_running_sums
from barledger.operators.joins import join_summary
from barledger.storage.scratch import stage

_SAMPLES_PER_PART = 16
_PARTS_PER_BOUNDARY = 16


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    tolerance: float = 0.01,
    fan_out: int = 1000,
    max_range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add `shard`, from 0, and `slot`, which numbers a shard's rows from 0 in key order.

    A shard's bytes differ from an equal share by at most `tolerance` of it, or by the largest
    record if that is more. Records of one key stay in one shard unless that would break this bound.
    Null keys come first. A size that is null or below 1 counts as 1. Rows that repeat a key and an
    id stay together and get a slot each. With few records or a huge one, some shards stay empty.
    Columns of the two new names are replaced, all others stay, and no rows give no rows.
    """
    positioned = wrap_rows(
        records,
        key=key,
        tie=shiftrightunsigned(xxhash64(id_column), 2),
        size=greatest(size.cast("long"), lit(1)),
    )
    keys = stage(positioned.drop("carried"))
    total = keys.select(F.sum("size")).first()[0] or 1
    range_bytes = min(max_range_bytes, 3 * total / fan_out)
    group_bytes = tolerance * total / shards

    def shard_at(byte: str) -> str:
        return f"CAST(CAST({byte} AS DECIMAL(20)) * {shards} DIV {total} AS INT)"

    sticks_out = f"{shard_at('bytes_so_far - bytes')} < {shard_at('bytes_so_far - 1')}"
    is_overfull = f"""
        (many_keys OR many_ties) AND bytes > {range_bytes}
        OR {sticks_out} AND (many_keys AND bytes > {group_bytes / 4}
                             OR many_ties AND bytes > {group_bytes})
    """
    parts = f"least({fan_out}, greatest({_PARTS_PER_BOUNDARY}, ceil(3 * bytes / {range_bytes})))"

    everything = keys.selectExpr(
        "*",
        "0 AS range",
        f"{total}L AS bytes",
        f"{fan_out} AS parts",
        "true AS many_keys",
    )
    splitters = [_sample_splitters(everything, seed=0)]
    for seed in count(1):
        in_ranges = _with_ranges(keys, splitters, fan_out)
        ranges = _compute_range_sizes(in_ranges)
        overfull = ranges.filter(is_overfull).withColumn("parts", expr(parts))
        if overfull.isEmpty():
            break
        splitters.append(_sample_splitters(in_ranges.join(overfull, "range"), seed))

    ranges = ranges.selectExpr(
        "range",
        f"{shard_at('bytes_so_far - 1 - bytes DIV 2')} AS shard",
        "rows_so_far - rows AS rows_before",
    )
    shard_starts = ranges.groupBy("shard").agg(
        F.min("rows_before").alias("shard_start")
    )
    layout = ranges.join(shard_starts, "shard")
    placed = join_summary(
        _with_ranges(positioned, splitters, fan_out), layout, ["range"]
    )
    in_range = "row_number() OVER (PARTITION BY range ORDER BY key, tie)"
    return unwrap_rows(
        placed.repartitionByRange("range"),
        shard=col("shard"),
        slot=expr(f"rows_before - shard_start + {in_range} - 1"),
    )


def text_size(column: str = "text") -> Column:
    """A text's UTF-8 bytes, none if it is null, plus one for the end of the record."""
    return coalesce(octet_length(column), lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write documents to the new `folder`, one `shard=N` each, with equal texts side by side."""
    placed = assign_shards(docs, shards, key=xxhash64("text"), size=text_size())
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _sort_key(side: int, tie: str) -> str:
    """A place in the order: before a key's records (-1), among them (0) or after them (1)."""
    return f"named_struct('key', key, 'side', {side}, 'tie', {tie})"


def _sample_splitters(rows: DataFrame, seed: int) -> DataFrame:
    """Per range, the sorted `splitters` that cut its `bytes` into about `parts` equal parts.

    A quantile is fenced in on both sides, so a heavy key always ends up alone in its range, where
    the ties then serve to cut it.
    """
    step = f"bytes / (parts * {_SAMPLES_PER_PART})"
    so_far = "sum(weight) OVER (PARTITION BY range ORDER BY key, tie ROWS UNBOUNDED PRECEDING)"
    around_key = f"array({_sort_key(-1, '0L')}, {_sort_key(1, '0L')})"
    around_record = f"array({_sort_key(0, 'tie')}, {_sort_key(0, 'tie + 1')})"
    return stage(
        rows.filter(uniform(lit(seed), "key", "tie") * expr(step) < col("size"))
        .groupBy("range", "parts", "many_keys", "key", "tie")
        .agg(expr(f"sum(greatest(size, ceil({step}))) AS weight"))
        .selectExpr(
            "*", f"{so_far} AS so_far", "sum(weight) OVER (PARTITION BY range) AS drawn"
        )
        .filter(
            "floor(so_far / drawn * parts) > floor((so_far - weight) / drawn * parts)"
        )
        .selectExpr(
            "range",
            f"explode(if(many_keys, {around_key}, {around_record})) AS splitter",
        )
        .groupBy("range")
        .agg(sort_array(collect_list("splitter")).alias("splitters"))
    )


def _with_ranges(
    rows: DataFrame, splitters: list[DataFrame], fan_out: int
) -> DataFrame:
    """Add `range`: the row's part at each level of splitters. Ranges sort like their keys."""

    def descend(with_splitters: DataFrame) -> DataFrame:
        # A binary search, written out step by step so that it stays in generated code.
        searched = with_splitters.withColumn("passed", lit(0))
        for power in reversed(range((2 * fan_out).bit_length())):
            step = f"if(get(splitters, passed + {2**power - 1}) <= position, {2**power}, 0)"
            searched = searched.withColumn("passed", expr(f"passed + {step}"))
        deeper = expr("if(splitters IS NULL, range, concat(range, array(passed)))")
        return searched.withColumn("range", deeper).drop("splitters", "passed")

    first, *later = splitters
    at_top = rows.withColumns(
        {
            "position": expr(_sort_key(0, "tie")),
            "range": array().cast("array<int>"),
            "splitters": first.select("splitters").scalar(),
        }
    )
    in_ranges = reduce(
        lambda so_far, level: descend(
            _with_pushdown_barrier(so_far).join(level, "range", "left")
        ),
        later,
        descend(at_top),
    )
    return _with_pushdown_barrier(in_ranges).drop("position")


def _with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Keep the null check that a join adds for `range` from being pushed into the search."""
    return rows.withColumn("range", explode(array("range")))


def _compute_range_sizes(in_ranges: DataFrame) -> DataFrame:
    sizes = stage(
        in_ranges.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            expr("min(xxhash64(key)) < max(xxhash64(key)) AS many_keys"),
            expr("min(tie) < max(tie) AS many_ties"),
        )
    )
    return stage(
        with_running_sums(
            sizes, "range", "range[0]", bytes_so_far="bytes", rows_so_far="rows"
        )
    )
