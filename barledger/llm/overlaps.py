"""Count the shingles shared between documents using vertical partitioning.

Shingles are ordered globally by their 64-bit hashes and range-partitioned into fragments, and every
document is split on the same boundaries. Each fragment counts partial overlaps independently (Rong
et al., "Fast and scalable distributed set similarity joins for big data analytics", 2017).

Fragments do not enumerate pairs, since a shingle may occur in millions of documents. They aggregate
by posting list (`circle`): the set of all documents that contain a shingle. A passage shared by a
thousand documents yields one posting list with one count. A pair's overlap is the sum, across all
fragments, of the partial counts of the posting lists that contain both documents.

Before the shuffle, each batch-local posting list is replaced by an ID (`cohort`), so even the most
frequent shingle is shuffled only once per batch.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from barledger.llm.arrays import as_binary, offsets, concat_ranges, runs, splitmix64
from barledger.llm.words import hash_shingles, split_words
from barledger.llm.workers import (
    apply_per_group,
    prepare_workers,
    get_shuffle_partitions,
    iter_slices,
)
from barledger.storage.scratch import stage

FRAGMENT_BYTES = 6 << 20

_MIN_TEXT_BYTES_PER_TASK = 256 << 10
_ID_BITS_PER_TASK = 36
_LOW_32_BITS_MASK = (1 << 32) - 1

# To read the texts only once, one metadata row per document is shuffled with the segments and
# emitted with the counts. Fields that belong to the other row type are null.
_DOCUMENT_FIELDS = {
    "node": pa.int64(),
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "size": pa.int64(),
    "member_of": pa.list_(pa.int64()),
}
_SEGMENT_FIELDS = {
    "first_cohort": pa.int64(),
    "shingles": pa.binary(),
    "cohorts": pa.binary(),
    "holders": pa.binary(),
}
_COUNT_FIELDS = dict.fromkeys(["cohort", "circle", "frequency", "overlap"], pa.int64())
_SHUFFLE_SCHEMA = pa.schema(
    {"fragment": pa.int64()} | _DOCUMENT_FIELDS | _SEGMENT_FIELDS
)
_COUNT_SCHEMA = pa.schema(_DOCUMENT_FIELDS | _COUNT_FIELDS)


def count_overlaps(
    docs: DataFrame, width: int, fragment_bytes: int = FRAGMENT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return document metadata and memberships in posting lists of two or more documents.

    The first DataFrame has `node` (a unique ID per input row), the `document_key_columns`, and
    `size` (the distinct shingle count). The second has `node`, `size`, `circle` (the posting list
    ID), `frequency` (its document count), and `overlap` (the number of shingles that occur in
    exactly those documents). At least one fragment is created per `fragment_bytes` of text.
    """
    prepare_workers()
    texts = docs.select(
        *document_key_columns(), coalesce("text", lit("")).alias("text")
    )
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = min(
        get_shuffle_partitions(docs), total_bytes // _MIN_TEXT_BYTES_PER_TASK + 1
    )
    fragments = num_tasks * (total_bytes // (num_tasks * fragment_bytes) + 1)
    # Node and cohort IDs follow row order, so sort to keep them deterministic across task retries.
    segments = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_shingle_batches, width=width, fragments=fragments),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    fragment_results = stage(
        apply_per_group(
            segments,
            "fragment",
            fragments,
            _count_fragment,
            from_arrow_schema(_COUNT_SCHEMA),
        )
    )
    documents = fragment_results.where("node IS NOT NULL")
    overlap_totals = (
        fragment_results.where("circle IS NOT NULL")
        .groupBy("cohort", "circle", "frequency")
        .agg(F.sum("overlap").alias("overlap"))
    )
    memberships = documents.selectExpr(
        "node", "size", "explode(member_of) AS cohort"
    ).join(overlap_totals, "cohort")
    return documents.select("node", "doc_id", "text_hash", "size"), memberships.drop(
        "cohort"
    )


def document_key_columns() -> list[Column]:
    """Return the composite key (`doc_id`, `text_hash`), which handles null or duplicate IDs."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, fragments: int
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << _ID_BITS_PER_TASK
    for batch in (
        source[span] for source in batches for span in iter_slices(source["text"])
    ):
        hashes, rows = hash_shingles(split_words(pc.ascii_lower(batch["text"])), width)
        unique_hashes, rank = np.unique(hashes, return_inverse=True)
        postings = np.sort(rank << 32 | rows)
        postings = postings[runs(postings)[0]]
        rows = postings & _LOW_32_BITS_MASK
        starts, doc_counts = runs(postings >> 32)
        signatures = np.add.reduceat(splitmix64(rows), starts)
        _, first_idx, cohorts = np.unique(
            signatures, return_index=True, return_inverse=True
        )

        members = rows[concat_ranges(starts[first_idx], doc_counts[first_idx])]
        member_of = base_id + np.repeat(
            np.arange(len(first_idx)), doc_counts[first_idx]
        )
        nodes = base_id + np.arange(len(batch))
        yield _null_padded_batch(
            _SHUFFLE_SCHEMA,
            fragment=nodes % fragments,
            node=nodes,
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            size=np.bincount(rows, minlength=len(batch)),
            member_of=pa.ListArray.from_arrays(
                offsets(np.bincount(members, minlength=len(batch))),
                member_of[np.argsort(members)],
            ),
        )
        if len(unique_hashes):
            yield _build_segments(
                unique_hashes, cohorts, doc_counts, base_id, fragments
            )
        base_id += max(len(batch), len(first_idx))


def _build_segments(
    hashes: np.ndarray,
    cohorts: np.ndarray,
    doc_counts: np.ndarray,
    base_id: int,
    fragments: int,
) -> pa.RecordBatch:
    """Pack a batch's distinct shingles into one row per fragment, sorted by cohort to compress well."""
    fragment = ((hashes >> 32) * fragments >> 32).astype(np.int64)
    order = np.argsort(fragment << 32 | cohorts)
    starts, lengths = runs(fragment[order])

    def pack(values: np.ndarray, dtype: str) -> pa.Array:
        return as_binary(values[order].astype(dtype), offsets(lengths))

    return _null_padded_batch(
        _SHUFFLE_SCHEMA,
        fragment=fragment[order[starts]],
        first_cohort=np.full(len(starts), base_id),
        shingles=pack(hashes, "<u8"),
        cohorts=pack(cohorts, "<i4"),
        holders=pack(doc_counts, "<i4"),
    )


def _count_fragment(rows: pa.Table) -> pa.Table:
    is_segment = rows["shingles"].is_valid()
    documents = rows.select(list(_DOCUMENT_FIELDS)).filter(pc.invert(is_segment))
    segments = rows.select(list(_SEGMENT_FIELDS)).filter(is_segment)

    def unpack(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(b"".join(segments[name].to_numpy()), dtype)

    hashes = unpack("shingles", "<u8")
    order = np.argsort(hashes)
    starts, run_lengths = runs(hashes[order])
    frequency = np.add.reduceat(unpack("holders", "<i4")[order], starts, dtype=np.int64)

    is_shared = frequency > 1
    frequency = frequency[is_shared]
    run_lengths = run_lengths[is_shared]
    shared_idx = order[concat_ranges(starts[is_shared], run_lengths)]
    segment_lengths = pc.binary_length(segments["shingles"]).to_numpy() // 8
    cohorts = np.repeat(segments["first_cohort"].to_numpy(), segment_lengths)[
        shared_idx
    ]
    cohorts += unpack("cohorts", "<i4")[shared_idx]
    # Summing hashes is order-independent, so a posting list gets the same ID in every fragment.
    signatures = np.add.reduceat(splitmix64(cohorts), offsets(run_lengths)[:-1]).view(
        np.int64
    )
    circle_ids, first_idx, overlaps = np.unique(
        signatures, return_index=True, return_counts=True
    )

    counts = _null_padded_batch(
        _COUNT_SCHEMA,
        cohort=cohorts[
            concat_ranges(offsets(run_lengths)[first_idx], run_lengths[first_idx])
        ],
        circle=np.repeat(circle_ids, run_lengths[first_idx]),
        frequency=np.repeat(frequency[first_idx], run_lengths[first_idx]),
        overlap=np.repeat(overlaps, run_lengths[first_idx]),
    )
    doc_columns = {name: documents[name].combine_chunks() for name in _DOCUMENT_FIELDS}
    return pa.Table.from_batches(
        [_null_padded_batch(_COUNT_SCHEMA, **doc_columns), counts]
    )


def _null_padded_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
