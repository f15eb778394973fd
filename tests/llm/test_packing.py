import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm import queries
from barledger.llm.packing import (
    assemble_sequences,
    balance_windows,
    pack_documents,
    plan_windows,
)
from tests.compare import collect_sorted
from tests.llm.made_up import (
    make_documents_df,
    documents,
    make_prose,
    with_conflicting_columns,
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(("count", "sums"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_method_matches_known_partitions(count, sums):
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_windows(lengths, count), lengths)) == sums


def test_window_count_increases_until_windows_fit_capacity():
    windows = plan_windows([8, 7, 6, 5, 4], capacity=15, max_padding=0.5)
    assert sorted(sum(piece.length for piece in window) for window in windows) == [
        8,
        11,
        11,
    ]


def test_documents_just_over_half_a_window_are_split_rather_than_padded():
    assert len(plan_windows([2100] * 200, capacity=4096, max_padding=0.03)) == 106


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.sampled_from([0.0, 0.03, 0.6]))
def test_plan_assigns_every_token_once_within_capacity(doc_lengths, max_padding):
    windows = plan_windows(doc_lengths, 20, max_padding)
    assert all(0 < sum(piece.length for piece in window) <= 20 for window in windows)
    assigned = [
        (doc, start + i)
        for window in windows
        for doc, start, n in window
        for i in range(n)
    ]
    assert sorted(assigned) == [
        (doc, i) for doc, length in enumerate(doc_lengths) for i in range(length)
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, plain_ids):
    rng = random.Random(0)
    texts = [make_prose(rng.randint(1, 60), seed) for seed in range(150)]
    texts += [None, "", make_prose(20_000, 1), texts[0], "Ünï 字 <|endoftext|>"]
    docs = with_conflicting_columns(documents(spark, texts))
    pieces = pack_documents(docs, tokenizer, end_id=2, capacity=128, pool_bytes=40_000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 0, 128).collect()
    }

    rebuilt = defaultdict(list)
    for doc_id, start, length, total, sequence_id, offset, _ in collect_sorted(pieces):
        assert (start, total) == (
            len(rebuilt[doc_id]),
            len(plain_ids(texts[doc_id])) + 1,
        )
        rebuilt[doc_id] += unpack_token_ids(sequences[sequence_id].ids)[
            offset : offset + length
        ]
    assert rebuilt == {i: plain_ids(text) + [2] for i, text in enumerate(texts)}
    assert sum(row.tokens for row in sequences.values()) > 0.97 * 128 * len(sequences)

    repartitioned = pack_documents(
        docs.repartition(3), tokenizer, 2, capacity=128, pool_bytes=40_000
    )
    assert collect_sorted(repartitioned) == collect_sorted(pieces)


@pytest.mark.parametrize(
    ("rows", "ids"), [(0, None), (2, [2, 2]), (3, [2, 2, 2, 9, 9, 9, 9, 9])]
)
def test_packs_duplicate_null_rows_and_skips_padding_for_power_of_two_length(
    spark, tokenizer, rows, ids
):
    pieces = pack_documents(
        make_documents_df(spark, [(None, None)] * rows), tokenizer, 2, capacity=8
    )
    packed = [
        unpack_token_ids(row.ids) for row in assemble_sequences(pieces, 9, 8).collect()
    ]
    assert packed == ([ids] if ids else [])


def test_sample_packs_with_valid_checksums_and_low_padding(
    spark, sample_folder, plain_ids
):
    texts = (
        queries.table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: np.array(plain_ids(text) + [2], "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(row.length for row in pieces)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.96 * 4096 * len({row.sequence_id for row in pieces})
