import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm import queries
from barledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from barledger.llm.tokenizer import Tokenizer
from tests.compare import collect_sorted
from tests.llm.made_up import (
    make_documents_df,
    documents,
    make_prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\xa0\x1c\x85'1.,aΣİAé\u0301字😀",
    "'s",
    "<|endoftext|>",
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr("barledger.llm.tokenizer._REMEMBERED_BYTES", 20_000)
    for seed in range(40):
        ids, _ = tokenizer.encode(pa.array([make_prose(100, seed)]))
        assert ids.tolist() == plain_ids(make_prose(100, seed))


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark, tokenizer_folder):
    path = os.path.join(tokenizer_folder, "byte_bpe_50k.json")
    text = "two  spaces\n\nand lines "
    ids, _ = Tokenizer(spark, path).encode(pa.array([text]))
    assert ids.tolist() == tokenizers.Tokenizer.from_file(path).encode(text).ids


def test_histogram_truncated_totals_and_quantiles_match_brute_force(
    spark, tokenizer, plain_ids
):
    texts = [make_prose(seed * seed % 400, seed % 7) for seed in range(60)] + [
        None,
        make_prose(30_000, 1),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    lengths = sorted(len(plain_ids(text)) for _, text in rows)
    histogram = length_histogram(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer
    )

    def count_retained(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted(
        histogram, "length", "documents", "truncated_tokens", "total_tokens"
    ) == [
        (length, count, count_retained(length), sum(lengths))
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, lengths[30], 300, 4096, 10**12]
    assert collect_sorted(truncated_totals(histogram, limits)) == sorted(
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - count_retained(limit),
            count_retained(limit),
        )
        for limit in limits
    )
    quantiles = [0.01, 0.25, 0.5, 0.9, 1.0]
    assert collect_sorted(length_quantiles(histogram, quantiles)) == [
        (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
        for quantile in quantiles
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    histogram = length_histogram(documents(spark, []), tokenizer)
    assert histogram.isEmpty() and truncated_totals(histogram, [8]).isEmpty()


def test_sample_token_counts_are_exact(spark, sample_folder, plain_ids):
    texts = queries.table(spark, sample_folder, "documents").select("text").collect()
    histogram = queries.token_lengths(spark, sample_folder)
    lengths = Counter(len(plain_ids(text)) for (text,) in texts)
    assert dict(collect_sorted(histogram, "length", "documents")) == lengths
    assert collect_sorted(histogram, "length", "share_at_most")[-1] == (
        max(lengths),
        pytest.approx(1),
    )
