import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from barledger.llm import queries
from barledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_link_counts,
)
from barledger.llm.overlaps import count_overlaps
from barledger.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.compare import sort_rows, collect_sorted
from tests.llm.made_up import make_documents_df, documents, with_conflicting_columns
from tests.llm.plain_sql import assert_matches_sql

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    """Return (index, shingle count, component ID, link count) per text by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    components, link_counts = list(range(len(texts))), Counter()
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component == max_id else component for component in components
            ]
            link_counts.update([a, b])
    return [
        (i, len(shingle_sets[i]), components[i], link_counts[i])
        for i in range(len(texts))
    ]


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate near-threshold clusters, transitive chains, shared passages and short edge cases."""
    rng = random.Random(seed)
    passage = numbered(5000, 5040)
    texts = [None, "", " \t\n", "A b", "a\x0bB ", "a b c", "É b", "é b", "a\xa0b"]
    texts += ["x " * 9, "x " * 5]
    for cluster in range(6):
        base = numbered(100 * cluster, 100 * cluster + 70).split()
        for _ in range(30):
            variant = list(base)
            for _ in range(rng.randint(cluster % 2, 3)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + 1] = rng.choice(
                    [[], ["other"], [f"new{rng.random()}"]]
                )
            texts.append(" ".join(variant[rng.choice([0, 0, 4]) :]))
    texts += [numbered(1000 + 4 * step, 1040 + 4 * step) for step in range(25)]
    texts += [
        f"{passage} {numbered(9000 + 50 * n, 9004 + 50 * n + n % 12)}"
        for n in range(40)
    ]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "width", "percent", "block_load"),
    [(1, 5, 75, 400_000), (2, 5, 75, 2000), (3, 2, 90, 5000), (4, 3, 50, 3000)],
)
def test_components_match_brute_force(spark, seed, width, percent, block_load):
    texts = make_near_duplicate_corpus(seed)
    actual = jaccard_components(
        documents(spark, texts), width, percent, block_load, 3000
    )
    assert collect_sorted(actual) == [
        row[:3] for row in brute_force_near_duplicates(texts, width, percent)
    ]


def test_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus(seed=5)
    actual = jaccard_link_counts(
        documents(spark, texts), block_load=4000, fragment_bytes=3000
    )
    assert collect_sorted(actual) == brute_force_near_duplicates(
        texts, width=5, percent=75
    )


def test_partial_counts_sum_to_pairwise_overlap(spark):
    texts = [numbered(0, 104), numbered(50, 154), numbered(80, 124), numbered(900, 950)]
    nodes, overlaps = count_overlaps(
        documents(spark, texts), width=5, fragment_bytes=100
    )
    overlaps = overlaps.join(nodes.drop("size"), "node").select(
        "circle", "overlap", "doc_id"
    )
    pairs = overlaps.join(overlaps.toDF("circle", "same", "other"), "circle").filter(
        "doc_id < other"
    )
    assert collect_sorted(pairs.groupBy("doc_id", "other").sum("overlap")) == [
        (0, 1, 50),
        (0, 2, 20),
        (1, 2, 40),
    ]


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    long_text = numbered(1000, 201_000)
    rows = [
        (1, numbered(0, 104)),
        (2, numbered(0, 79)),
        (3, numbered(200, 304)),
        (4, numbered(200, 278)),
        (5, long_text),
        (6, f"{numbered(1000, 101_000)} {numbered(300_000, 400_000)}"),
        (7, f"{long_text} tail"),
        (8, None),
        (9, None),
        (10, "same words"),
        (10, "same words"),
        (None, "same words"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    components = [1, 1, 3, 4, 5, 6, 5, 8, 9, 10, 10, 10, None]
    assert collect_sorted(
        jaccard_components(docs), "doc_id", "component_id"
    ) == sort_rows(
        (doc_id, component)
        for (doc_id, _), component in zip(rows, components, strict=True)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "node") == sort_rows(
        (doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 8, 9, 10, None)
    )


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    expected = [
        (1, "first"),
        (2, "second"),
        (2, "third"),
        (None, "fourth"),
        (None, "fifth"),
    ]
    duplicates = [(2, "first"), (None, "second"), (2, "third"), (None, "fourth")]
    deduplicated = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(jaccard_components(documents(spark, []))) == []
    assert collect_sorted(jaccard_link_counts(documents(spark, []))) == []


def test_sample_groups_match_reference_sql(spark, sample_folder):
    groups = queries.near_duplicate_groups(spark, sample_folder)
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS_SQL, sample_folder)
