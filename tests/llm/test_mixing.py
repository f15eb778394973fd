import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barledger.llm import queries
from barledger.llm.mixing import sample_mix, plan_mix, rake, tempered_targets
from barledger.llm.topics import vocabulary_topic
from tests.compare import collect_sorted
from tests.llm.made_up import documents, with_conflicting_columns

SCHEMA = "doc_id LONG, source STRING, lang STRING, subject INT, words LONG"
DIMENSIONS = ("source", "lang", "subject")
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 1, "de": 1},
    "subject": {"0": 0.5, "1": 0.3, "2": 0.2, "absent": 5},
}


def columns(*names: str) -> dict:
    return {name: col(name) for name in names}


def compute_shares(plan: DataFrame, dimension: str, weight_expr: str) -> dict:
    sums = dict(plan.groupBy(dimension).agg(F.sum(expr(weight_expr))).collect())
    return {value: amount / sum(sums.values()) for value, amount in sums.items()}


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    rng = random.Random(0)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "wiki", None], [7, 1, 1, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 200)))
    return spark.createDataFrame(rows, SCHEMA)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    weights = np.array([400.0, 100.0, 200.0, 300.0])
    categories = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = weights * rake(
        weights, categories, [np.array([1, 1.0]), np.array([1, 3.0])], 100
    )
    assert (a + b, c + d, a + c, b + d) == pytest.approx((50, 50, 25, 75))
    assert a * d / (b * c) == pytest.approx(6)


def test_sample_size_is_capped_by_scarcest_category():
    rates = rake(
        np.array([900.0, 100.0]), [np.array([0, 1])], [np.array([1, 1.0])], budget=800
    )
    assert rates == pytest.approx([1 / 9, 1])


def test_last_dimension_takes_precedence_when_targets_conflict():
    categories = np.array([0, 1])
    targets = [np.array([9, 1.0]), np.array([1, 3.0])]
    rates = rake(
        np.array([500.0, 500.0]), [categories, categories], targets, budget=100
    )
    assert 500 * rates == pytest.approx([25, 75])


def test_expected_and_sampled_tokens_match_target_shares(corpus):
    mix_args = (columns(*DIMENSIONS), col("words"), TARGETS, 0.2)
    plan = plan_mix(corpus, *mix_args)
    expected = {"lang": {"en": 0.5, "de": 0.5}, "subject": {0: 0.5, 1: 0.3, 2: 0.2}}
    for dimension, target in expected.items():
        assert compute_shares(plan, dimension, "tokens * probability") == pytest.approx(
            target
        )
        assert compute_shares(
            plan, dimension, "tokens * int(sampled)"
        ) == pytest.approx(target, abs=0.03)
    by_source = compute_shares(plan, "source", "tokens * probability")
    assert (by_source["web"], by_source["wiki"] + by_source[None]) == pytest.approx(
        (0.4, 0.25)
    )
    sampling_fraction = plan.selectExpr(
        "sum(tokens * probability) / sum(tokens)"
    ).first()[0]
    assert sampling_fraction == pytest.approx(0.2)

    docs = with_conflicting_columns(corpus)
    sampled = sample_mix(docs.repartition(3), *mix_args)
    assert sampled.columns == docs.columns
    assert collect_sorted(sampled, "doc_id") == collect_sorted(
        plan.filter("sampled"), "doc_id"
    )


def test_tempered_targets_pool_null_and_rare_values(spark):
    rows = [
        (0, "web", 81),
        (1, "books", 9),
        (2, "rare", 1),
        (3, None, 9),
        (4, "web", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, source STRING, tokens LONG")
    assert tempered_targets(docs, ["source"], min_share=0.02)[
        "source"
    ] == pytest.approx({"web": 0.9 * 3 / 4, "books": 0.9 * 1 / 4, None: 0.1})


def test_single_row_with_null_dimensions_does_not_shrink_sample(spark, corpus):
    docs = corpus.union(spark.createDataFrame([(-1, None, None, None, 1)], SCHEMA))
    plan = plan_mix(docs, columns(*DIMENSIONS), col("words"), keep_share=0.4)
    sampling_fraction = plan.selectExpr(
        "sum(tokens * probability) / sum(tokens)"
    ).first()[0]
    assert sampling_fraction == pytest.approx(0.4)


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = spark.range(2000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('text ', id) AS text"
    )
    mix_args = ({"source": lit("web")}, lit(10))
    sampled_count = plan_mix(docs, *mix_args).filter("sampled").count()
    assert (
        900 < sampled_count < 1100
        and sample_mix(docs, *mix_args).count() == sampled_count
    )


@pytest.mark.parametrize(
    ("rows", "probabilities"),
    [
        ([], []),
        ([(1, None, None, None, None)], [1.0]),
        ([(1, "web", "en", 0, 10)] * 2 + [(None, None, None, None, 20)], [0.5] * 3),
    ],
)
def test_probabilities_for_empty_null_and_duplicate_input(spark, rows, probabilities):
    plan = plan_mix(
        spark.createDataFrame(rows, SCHEMA), columns(*DIMENSIONS), col("words")
    )
    assert [value for (value,) in collect_sorted(plan, "probability")] == pytest.approx(
        probabilities
    )


def test_texts_with_same_top_word_share_a_topic(spark):
    texts = [
        "Gardening, gardening and weather.",
        "so " * 99_999 + "gardening",
        None,
        "",
        "a b",
    ]
    topics = documents(spark, texts).select("doc_id", vocabulary_topic(1000))
    first, second, *default_topics = (topic for _, topic in collect_sorted(topics))
    assert first == second != 0 and default_topics == [0, 0, 0]


def test_source_mix_tempers_language_shares(spark, sample_folder):
    plan = queries.source_mix(spark, sample_folder)
    sqrt_shares = {
        lang: share**0.5
        for lang, share in compute_shares(plan, "lang", "tokens").items()
    }
    expected = {
        lang: weight / sum(sqrt_shares.values()) for lang, weight in sqrt_shares.items()
    }
    assert compute_shares(plan, "lang", "tokens * probability") == pytest.approx(
        expected, rel=1e-4
    )
    assert plan.count() == queries.table(spark, sample_folder, "documents").count()
