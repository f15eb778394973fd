import random

import pytest

from barledger.llm import queries
from barledger.llm.toxicity import (
    CompressionClassifier,
    drop_toxic,
    fit_compression_classifier,
    score_toxicity,
)
from tests.compare import collect_sorted
from tests.llm.made_up import (
    make_documents_df,
    documents,
    make_labels_df,
    make_prose,
    with_conflicting_columns,
    make_words,
)

# Nonsense words used as placeholders for insults in the synthetic texts.
TOXIC_WORDS = ["grxblat", "yomph", "quixxer", "thrub", "snerkle", "xyxy"]


def make_toxic_text(word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    words = make_words(word_count, seed)
    for insult in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> CompressionClassifier:
    clean = [make_prose(100 + seed, seed) for seed in range(150)]
    toxic = [make_toxic_text(50 + 40 * (seed % 30), seed) for seed in range(1000, 1050)]
    near_duplicates = [
        f"{make_toxic_text(300, 7)} peculiarity oddment rarebit {i}" for i in range(30)
    ]
    return fit_compression_classifier(
        with_conflicting_columns(
            documents(spark, [*clean, *toxic, *near_duplicates, None, "", "x"])
        ),
        make_labels_df(spark, [0] * 150 + [1] * 80 + [1, 1, None]),
    )


def predict_labels(spark, model, texts: list[str]) -> list[int]:
    scored = score_toxicity(documents(spark, texts), model)
    return [flag for _, flag in collect_sorted(scored, "doc_id", "predicted")]


def test_classifies_unseen_texts(spark, model):
    unseen = [make_prose(200, seed) for seed in range(300, 310)] + [
        make_toxic_text(200, n) for n in range(10)
    ]
    assert predict_labels(spark, model, unseen) == [0] * 10 + [1] * 10


def test_detects_toxicity_regardless_of_case_and_punctuation(spark, model):
    assert predict_labels(
        spark, model, [f"{make_prose(40, 1)} GRXBLAT!! «Yomph»,thrub..."]
    ) == [1]


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = make_prose(100_000, 5)
    assert predict_labels(
        spark, model, [long_text, f"{long_text} {' '.join(TOXIC_WORDS)}"]
    ) == [0, 1]


def test_does_not_overfit_to_rare_words_in_near_duplicate_examples(spark, model):
    assert predict_labels(
        spark, model, [f"{make_prose(40, 2)} peculiarity oddment rarebit"]
    ) == [0]


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    toxic = make_toxic_text(50, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "?!"),
        (None, toxic),
        (5, toxic),
        (5, toxic),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scored = score_toxicity(docs, model)
    assert [flag for _, flag in collect_sorted(scored, "doc_id", "predicted")] == [
        1,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert (
        collect_sorted(scored.filter("doc_id < 4"), "score", "rank")
        == [(0.0, "mine")] * 3
    )
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        docs.filter("doc_id < 5")
    )


def test_empty_training_set_gives_neutral_score(spark):
    constant_model = fit_compression_classifier(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted(
        score_toxicity(documents(spark, ["some words"]), constant_model), "score"
    ) == [(0.5,)]
    assert score_toxicity(documents(spark, []), constant_model).isEmpty()


def test_false_positive_rate_and_recall_on_held_out_documents(spark, sample_folder):
    scores = queries.toxicity_scores(spark, sample_folder).filter("held_out")
    held_out = scores.join(queries.table(spark, sample_folder, "labels"), "doc_id")
    (_, false_positive_rate), (_, recall) = collect_sorted(
        held_out.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.02 and recall > 0.65
