import numpy as np
import pytest

from barledger.llm import saved
from barledger.llm.neighbours import build_index, nearest_neighbours
from barledger.llm.quality import RuleEnsemble, fit_rule_ensemble
from barledger.llm.toxicity import CompressionClassifier, Dictionaries
from barledger.storage.scratch import scratch_scope
from tests.compare import collect_sorted
from tests.llm.made_up import documents, make_embeddings_df, make_labels_df, make_prose


def test_rule_ensemble_round_trips(spark, tmp_path):
    texts = [make_prose(60, seed) for seed in range(40)] + [
        "$1 !!! " * (9 + n) for n in range(40)
    ]
    model = fit_rule_ensemble(
        documents(spark, texts), make_labels_df(spark, [1] * 40 + [0] * 40)
    )
    saved.save_rule_ensemble(spark, model, str(tmp_path))
    assert model.rules and saved.load_rule_ensemble(spark, str(tmp_path)) == model


def test_compression_classifier_round_trips(spark, tmp_path):
    model = CompressionClassifier(
        Dictionaries(bytes(range(256)), b"", 128), -1 / 3, (0.1, 2, 3)
    )
    saved.save_compression_classifier(spark, model, str(tmp_path))
    assert saved.load_compression_classifier(spark, str(tmp_path)) == model


def test_saved_index_returns_same_neighbours_after_scratch_cleanup(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(300, 8))
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    query_df = embeddings.filter("vec_id < 10")
    with scratch_scope(spark):
        index = build_index(embeddings, k=3)
        before = collect_sorted(nearest_neighbours(index, query_df, k=3))
        saved.save_partition_index(spark, index, str(tmp_path))
    loaded = saved.load_partition_index(spark, str(tmp_path))
    assert (
        len(before) == 30
        and collect_sorted(nearest_neighbours(loaded, query_df, k=3)) == before
    )


def test_model_cannot_be_overwritten_or_loaded_as_another_type(spark, tmp_path):
    saved.save_rule_ensemble(spark, RuleEnsemble(0.0, ()), str(tmp_path))
    with pytest.raises(FileExistsError):
        saved.save_rule_ensemble(spark, RuleEnsemble(1.0, ()), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        saved.load_compression_classifier(spark, str(tmp_path))
