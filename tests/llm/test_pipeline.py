import pytest

import corpus_pipeline
from barledger.llm import queries
from barledger.storage.scratch import stage
from tests.compare import collect_sorted
from tests.llm.made_up import with_conflicting_columns


def collect_doc_ids(df) -> set[int | None]:
    return {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}


def test_each_stage_transforms_previous_stage_output(spark, sample_folder):
    sample = queries.table(spark, sample_folder, "documents")
    labels = queries.table(spark, sample_folder, "labels")
    clean = labels.filter("quality = 1 AND toxic = 0")
    text = (
        sample.join(clean, "doc_id")
        .filter("n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        (-3, text, None, None, None),
        (-3, text, None, None, None),
        (10**9, f"{text} One more.", "en", "src0", 0),
        (None, text, "en", "src0", 0),
    ]
    docs = with_conflicting_columns(
        sample.union(spark.createDataFrame(edge_cases, sample.schema))
    )
    columns, retained = docs.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, sample_folder))
        retained[name] = collect_doc_ids(docs)

    def get_retention_rate(stage_name: str, labelled) -> float:
        return len(collect_doc_ids(labelled) & retained[stage_name]) / labelled.count()

    assert get_retention_rate("quality", labels.filter("quality = 0")) < 0.05
    assert get_retention_rate("toxicity", labels.filter("toxic = 1")) < 0.3
    assert get_retention_rate("toxicity", clean) > 0.98
    assert retained["near_duplicates"] & {row[0] for row in edge_cases} == {-3}
    assert (
        retained["toxicity"]
        > retained["near_duplicates"]
        > retained["mixing"]
        == retained["packing"]
        > set()
    )


def test_pipeline_handles_empty_tables(spark, sample_folder, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.table(spark, sample_folder, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns


@pytest.mark.parametrize(
    ("scores", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_folder, tmp_path, scores, label
):
    before = stage(scores(spark, sample_folder))
    labels = queries.table(spark, sample_folder, "labels").join(before, "doc_id")
    flipped = labels.selectExpr(
        "doc_id", f"if(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    texts = queries.table(spark, sample_folder, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    after = dict(collect_sorted(scores(spark, str(tmp_path)), "doc_id", "score"))
    assert after == pytest.approx(dict(collect_sorted(before, "doc_id", "score")))
