"""A pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory, which
holds the labelled documents used to train the classifiers. All stages but the last preserve the
input columns, regardless of their names. The last returns one row per packed chunk with its
token ids. Every stage processes texts of any length without truncation and returns no rows for
empty input. The two classifiers treat duplicate rows identically, and the third stage
deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from barledger.llm import queries
from barledger.llm.jaccard import drop_near_duplicates
from barledger.llm.mixing import sample_mix
from barledger.llm.packing import pack_documents
from barledger.llm.quality import drop_low_quality
from barledger.llm.toxicity import drop_toxic
from barledger.storage.scratch import scratch_path, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(docs, queries.fit_quality_model(spark, sf_dir))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and blank texts are kept."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to half of the tokens, balancing source, language and topic.

    Null is treated as its own category.
    """
    return sample_mix(
        docs, queries.mix_dimensions(), queries.load_default_tokenizer(spark).count()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. Null text yields only the end-of-document token."""
    packed_df = pack_documents(
        docs, queries.load_default_tokenizer(spark), queries.END_OF_DOCUMENT
    )
    return queries.with_checksums(packed_df)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized as Parquet, after which its scratch files are released.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
