"""Queries that run each operator with its standard parameters, given a session and a data folder.

The folder contains the `documents`, `labels` and `embeddings` tables, each as `<name>.parquet`. The
vocabulary file is loaded from the folder set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from barledger.llm import bit_slices, mixing, neighbours
from barledger.llm.jaccard import jaccard_components
from barledger.llm.licenses import scan_licenses
from barledger.llm.packing import pack_documents
from barledger.llm.quality import RuleEnsemble, fit_rule_ensemble, score_quality
from barledger.llm.sharding import assign_shards, text_size
from barledger.llm.token_counts import length_histogram
from barledger.llm.tokenizer import Tokenizer
from barledger.llm.topics import vocabulary_topic
from barledger.llm.toxicity import (
    CompressionClassifier,
    fit_compression_classifier,
    score_toxicity,
)

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
_TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
_IS_QUERY = "vec_id % 50 = 0"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A quarter, flagged `held_out`, is excluded from training."""
    scored = score_quality(
        table(spark, folder, "documents"), fit_quality_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id", f"{_QUALITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, their strictest terms and the supporting sentences."""
    texts = table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(texts).drop("text")


def similar_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find `k` approximate nearest neighbours for every 50th ID using a learned partition index."""
    embeddings = table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings, k)
    matches = neighbours.nearest_neighbours(index, embeddings.filter(_IS_QUERY), k)
    return matches.withColumn("index_recall", lit(index.recall))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and draw, balancing source, language and topic."""
    docs = table(spark, folder, "documents")
    return mixing.plan_mix(
        docs, mix_dimensions(), load_default_tokenizer(spark).count()
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third, flagged `held_out`, is excluded from training."""
    scored = score_toxicity(
        table(spark, folder, "documents"), fit_toxicity_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id", f"{_TOXICITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in 4096-token sequences and its token ID checksum."""
    docs = table(spark, folder, "documents")
    return with_checksums(
        pack_documents(docs, load_default_tokenizer(spark), END_OF_DOCUMENT)
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    `grown_shard` is null because these shards are recomputed when the shard count changes.
    """
    records = table(spark, folder, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("key"),
    )
    sharded = assign_shards(records, num_shards, col("key"), col("size"))
    placement_columns = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded.selectExpr("doc_id", "size", "text_crc32", *placement_columns)


def top_scoring_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find the exact top `k` embeddings by quantised inner product for every 50th ID."""
    embeddings = table(spark, folder, "embeddings")
    index = bit_slices.build_index(embeddings)
    return bit_slices.top_inner_products(index, embeddings.filter(_IS_QUERY), k)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained if truncated to it."""
    return length_histogram(
        table(spark, folder, "documents"), load_default_tokenizer(spark)
    )


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Tokenizer:
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, os.path.join(folder, VOCABULARY))


def fit_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    return fit_rule_ensemble(
        *_training_tables(spark, folder, "quality", _QUALITY_HOLDOUT_FILTER)
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> CompressionClassifier:
    return fit_compression_classifier(
        *_training_tables(spark, folder, "toxic", _TOXICITY_HOLDOUT_FILTER)
    )


def mix_dimensions() -> dict[str, Column]:
    return {"topic": vocabulary_topic(), "lang": col("lang"), "source": col("source")}


def with_checksums(pieces: DataFrame) -> DataFrame:
    placement_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *placement_columns,
        "ids",
    )


def _training_tables(
    spark: SparkSession, folder: str, label_column: str, holdout_filter: str
) -> tuple[DataFrame, DataFrame]:
    labels = table(spark, folder, "labels").filter(f"NOT ({holdout_filter})")
    return table(spark, folder, "documents"), labels.selectExpr(
        "doc_id", f"{label_column} AS label"
    )
