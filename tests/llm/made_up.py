"""Synthetic text and embedding data for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

# Input column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted key size range carried component node pool cell shard slot topic tokens length"
    " ids terms s t w raw rank part block vector"
).split()


def make_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int) -> str:
    words = make_words(num_words, seed)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id LONG, text STRING")


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(labels)), "doc_id LONG, label INT")


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )
