"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once, and each task shuffles only one row per length. The histogram's suffix
sums then give totals, quantiles and the effect of any context limit without another scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from barledger.llm.sums import with_running_sums
from barledger.llm.tokenizer import Tokenizer
from barledger.storage.scratch import stage

_LENGTHS_PER_BLOCK = 256


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct `length` in tokens, with the columns of `histogram_from_lengths`.

    Null and empty texts have length 0. Every row is counted in full, including duplicates, rows
    without an id and very long texts. Other columns are ignored.
    """
    return histogram_from_lengths(docs.select(tokenizer.count().alias("length")))


def histogram_from_lengths(lengths: DataFrame) -> DataFrame:
    """Count `documents` per non-null `length` and add the aggregates below.

    - `documents_at_least`, `tokens_at_least`: totals over documents of at least this length.
    - `total_documents`, `total_tokens`: totals over all documents.
    - `truncated_tokens`: tokens remaining if documents are truncated to this length.
    - `share_at_most`: fraction of documents of at most this length.

    Empty input produces an empty result.
    """
    counts_df = stage(
        lengths.filter("length IS NOT NULL")
        .groupBy("length")
        .agg(count("*").alias("documents"))
    )
    total_documents, total_tokens = counts_df.selectExpr(
        "sum(documents)", "sum(length * documents)"
    ).first()
    suffix_sums_df = with_running_sums(
        counts_df,
        order="-length",
        block=f"-length DIV {_LENGTHS_PER_BLOCK}",
        documents_at_least="documents",
        tokens_at_least="length * documents",
    )
    return suffix_sums_df.selectExpr(
        "*",
        f"{total_documents or 0}L AS total_documents",
        f"{total_tokens or 0}L AS total_tokens",
        "total_tokens - tokens_at_least + length * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least + documents) / total_documents AS share_at_most",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Summarise the effect of truncating documents at each `context_limit`.

    Returns `cut_documents` (the number exceeding the limit), `lost_tokens` and `kept_tokens`.
    """

    def over_limit_expr(suffix_sum_col: str) -> str:
        return (
            f"coalesce(max({suffix_sum_col}) FILTER (WHERE length > context_limit), 0)"
        )

    exploded_limits = explode(lit(sorted(set(limits))).cast("array<long>"))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr(f"{over_limit_expr('documents_at_least')} AS cut_documents"),
            expr(f"{over_limit_expr('tokens_at_least')} AS their_tokens"),
        )
        .selectExpr(
            "context_limit",
            "cut_documents",
            "their_tokens - context_limit * cut_documents AS lost_tokens",
            "total_tokens - lost_tokens AS kept_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `length` whose CDF reaches it."""
    exploded_probabilities = explode(lit(list(probabilities)).cast("array<double>"))
    return (
        histogram.withColumn("share", exploded_probabilities)
        .filter("share_at_most >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
