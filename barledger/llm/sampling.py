"""Deterministic hash-based sampling, so retried tasks select the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most `limit` rows uniformly by key hash, or return all rows if there are fewer."""
    random_value = uniform(lit(seed), key)
    # Pre-filter so that each partition does not send its own `limit` rows to the final merge.
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `limit` IDs in `labels` (`doc_id`, `label`).

    Labels other than 0 and 1, null IDs and blank texts are dropped. An ID with both labels gets 1.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled = broadcast(bounded_sample(valid_labels, "doc_id", limit))
    return (
        docs.select("doc_id", "text")
        .filter(col("text").rlike(r"\S"))
        .join(sampled, "doc_id")
    )
