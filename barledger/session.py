"""Spark session setup for the CLI. The library also works with any other session."""

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    _SKEW_JOIN_SETTING: "true",
    # The default codegen cache is too small to reuse generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def enable_skew_join_optimisation(spark: SparkSession) -> None:
    """Force skew join optimisation for hot keys such as busy tickers, unless already configured."""
    if spark.conf.get(_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_SKEW_JOIN_SETTING, "true")


def build_session(app_name: str = "barledger") -> SparkSession:
    """Get or create a session, leaving master, memory and checkpoint settings to the cluster."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    )
