"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barledger.storage.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path shared by all executors, valid until the scope or application exits."""
    scope = _scope.get()
    return (
        f"{scope}/{prefix}-{uuid.uuid4().hex}"
        if scope
        else application_scratch_path(spark, prefix)
    )


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path valid until the application exits, ignoring any active scope."""
    return f"{_application_folder(_shared_root(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not accumulate it."""
    path = scratch_path(spark, "scope")
    cleanup = HadoopFolder(spark, path).create_temporary()
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        cleanup()


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd as Snappy compresses bars poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def stage(df: DataFrame, dense: bool = False) -> DataFrame:
    """Materialise a reused DataFrame to scratch storage and read it back.

    This truncates its lineage and survives executor loss. It also gives Spark an accurate size
    to compare with the broadcast join threshold. `dense` trades a little time for better
    compression.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path, compression=get_parquet_codec(spark) if dense else None)
    return spark.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _application_folder(root: str) -> str:
    path = f"{root.rstrip('/')}/barledger-{uuid.uuid4().hex}"
    HadoopFolder(SparkSession.active(), path).create_temporary()
    return path
