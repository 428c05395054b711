"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are materialized there so that they survive executor loss and Spark can plan
downstream joins from their actual size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

# Logs contain many random ids, which compress poorly with Parquet's default codec.
PARQUET_CODEC = "zstd"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    parent_dir = _workspace.get() or f"{_get_shared_folder(spark)}/postroom"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage once and read it back to truncate its lineage, using ``spark`` if given."""
    if df in _materialized:
        return df
    spark = spark or df.sparkSession
    scratch_path = new_scratch_path(spark, "pinned")
    df.write.parquet(scratch_path, compression=PARQUET_CODEC)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_path)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a dedicated directory and delete it on exit."""
    workspace_dir = new_scratch_path(spark, "workspace")
    token = _workspace.set(workspace_dir)
    try:
        yield
    finally:
        _workspace.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(workspace_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
