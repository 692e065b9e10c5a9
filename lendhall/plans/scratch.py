"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendhall.sources.filesystem import HadoopPath

# Scratch tables are only read after their write returns, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    If none is configured, local mode falls back to a temporary directory and other modes raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendhall-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/lendhall-{app_id}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the current scratch scope, if any, to be cleaned up with it."""
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{uuid4().hex}" if scope_dir else new_shared_path(spark, "scratch")
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using ``spark`` if given.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the optimizer accurate size statistics. It is deleted when its scratch
    scope exits or, without a scope, when the application ends.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark)
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    if not _scope.get():
        HadoopPath(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Provide a new directory for tables materialized in this context, and delete it on exit.

    Any data needed afterwards must be saved elsewhere before the context exits.
    """
    scope_dir = new_shared_path(spark, "scratch")
    token = _scope.set(scope_dir)
    try:
        yield scope_dir
    finally:
        _scope.reset(token)
        HadoopPath(spark, scope_dir).remove()
