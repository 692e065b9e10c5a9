"""Shared helpers for the job entry points."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendhall.plans.scratch import new_shared_path
from lendhall.sources.snapshots import Snapshot, resume_snapshot
from lendhall.sources.tables import read_feed

log = logging.getLogger("lendhall")

# The default business date is fixed so that reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 12, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared directory."""
    resolved_dir = output_dir or new_shared_path(spark, label)
    log.info("saving to %s", resolved_dir)
    return resolved_dir


def load_library_snapshot(
    spark: SparkSession, data_dir: str, library_dir: str | None
) -> Snapshot:
    """Load the latest snapshot for a write job, falling back to the tables in ``data_dir``."""
    return resume_snapshot(
        spark, resolve_output_dir(spark, library_dir, "library"), origin=data_dir
    )


def publish(
    spark: SparkSession,
    output_dir: str | None,
    label: str,
    tables: Mapping[str, DataFrame],
) -> Snapshot:
    """Atomically overwrite the given tables in an output directory."""
    return resume_snapshot(spark, resolve_output_dir(spark, output_dir, label)).publish(
        label, tables
    )


def read_requests_by_kind(
    spark: SparkSession, data_dir: str, feed: str, *kinds: str
) -> DataFrame:
    """Read the rows of a feed whose ``kind`` exactly matches one of ``kinds``."""
    return read_feed(spark, data_dir, feed).filter(col("kind").isin(*kinds))
