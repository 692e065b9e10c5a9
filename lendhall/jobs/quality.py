"""Data quality checks and deduplication jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendhall.jobs.common import load_library_snapshot
from lendhall.library import Change, Library
from lendhall.operators import audits, duplicates, titles
from lendhall.plans.scratch import scratch_scope
from lendhall.sources.snapshots import Snapshot, open_library
from lendhall.sources.tables import read_feed


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null values in required columns."""
    return audits.check_not_null(open_library(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strings that exceed their column's maximum length."""
    return audits.check_lengths(open_library(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that violate a unique constraint."""
    return audits.check_unique(open_library(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books and loans whose foreign keys reference a missing row."""
    return audits.check_foreign_keys(open_library(spark, data_dir))


def check_double_lending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans that started while the copy was already on loan."""
    return audits.check_double_lending(open_library(spark, data_dir))


def check_loan_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans whose status flag and dates are inconsistent."""
    return audits.check_loan_states(open_library(spark, data_dir))


def suggest_authors(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Suggest a likely existing author for requested names that would create a new one."""
    requests = read_feed(spark, data_dir, "book_requests")
    return duplicates.suggest_authors(
        open_library(spark, library_dir or data_dir), requests
    )


def similar_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate title pairs by the same author, such as spelling or edition variants."""
    return titles.similar_titles(open_library(spark, data_dir), threshold)


def duplicate_reader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate reader records linked by shared emails or phone numbers."""
    return duplicates.duplicate_reader_groups(open_library(spark, data_dir))


def merge_duplicate_authors(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Merge duplicate authors and report how their books were reassigned."""
    snapshot = load_library_snapshot(spark, data_dir, library_dir)
    return _run_merge(snapshot, duplicates.merge_duplicate_authors, "author_merge")


def merge_duplicate_readers(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Merge duplicate readers and report how their loans were reassigned."""
    snapshot = load_library_snapshot(spark, data_dir, library_dir)
    return _run_merge(snapshot, duplicates.merge_duplicate_readers, "reader_merge")


def _run_merge(
    snapshot: Snapshot, merge_fn: Callable[[Library], Change], report_name: str
) -> DataFrame:
    with scratch_scope(snapshot.spark):
        change = merge_fn(snapshot.library)
        writes = {**change.edits, report_name: change.outcomes}
        return snapshot.publish(report_name, writes, change.last_ids).read(report_name)
