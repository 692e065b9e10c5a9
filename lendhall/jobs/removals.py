"""Jobs that delete authors, genres, books, readers and loan histories."""

from pyspark.sql import DataFrame, SparkSession

from lendhall import ledger
from lendhall.jobs.common import read_requests_by_kind, load_library_snapshot
from lendhall.sources.snapshots import Snapshot
from lendhall.sources.tables import read_feed


def apply_removals(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Process delete requests of every kind and count the books and loans deleted by each."""
    requests = read_feed(spark, data_dir, "delete_requests")
    before = load_library_snapshot(spark, data_dir, library_dir)
    return ledger.REMOVAL_JOURNAL.outcomes(
        requests, before, ledger.post_removals(before, requests)
    )


def _run_removals(
    spark: SparkSession, data_dir: str, library_dir: str | None, *kinds: str
) -> Snapshot:
    requests = read_requests_by_kind(spark, data_dir, "delete_requests", *kinds)
    return ledger.post_removals(
        load_library_snapshot(spark, data_dir, library_dir), requests, kinds
    )


def delete_cascade(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Cascade-delete authors, books and readers and return the deleted rows."""
    kinds = ("author", "book", "reader")
    requests = read_requests_by_kind(spark, data_dir, "delete_requests", *kinds)
    before = load_library_snapshot(spark, data_dir, library_dir)
    removed = ledger.post_removals(before, requests, kinds).read(ledger.REMOVED_ROWS)
    return ledger.REMOVAL_JOURNAL.owed_to(requests, removed, before)


def delete_genres(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Delete genres, setting their books' genre to null, and return the full books table."""
    return _run_removals(spark, data_dir, library_dir, "genre").library.books


def delete_book_loans(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Delete the loan history of the requested books and return the remaining loans."""
    return _run_removals(spark, data_dir, library_dir, "book_loans").library.borrowings
