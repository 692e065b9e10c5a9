"""Batch jobs for desk requests: registration, cataloguing, checkouts and returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendhall import ledger
from lendhall.jobs.common import (
    DEFAULT_RUN_DATE,
    read_requests_by_kind,
    load_library_snapshot,
)
from lendhall.operators import lending
from lendhall.operators.circulation import changed_loans
from lendhall.operators.desk import DESK_FEEDS, union_desk_outcomes
from lendhall.operators.registration import registration_results
from lendhall.plans.ordering import split_by_seq
from lendhall.sources.snapshots import open_library
from lendhall.sources.tables import read_feed


def add_readers(
    spark: SparkSession,
    data_dir: str,
    library_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Register the requested readers and return each request's status and new reader record."""
    requests = read_feed(spark, data_dir, "reader_requests")
    before = load_library_snapshot(spark, data_dir, library_dir)
    after = ledger.post_readers(before, requests, run_date)
    return registration_results(ledger.READER_JOURNAL.outcomes(requests, before, after))


def add_books(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Add the requested books to the catalogue and return each request's status and ids."""
    requests = read_feed(spark, data_dir, "book_requests")
    before = load_library_snapshot(spark, data_dir, library_dir)
    outcomes = ledger.BOOK_JOURNAL.outcomes(
        requests, before, ledger.post_books(before, requests)
    )
    return outcomes.select("seq", "status", "book_id", "author_id", "genre_id")


def _read_requested_names(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_feed(spark, data_dir, "book_requests").select(
        "seq", col(column).alias("name")
    )


def resolve_authors(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Resolve each requested author name to an id, creating authors that do not exist."""
    names = _read_requested_names(spark, data_dir, "author_name")
    before = load_library_snapshot(spark, data_dir, library_dir)
    return ledger.AUTHOR_NAME_JOURNAL.outcomes(
        names, before, ledger.post_author_names(before, names)
    )


def resolve_genres(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Resolve each requested genre name to an id, creating genres that do not exist."""
    names = _read_requested_names(spark, data_dir, "genre_name")
    before = load_library_snapshot(spark, data_dir, library_dir)
    return ledger.GENRE_NAME_JOURNAL.outcomes(
        names, before, ledger.post_genre_names(before, names)
    )


def validate_checkouts(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Dry-run the checkouts, reporting which would succeed and why the others would fail."""
    requests = read_requests_by_kind(spark, data_dir, "circulation_log", "checkout")
    return lending.validate_checkouts(
        open_library(spark, library_dir or data_dir), requests
    )


def checkout_books(
    spark: SparkSession,
    data_dir: str,
    library_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Process only the log's checkouts, assigning new loan ids, and return the full loans table."""
    requests = read_requests_by_kind(spark, data_dir, "circulation_log", "checkout")
    snapshot = ledger.post_checkouts(
        load_library_snapshot(spark, data_dir, library_dir), requests, run_date
    )
    return snapshot.library.borrowings


def return_loans(
    spark: SparkSession,
    data_dir: str,
    library_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Process only the log's returns and report each request's status and resulting loan state."""
    requests = read_requests_by_kind(spark, data_dir, "circulation_log", "return")
    before = load_library_snapshot(spark, data_dir, library_dir)
    after = ledger.post_returns(before, requests, run_date)
    return ledger.RETURN_JOURNAL.outcomes(requests, before, after)


def replay_circulation(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Replay the log's checkouts and returns in arrival order and report each request's status."""
    log = read_feed(spark, data_dir, "circulation_log")
    before = load_library_snapshot(spark, data_dir, library_dir)
    return ledger.CIRCULATION_JOURNAL.outcomes(
        log, before, ledger.post_circulation(before, log)
    )


def issue_loan_ids(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Process a log whose checkouts have only slip numbers, assigning sequential loan ids."""
    log = read_feed(spark, data_dir, "circulation_log")
    before = load_library_snapshot(spark, data_dir, library_dir)
    outcomes = ledger.SLIP_JOURNAL.outcomes(log, before, ledger.post_slips(before, log))
    return outcomes.select("seq", "status", "loan_id")


def merge_circulation_batches(
    spark: SparkSession, data_dir: str, library_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge a large log into the loans table in batches and return the changed loans.

    Each batch commits its own snapshot, so an interruption loses at most the batch in progress.
    A rerun skips the batches already recorded in the journal.
    """
    log = read_feed(spark, data_dir, "circulation_log")
    before = snapshot = load_library_snapshot(spark, data_dir, library_dir)
    for batch in split_by_seq(log, batches):
        snapshot = ledger.post_circulation(snapshot, batch)
    return changed_loans(
        snapshot.library, ledger.CIRCULATION_JOURNAL.outcomes(log, before, snapshot)
    )


def desk_session(
    spark: SparkSession,
    data_dir: str,
    library_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Process new readers, new books, checkouts and returns together, in arrival order."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in DESK_FEEDS}
    before = load_library_snapshot(spark, data_dir, library_dir)
    after = ledger.post_desk_session(before, feeds, run_date)
    return union_desk_outcomes(
        {
            name: journal.outcomes(feeds[name], before, after)
            for name, journal in ledger.DESK_JOURNALS.items()
        }
    )
