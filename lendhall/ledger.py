"""Apply the change operators and commit their results to snapshots.

Every ``post_`` function takes a snapshot and requests, processes those not yet recorded in its
journal, and returns the resulting snapshot. Batch and streaming jobs call the same functions.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from lendhall.library import Append, Change, Library
from lendhall.operators import (
    author_counts,
    cataloguing,
    circulation,
    desk,
    lending,
    loading,
    registration,
    removals,
    slips,
)
from lendhall.plans.frames import deduplicate_requests
from lendhall.plans.joins import filter_by_request_keys, coalesce_if_tiny
from lendhall.sources.journal import Journal, BatchResult, post
from lendhall.sources.snapshots import Snapshot, Writes

READER_JOURNAL = Journal("reader_outcomes", "rejected_reader_requests")
BOOK_JOURNAL = Journal("book_outcomes", "rejected_book_requests")
CIRCULATION_JOURNAL = Journal("circulation_outcomes")
DESK_JOURNALS = dict(
    zip(desk.DESK_FEEDS, (READER_JOURNAL, BOOK_JOURNAL, CIRCULATION_JOURNAL))
)

SLIP_JOURNAL = Journal("slip_outcomes")
CHECKOUT_JOURNAL = Journal("checkout_outcomes")
RETURN_JOURNAL = Journal("return_outcomes")
AUTHOR_NAME_JOURNAL = Journal("author_name_outcomes")
GENRE_NAME_JOURNAL = Journal("genre_name_outcomes")

# Row numbering restarts in every script, so rows are keyed by both position and content hash.
SCRIPT_ROW_JOURNAL = Journal(
    "load_outcomes", "rejected_script_rows", ("seq", "row_hash")
)

REMOVAL_JOURNAL = Journal("removal_outcomes")
REMOVED_ROWS = "removed_rows"

COUNTED_DELETION_JOURNAL = Journal("counted_deletions")
COUNTED_ADDITION_JOURNAL = Journal("counted_additions")
AUTHOR_COUNTS = "author_counts"


def _post_change(
    snapshot: Snapshot,
    journal: Journal,
    requests: DataFrame,
    operator: Callable[[Library, DataFrame], Change],
    patched: Sequence[str] = (),
) -> Snapshot:
    def process_batch(new_requests: DataFrame) -> BatchResult:
        change = operator(snapshot.library, new_requests)
        return BatchResult([change.outcomes], change.edits, change.last_ids)

    return post(snapshot, {journal: requests}, process_batch, patched)


def post_readers(
    snapshot: Snapshot, requests: DataFrame, run_date: date | None = None
) -> Snapshot:
    operator = partial(registration.add_readers, run_date=run_date)
    return _post_change(snapshot, READER_JOURNAL, requests, operator)


def post_books(snapshot: Snapshot, requests: DataFrame) -> Snapshot:
    return _post_change(snapshot, BOOK_JOURNAL, requests, cataloguing.add_books)


def post_author_names(snapshot: Snapshot, requests: DataFrame) -> Snapshot:
    return _post_change(
        snapshot, AUTHOR_NAME_JOURNAL, requests, cataloguing.resolve_authors
    )


def post_genre_names(snapshot: Snapshot, requests: DataFrame) -> Snapshot:
    return _post_change(
        snapshot, GENRE_NAME_JOURNAL, requests, cataloguing.resolve_genres
    )


def post_checkouts(
    snapshot: Snapshot, requests: DataFrame, run_date: date | None = None
) -> Snapshot:
    operator = partial(lending.checkout_books, run_date=run_date)
    return _post_change(snapshot, CHECKOUT_JOURNAL, requests, operator)


def post_returns(
    snapshot: Snapshot, requests: DataFrame, run_date: date | None = None
) -> Snapshot:
    operator = partial(lending.return_loans, run_date=run_date)
    return _post_change(snapshot, RETURN_JOURNAL, requests, operator)


def post_circulation(snapshot: Snapshot, log: DataFrame) -> Snapshot:
    operator = partial(
        circulation.replay_circulation, earlier=CIRCULATION_JOURNAL.read(snapshot)
    )
    return _post_change(
        snapshot, CIRCULATION_JOURNAL, log, operator, patched=["borrowings"]
    )


def post_slips(snapshot: Snapshot, log: DataFrame) -> Snapshot:
    operator = partial(slips.issue_loan_ids, earlier=SLIP_JOURNAL.read(snapshot))
    return _post_change(snapshot, SLIP_JOURNAL, log, operator)


def with_row_hash(script_rows: DataFrame) -> DataFrame:
    """Add ``row_hash``, a hash of all columns that distinguishes nulls from other values."""
    return script_rows.withColumn("row_hash", xxhash64(to_json(struct("*"))))


def post_script_rows(
    snapshot: Snapshot, script_rows: DataFrame, run_date: date | None = None
) -> Snapshot:
    operator = partial(loading.bulk_load, run_date=run_date)
    return _post_change(
        snapshot, SCRIPT_ROW_JOURNAL, with_row_hash(script_rows), operator
    )


def post_removals(
    snapshot: Snapshot,
    requests: DataFrame,
    kinds: Collection[str] = tuple(removals.TARGET_KEYS),
) -> Snapshot:
    """Apply delete requests and record the deleted rows in ``REMOVED_ROWS``."""

    def process_batch(new_requests: DataFrame) -> BatchResult:
        removal = removals.apply_removals(snapshot.library, new_requests, kinds)
        writes = {**removal.edits, REMOVED_ROWS: Append(removal.removed)}
        return BatchResult([removal.outcomes], writes, removal.last_ids)

    return post(snapshot, {REMOVAL_JOURNAL: requests}, process_batch)


def post_desk_session(
    snapshot: Snapshot,
    feeds: Mapping[str, DataFrame],
    run_date: date | None = None,
    derive_tables: Callable[[desk.DeskSession], Writes] | None = None,
) -> Snapshot:
    """Commit the three desk feeds in one snapshot, along with any ``derive_tables`` output."""

    def process_batch(*new_requests: DataFrame) -> BatchResult:
        session = desk.desk_session(
            snapshot.library,
            *new_requests,
            run_date,
            CIRCULATION_JOURNAL.read(snapshot),
        )
        writes = {**session.edits, **(derive_tables(session) if derive_tables else {})}
        return BatchResult(
            [session.changes[feed].outcomes for feed in DESK_JOURNALS],
            writes,
            session.last_ids,
        )

    return post(
        snapshot,
        {journal: feeds[feed] for feed, journal in DESK_JOURNALS.items()},
        process_batch,
    )


def post_view(
    snapshot: Snapshot,
    journal: Journal,
    requests: DataFrame,
    update_fn: Callable[[Snapshot, DataFrame], Writes],
) -> Snapshot:
    """Update tables derived from a feed. The journal stores the deduplicated requests."""

    def process_batch(new_requests: DataFrame) -> BatchResult:
        deduplicated = deduplicate_requests(coalesce_if_tiny(new_requests))
        return BatchResult([deduplicated], update_fn(snapshot, deduplicated))

    return post(snapshot, {journal: requests}, process_batch)


def post_author_counts(
    snapshot: Snapshot, book_deletions: DataFrame, book_requests: DataFrame
) -> Snapshot:
    """Merge book deletions and additions into the author counts, initialising them if missing."""
    if AUTHOR_COUNTS not in snapshot.tables:
        initial_counts = author_counts.initial_author_counts(snapshot.library)
        snapshot = snapshot.publish(AUTHOR_COUNTS, {AUTHOR_COUNTS: initial_counts})

    def process_batch(deletions: DataFrame, additions: DataFrame) -> BatchResult:
        removed_books = filter_by_request_keys(
            snapshot.library.books, deletions, "book_id"
        )
        if (prior_deletions := COUNTED_DELETION_JOURNAL.read(snapshot)) is not None:
            removed_books = removed_books.join(
                prior_deletions.select("book_id").distinct(), "book_id", "left_anti"
            )
        changes = author_counts.compute_count_changes(
            snapshot.read(AUTHOR_COUNTS), removed_books, additions
        )
        outcomes = [
            deduplicate_requests(deletions.select("seq", "book_id")),
            deduplicate_requests(additions.select("seq")),
        ]
        return BatchResult(outcomes, {AUTHOR_COUNTS: changes})

    feeds = {
        COUNTED_DELETION_JOURNAL: book_deletions,
        COUNTED_ADDITION_JOURNAL: book_requests,
    }
    return post(snapshot, feeds, process_batch)
