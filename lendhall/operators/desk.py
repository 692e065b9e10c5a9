"""Process a desk session of new readers, new books, checkouts and returns in arrival order."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lendhall.functions.requests import is_accepted
from lendhall.library import Change, Edit, Library
from lendhall.operators.cataloguing import add_books
from lendhall.operators.circulation import replay_circulation
from lendhall.operators.registration import add_readers
from lendhall.plans.frames import union_by_name
from lendhall.plans.parallel import run_concurrently

# Maps each feed to the id column it reports. The order breaks ties between equal seq values.
DESK_FEEDS = {
    "reader_requests": "reader_id",
    "book_requests": "book_id",
    "circulation_log": "borrowing_id",
}


@dataclass(frozen=True)
class DeskSession:
    """The change produced by each feed. No two feeds modify the same table."""

    before: Library
    changes: dict[str, Change]

    @property
    def edits(self) -> dict[str, Edit]:
        return {
            name: edit for c in self.changes.values() for name, edit in c.edits.items()
        }

    @property
    def last_ids(self) -> dict[str, int]:
        return {
            name: last_id
            for c in self.changes.values()
            for name, last_id in c.last_ids.items()
        }

    @property
    def library(self) -> Library:
        return self.before.edited(self.edits, self.last_ids)

    @property
    def outcomes(self) -> DataFrame:
        return union_desk_outcomes(
            {feed: change.outcomes for feed, change in self.changes.items()}
        )


def union_desk_outcomes(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Union the three feeds' outcomes into rows of ``feed``, ``seq``, ``status`` and ``row_id``."""
    return union_by_name(
        outcomes[feed].select(
            lit(feed).alias("feed"),
            "seq",
            "status",
            when(is_accepted(), col(key)).alias("row_id"),
        )
        for feed, key in DESK_FEEDS.items()
    )


def desk_session(
    library: Library,
    reader_requests: DataFrame,
    book_requests: DataFrame,
    circulation_log: DataFrame,
    run_date: date | None = None,
    earlier: DataFrame | None = None,
) -> DeskSession:
    """Apply the three feeds as if their requests were processed sequentially in ``seq`` order.

    Reader and book inserts never depend on loans, so they are processed first. The log is then
    replayed with each new reader and book visible from the ``seq`` of its request. ``earlier``
    holds the outcomes of earlier batches of the log.
    """
    reader_change, book_change = run_concurrently(
        library.spark,
        lambda: add_readers(library, reader_requests, run_date),
        lambda: add_books(library, book_requests),
    )
    loan_change = replay_circulation(
        library,
        circulation_log,
        earlier,
        new_books=book_change.outcomes.filter(is_accepted()),
        new_readers=reader_change.outcomes.filter(is_accepted()),
    )
    return DeskSession(
        library, dict(zip(DESK_FEEDS, (reader_change, book_change, loan_change)))
    )
