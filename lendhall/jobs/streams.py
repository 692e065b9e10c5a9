"""Streaming jobs that run until they catch up or are stopped.

With ``feed_dir``, a job processes the files that have arrived there since its checkpoint. Without
it, the job backfills by streaming the feed recorded in ``data_dir`` in several micro-batches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendhall import ledger
from lendhall.functions.requests import is_accepted
from lendhall.jobs.common import DEFAULT_RUN_DATE, resolve_output_dir
from lendhall.schema import BOOKS, FEEDS
from lendhall.sources.snapshots import Snapshot
from lendhall.sources.tables import read_feed
from lendhall.streaming import figures, loan_pairs, traffic, visits
from lendhall.streaming.feeds import FeedStream


@dataclass(frozen=True)
class StreamOptions:
    """Source, sink and micro-batch settings for a stream.

    Attributes:
        checkpoint_dir: Checkpoint root, with one subdirectory per job. Defaults to a directory
            inside ``library_dir`` so that the checkpoints stay with the library.
        max_files: Maximum number of files from ``feed_dir`` per micro-batch.
        batches: Number of micro-batches in a backfill.
        adopt_checkpoint: Resume from a checkpoint that would otherwise be rejected, e.g. after a
            library rollback. Files in ``feed_dir`` that it has already read are permanently skipped.
        every: Trigger interval, such as ``"1 minute"``. If set, the stream runs until stopped and
            polls ``feed_dir`` for new files at this interval.
        max_bytes: Maximum total file size per micro-batch, as an alternative to ``max_files``. A
            file above the limit gets its own micro-batch.
    """

    feed_dir: str | None = None
    library_dir: str | None = None
    checkpoint_dir: str | None = None
    max_files: int | None = None
    batches: int = 3
    adopt_checkpoint: bool = False
    every: str | None = None
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.every and not self.feed_dir:
            raise ValueError("a stream that keeps running needs a feed_dir to follow")
        if self.max_files and self.max_bytes:
            raise ValueError("limit a batch by either max_files or max_bytes")


BACKFILL = StreamOptions()


@dataclass(frozen=True)
class _FeedSource:
    schema: StructType
    read_recorded: Callable[[SparkSession, str], DataFrame]


_LOG, _NEW_BOOKS, _NEW_READERS = (
    _FeedSource(FEEDS[name], partial(read_feed, name=name))
    for name in ("circulation_log", "book_requests", "reader_requests")
)
_DESK_SOURCE = _FeedSource(figures.DESK_FEED_SCHEMA, figures.read_desk_feed)


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    name: str,
    feed: _FeedSource,
    post: Callable[[Snapshot, DataFrame], Snapshot],
) -> Snapshot:
    library_dir = resolve_output_dir(spark, options.library_dir, "library")
    job_dir = f"{options.checkpoint_dir or library_dir + '/streams'}/{name}"
    stream = FeedStream(
        spark,
        feed.schema,
        post,
        feed_dir=options.feed_dir or f"{job_dir}/feed",
        library_dir=library_dir,
        checkpoint_dir=f"{job_dir}/checkpoint",
        origin=data_dir,
        job=name,
    )
    if options.feed_dir:
        if options.adopt_checkpoint:
            stream.adopt_checkpoint()
        return stream.catch_up(options.max_files, options.every, options.max_bytes)
    return stream.backfill(feed.read_recorded(spark, data_dir), options.batches)


def stream_circulation(
    spark: SparkSession, data_dir: str, options: StreamOptions = BACKFILL
) -> DataFrame:
    """Stream checkouts and returns into the loans table and return all loans."""
    snapshot = _run_stream(
        spark, data_dir, options, "circulation", _LOG, ledger.post_circulation
    )
    return snapshot.library.borrowings


def stream_add_books(
    spark: SparkSession, data_dir: str, options: StreamOptions = BACKFILL
) -> DataFrame:
    """Stream book requests into the catalogue and return the added books."""
    snapshot = _run_stream(
        spark, data_dir, options, "books", _NEW_BOOKS, ledger.post_books
    )
    added_books = ledger.BOOK_JOURNAL.read(snapshot).filter(is_accepted())
    return added_books.select([column for column in BOOKS.columns if column != "isbn"])


def stream_add_readers(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = BACKFILL,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Stream registration requests into the readers table and return all readers."""
    post = partial(ledger.post_readers, run_date=run_date)
    return _run_stream(
        spark, data_dir, options, "readers", _NEW_READERS, post
    ).library.readers


def stream_library_stats(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = BACKFILL,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Process all desk requests from one stream, publishing summary statistics per micro-batch."""
    post = partial(figures.post_desk_batch, run_date=run_date)
    return figures.current_figures(
        _run_stream(spark, data_dir, options, "figures", _DESK_SOURCE, post)
    )


def stream_desk_traffic(
    spark: SparkSession, data_dir: str, options: StreamOptions = BACKFILL
) -> DataFrame:
    """Count total requests and those for unknown books or readers per hour, including late data."""
    snapshot = _run_stream(
        spark, data_dir, options, "traffic", _LOG, traffic.post_traffic
    )
    return snapshot.read(traffic.HOURLY_TRAFFIC_TABLE)


def stream_loan_pairs(
    spark: SparkSession, data_dir: str, options: StreamOptions = BACKFILL
) -> DataFrame:
    """Match checkout requests with their returns and flag those exceeding the loan period."""
    snapshot = _run_stream(
        spark, data_dir, options, "pairs", _LOG, loan_pairs.post_loan_pairs
    )
    return loan_pairs.loan_pairs(snapshot)


def stream_reader_visits(
    spark: SparkSession, data_dir: str, options: StreamOptions = BACKFILL
) -> DataFrame:
    """Sessionize each reader's checkout requests into visits, splitting on gaps over 30 minutes."""
    snapshot = _run_stream(spark, data_dir, options, "visits", _LOG, visits.post_visits)
    return snapshot.read(visits.VISITS_TABLE)
