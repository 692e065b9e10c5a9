"""Loan history analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendhall.analytics import (
    communities,
    demand,
    estimates,
    network,
    readers,
    shortages,
)
from lendhall.jobs.common import DEFAULT_RUN_DATE, log, publish
from lendhall.sources.snapshots import open_library
from lendhall.sources.tables import read_feed

READER_SKETCHES = "reader_sketches"


def reader_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each reader's borrowing activity."""
    return readers.reader_accounts(open_library(spark, data_dir))


def open_loan_ages(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    longer_than: int = 30,
) -> DataFrame:
    """List the readers to remind about open loans older than the given number of days."""
    return readers.open_loan_ages(open_library(spark, data_dir), run_date, longer_than)


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reader retention by registration cohort."""
    return readers.reader_retention(open_library(spark, data_dir))


def top_titles_by_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the most borrowed works in each genre."""
    return demand.top_titles_by_genre(open_library(spark, data_dir), places)


def circulation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loan and reader counts by month, genre and author country."""
    return demand.circulation_rollup(open_library(spark, data_dir))


def daily_loans_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outstanding loans per genre and day."""
    return demand.daily_loans_out(open_library(spark, data_dir))


def idle_books(
    spark: SparkSession, data_dir: str, since: date = date(2023, 12, 1)
) -> DataFrame:
    """List the available copies not borrowed since a given date, as candidates for removal."""
    return demand.idle_books(open_library(spark, data_dir), since)


def unmet_demand(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Find works that need more copies because they were requested while every copy was on loan.

    The circulation log in ``data_dir`` is replayed against the library without modifying it.
    """
    requests = read_feed(spark, data_dir, "circulation_log")
    return shortages.unmet_demand(
        open_library(spark, library_dir or data_dir), requests
    )


def books_borrowed_together(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of books that have several readers in common."""
    return network.find_co_borrowed_books(open_library(spark, data_dir), min_shared)


def book_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score books by PageRank in the reader-book graph."""
    return network.compute_book_centrality(open_library(spark, data_dir), iterations)


def reading_communities(
    spark: SparkSession, data_dir: str, start_by: str = "author_id"
) -> DataFrame:
    """Detect communities of readers and books based on borrowing patterns."""
    result = communities.find_communities(open_library(spark, data_dir), start_by)
    log.info("reading_communities: modularity %.3f", result.modularity)
    return result.members


def approx_active_readers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a reader sketch per genre and month, and use them to estimate readers per period."""
    sketches = estimates.build_monthly_reader_sketches(open_library(spark, data_dir))
    published = publish(spark, output_dir, READER_SKETCHES, {READER_SKETCHES: sketches})
    return estimates.estimate_active_readers(published.read(READER_SKETCHES))


def approx_loan_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile loan duration for each genre."""
    return estimates.estimate_loan_duration_quantiles(open_library(spark, data_dir))


def approx_busiest_authors(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """List the authors who account for at least the given share of loans."""
    return estimates.find_top_authors(open_library(spark, data_dir), share)
