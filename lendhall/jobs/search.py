"""Catalogue search jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendhall.operators import search
from lendhall.sources.snapshots import open_library
from lendhall.sources.tables import read_feed


def books_by_author(spark: SparkSession, data_dir: str, text: str = "ВЁЛ") -> DataFrame:
    """Find books by a case-insensitive partial match on the author's name."""
    return search.books_by_author(open_library(spark, data_dir), text)


def books_by_title(
    spark: SparkSession, data_dir: str, text: str = "те_%ор"
) -> DataFrame:
    """Find books by a case-sensitive partial match on the title."""
    return search.books_by_title(open_library(spark, data_dir), text)


def books_by_genre(
    spark: SparkSession, data_dir: str, name: str = "Вельдания"
) -> DataFrame:
    """List the books in the named genre alphabetically."""
    return search.books_by_genre(open_library(spark, data_dir), name)


def books_by_genre_id(
    spark: SparkSession, data_dir: str, genre_id: int = 2
) -> DataFrame:
    """List the title and year of each copy with the given genre id."""
    return search.books_by_genre_id(open_library(spark, data_dir), genre_id)


def books_in_genres(
    spark: SparkSession, data_dir: str, genre_ids: Sequence[int] = (2, 7)
) -> DataFrame:
    """List the distinct titles and years across the given genres."""
    return search.books_in_genres(open_library(spark, data_dir), genre_ids)


def book_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's total copies, copies on loan and next copy to lend."""
    return search.book_availability(open_library(spark, data_dir))


def answer_searches(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Run all recorded author, title and genre searches in a single batch."""
    searches = read_feed(spark, data_dir, "search_requests")
    return search.answer_searches(
        open_library(spark, library_dir or data_dir), searches
    )


def desk_session_answers(
    spark: SparkSession, data_dir: str, library_dir: str | None = None
) -> DataFrame:
    """Count each search's matches in the catalogue as of the search's arrival."""
    return search.count_matches_on_arrival(
        open_library(spark, library_dir or data_dir),
        read_feed(spark, data_dir, "search_requests"),
        read_feed(spark, data_dir, "book_requests"),
    )
