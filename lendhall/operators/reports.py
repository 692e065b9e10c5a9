"""Predefined reports on the catalogue, readers and open loans.

Book counts are aggregated per author or genre before any join, so a skewed author or genre key is
reduced to one row per task before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from lendhall.functions.loans import is_open
from lendhall.functions.numbers import rounded_mean, null_to_zero
from lendhall.library import Library
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join


def author_names(library: Library) -> DataFrame:
    """Return each ``author_id`` with its name as ``author``."""
    return library.authors.select("author_id", col("name").alias("author"))


def genre_names(library: Library) -> DataFrame:
    """Return each ``genre_id`` with its name as ``genre``."""
    return library.genres.select("genre_id", col("name").alias("genre"))


def with_book_count(
    parent_rows: DataFrame, library: Library, join_key: str
) -> DataFrame:
    """Add ``book_count``, the number of books matching each row on ``join_key``, or 0 if none."""
    counts = library.books.groupBy(join_key).agg(count("*").alias("book_count"))
    return parent_rows.join(counts, join_key, "left").select(
        *parent_rows.columns, null_to_zero("book_count")
    )


def book_catalog(library: Library) -> DataFrame:
    """Return books with their author and genre names, excluding books that lack either."""
    books = lookup_join(library.books, author_names(library), "author_id", "inner")
    return (
        lookup_join(books, genre_names(library), "genre_id", "inner")
        .select("book_id", "title", "author", "genre", "year_published")
        .orderBy("book_id")
    )


def list_readers(library: Library) -> DataFrame:
    """Return all readers with their contact details."""
    return library.readers.select("reader_id", "full_name", "email", "phone").orderBy(
        "reader_id"
    )


def list_genres(library: Library) -> DataFrame:
    """Return all genres with their ids."""
    return library.genres.select("genre_id", "name").orderBy("genre_id")


def genre_book_counts(library: Library) -> DataFrame:
    """Count books per genre, including genres with no books."""
    return with_book_count(library.genres, library, "genre_id").orderBy("genre_id")


def author_book_counts(library: Library) -> DataFrame:
    """Count books per author id. Authors with the same name are counted separately."""
    authors = library.authors.select("author_id", "name", "country")
    return with_book_count(authors, library, "author_id").orderBy("author_id")


def author_ranking(library: Library) -> DataFrame:
    """Rank authors by book count, combining authors with the same name and country.

    Most authors tie on a small count; the secondary sort keys spread those ties across tasks to
    avoid skew.
    """
    return (
        with_book_count(library.authors, library, "author_id")
        .groupBy("name", "country")
        .agg(F.sum("book_count").alias("book_count"))
        .orderBy(desc("book_count"), asc_nulls_last("name"), asc_nulls_last("country"))
    )


def prolific_authors(library: Library, more_than: int = 1) -> DataFrame:
    """Filter the author ranking to authors whose book count exceeds ``more_than``."""
    return author_ranking(library).filter(col("book_count") > more_than)


def oldest_books(library: Library) -> DataFrame:
    """Return each author's earliest published books, keeping ties and ignoring null years."""
    earliest_years = library.books.groupBy("author_id").agg(
        F.min("year_published").alias("year_published")
    )
    earliest_with_names = earliest_years.join(
        library.authors.select("author_id", "name"), "author_id"
    )
    return (
        lookup_join(
            library.books, earliest_with_names, ["author_id", "year_published"], "inner"
        )
        .orderBy("year_published", "book_id")
        .select("name", "title", "year_published")
    )


def open_loans(library: Library) -> DataFrame:
    """Return open loans with their book and reader, oldest first and null dates last."""
    titles = library.books.select("book_id", "title")
    readers = library.readers.select("reader_id", col("full_name").alias("reader"))
    loans = lookup_join(
        library.borrowings.filter(is_open()), titles, "book_id", "inner"
    )
    return (
        lookup_join(loans, readers, "reader_id", "inner")
        .select(
            "borrowing_id", "book_id", "title", "reader_id", "reader", "borrow_date"
        )
        .orderBy(asc_nulls_last("borrow_date"), "borrowing_id")
    )


def library_totals(library: Library) -> DataFrame:
    """Return one row of totals for the summary metrics. Totals are additive across disjoint rows."""
    counts = [
        library.books.agg(
            count("*").alias("books"),
            count("pages").alias("paged_books"),
            F.sum(col("pages").cast("decimal(10,0)"))
            .cast("decimal(30,0)")
            .alias("pages"),
        ),
        library.authors.agg(count("*").alias("authors")),
        library.readers.agg(count("*").alias("readers")),
        library.genres.agg(count("*").alias("genres")),
        library.borrowings.filter(is_open()).agg(count("*").alias("borrowed")),
    ]
    return sum_totals(*counts)


def sum_totals(*totals: DataFrame) -> DataFrame:
    """Sum single-row totals column by column."""
    rows = union_by_name(totals)
    return rows.agg(
        *(F.sum(name).cast(data_type).alias(name) for name, data_type in rows.dtypes)
    )


def summary_metrics(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Select row counts, open loans, mean page count and any ``extra_columns`` from the totals."""
    avg_pages = rounded_mean(col("pages"), col("paged_books")).alias("avg_pages")
    return totals.select(
        "books", "authors", "readers", "genres", "borrowed", avg_pages, *extra_columns
    )


def library_stats(library: Library) -> DataFrame:
    """Return the library's summary metrics, always as exactly one row."""
    return summary_metrics(library_totals(library))


FIXED_REPORTS: dict[str, Callable[[Library], DataFrame]] = {
    report.__name__: report
    for report in (
        book_catalog,
        list_readers,
        genre_book_counts,
        author_book_counts,
        open_loans,
        prolific_authors,
        oldest_books,
        author_ranking,
        library_stats,
    )
}
