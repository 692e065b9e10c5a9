"""A books-per-author report, updated incrementally as books are added and deleted.

The counts also include a row, with ``is_author`` false, for each id referenced only by orphaned
books. An author later created with that id inherits those books, matching a full recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from lendhall.functions.numbers import null_to_zero
from lendhall.functions.requests import is_accepted
from lendhall.library import Library, Merge
from lendhall.operators.cataloguing import find_or_create, validate_book_requests
from lendhall.plans.joins import prefilter_by_keys
from lendhall.schema import AUTHORS


def initial_author_counts(library: Library) -> DataFrame:
    """Compute the baseline counts, before any changes are applied."""
    zero = lit(0).cast("bigint")
    books_by_author = library.books.filter(isnotnull("author_id")).groupBy("author_id")
    authors = library.authors.withColumn("is_author", lit(True))
    return authors.join(
        books_by_author.agg(count("*").alias("book_count")), "author_id", "full"
    ).select(
        "author_id",
        "name",
        zero.alias("books_removed"),
        zero.alias("books_added"),
        null_to_zero("book_count"),
        isnotnull("is_author").alias("is_author"),
    )


def compute_count_changes(
    counts: DataFrame, removed_books: DataFrame, book_requests: DataFrame
) -> Merge:
    """Return the rows to upsert into ``counts`` for the given book removals and requests.

    Requested names are resolved against the counts the same way cataloguing resolves them against
    the authors table, so an unknown name becomes a new row with the id its author will be assigned.
    """
    accepted_requests = validate_book_requests(book_requests).filter(is_accepted())
    author_library = Library.of(counts.sparkSession, authors=report(counts))
    author_lookup = find_or_create(
        author_library, AUTHORS, accepted_requests, "author_name"
    )
    added_counts = (
        accepted_requests.groupBy("author_name")
        .agg(count("*").alias("added"))
        .join(author_lookup.ids_by("author_name"), "author_name")
    )
    removed_by_author = removed_books.filter(isnotnull("author_id")).groupBy(
        "author_id"
    )
    deltas = added_counts.join(
        removed_by_author.agg(count("*").alias("removed")), "author_id", "full"
    )
    upserts = deltas.join(
        prefilter_by_keys(counts, deltas, "author_id"), "author_id", "left"
    ).select(
        "author_id",
        coalesce("name", "author_name").alias("name"),
        (null_to_zero("books_removed") + null_to_zero("removed")).alias(
            "books_removed"
        ),
        (null_to_zero("books_added") + null_to_zero("added")).alias("books_added"),
        (
            null_to_zero("book_count") + null_to_zero("added") - null_to_zero("removed")
        ).alias("book_count"),
        (isnotnull("added") | col("is_author")).alias("is_author"),
    )
    return Merge(["author_id"], upserts)


def report(counts: DataFrame) -> DataFrame:
    """Return one row per author with cumulative removals and additions and the current count."""
    return counts.filter("is_author").drop("is_author")
