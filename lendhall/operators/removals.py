"""Delete rows according to the declared cascade and set-null rules.

Deleted rows are never restored, so requests can be applied in order without a loop: each row is
deleted by the earliest request that targets it, directly or through a parent.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from lendhall.functions.numbers import null_to_zero
from lendhall.library import CascadeDelete, Change, Library, Merge
from lendhall.plans.frames import deduplicate_requests, union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.parallel import for_each, run_concurrently
from lendhall.plans.scratch import materialize
from lendhall.schema import BOOKS, TABLES

# The key column that identifies the target of each request kind.
TARGET_KEYS = {
    "author": "author_id",
    "genre": "genre_id",
    "book": "book_id",
    "reader": "reader_id",
    "book_loans": "book_id",
}

# The request kinds that can modify each table.
REMOVAL_KINDS_BY_TABLE = {
    "authors": {"author"},
    "genres": {"genre"},
    "books": {"author", "genre", "book"},
    "readers": {"reader"},
    "borrowings": {"author", "book", "reader", "book_loans"},
}


@dataclass(frozen=True, kw_only=True)
class Removal(Change):
    """A change that also lists each deleted row as ``table_name``, ``row_id`` and request ``seq``."""

    removed: DataFrame


def apply_removals(
    library: Library, requests: DataFrame, kinds: Collection[str] = tuple(TARGET_KEYS)
) -> Removal:
    """Apply delete requests in ``seq`` order and count the rows affected by each.

    ``author`` deletes the author, their books and those books' loans. ``book`` and ``reader``
    delete the row and its loans. ``genre`` deletes the genre and nulls its books' ``genre_id``.
    ``book_loans`` deletes only the loans with the given book id, whether or not the book exists.

    A request is ``not_found`` if nothing is left for it to delete, and ``bad_kind`` if its kind is
    not in ``kinds``. Tables that those kinds cannot affect are neither read nor modified.
    """
    affected_tables = [
        name
        for name, table_kinds in REMOVAL_KINDS_BY_TABLE.items()
        if table_kinds.intersection(kinds)
    ]
    scoped_library = Library.of(
        library.spark, **{name: library.table(name) for name in affected_tables}
    )
    is_allowed_kind = coalesce(col("kind").isin(list(kinds)), lit(False))
    (deleted_keys, unlinked_books, loan_deletes_by_book), last_ids = run_concurrently(
        library.spark,
        lambda: _cascade_deletes(
            scoped_library, requests.filter(is_allowed_kind), affected_tables
        ),
        lambda: library.last_ids(*affected_tables),
    )

    edits = {
        name: Merge([TABLES[name].key], removed=deleted_keys[name])
        for name in affected_tables
    }
    if "borrowings" in affected_tables:
        parents = [
            loan_deletes_by_book.select("book_id"),
            deleted_keys["readers"].select("reader_id"),
        ]
        edits["borrowings"] = CascadeDelete(
            ["borrowing_id"], removed=deleted_keys["borrowings"], parents=parents
        )
    if "genre" in kinds:
        updated_books = unlinked_books.filter(isnull("seq")).withColumn(
            "genre_id", lit(None).cast("bigint")
        )
        edits["books"] = Merge(
            ["book_id"], updated_books.select(BOOKS.columns), deleted_keys["books"]
        )

    removed = union_by_name(
        deleted_keys[name].select(
            lit(name).alias("table_name"), col(TABLES[name].key).alias("row_id"), "seq"
        )
        for name in affected_tables
    )
    table_name = col("table_name")
    count_exprs = {
        "books_removed": count_if(table_name == "books"),
        "books_unlinked": count_if(table_name.isNull()),
        "loans_removed": count_if(table_name == "borrowings"),
    }
    affected_counts = (
        union_by_name([removed, unlinked_books.select(col("by_genre").alias("seq"))])
        .groupBy("seq")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    status = (
        when(~is_allowed_kind, "bad_kind")
        .when(isnull("books_removed"), "not_found")
        .otherwise("ok")
    )
    outcomes = (
        deduplicate_requests(requests.select("seq", "kind"))
        .join(affected_counts, "seq", "left")
        .select(
            "seq",
            "kind",
            status.alias("status"),
            *(null_to_zero(name) for name in count_exprs)
        )
    )
    return Removal(library, outcomes, edits, last_ids, removed=removed)


def _cascade_deletes(
    library: Library, requests: DataFrame, affected_tables: Collection[str]
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Propagate delete requests from parent to child tables through their foreign keys.

    Returns:
        The deleted keys per table, each with the ``seq`` of the request that deletes it; the books
        whose genre is set to null; and the ids of the books whose loans are deleted.
    """

    def get_earliest_requests(kind: str, seq_col: str) -> DataFrame:
        grouped = requests.filter(col("kind") == kind).groupBy(TARGET_KEYS[kind])
        return grouped.agg(F.min("seq").alias(seq_col))

    def materialize_if_affected(name: str, rows: DataFrame) -> DataFrame:
        return materialize(rows) if name in affected_tables else rows

    def find_direct_deletes(name: str) -> DataFrame:
        (kind,) = REMOVAL_KINDS_BY_TABLE[name]
        return materialize_if_affected(
            name,
            library.keys(name).join(
                get_earliest_requests(kind, "seq"), TARGET_KEYS[kind]
            ),
        )

    deleted_keys = for_each(
        library.spark, ("authors", "genres", "readers"), find_direct_deletes
    )

    books = lookup_join(
        library.books, get_earliest_requests("book", "by_book"), "book_id"
    )
    books = lookup_join(
        books,
        deleted_keys["authors"].withColumnRenamed("seq", "by_author"),
        "author_id",
    )
    books = lookup_join(
        books, deleted_keys["genres"].withColumnRenamed("seq", "by_genre"), "genre_id"
    )
    books = books.withColumn("seq", least("by_book", "by_author"))
    books = materialize_if_affected(
        "books", books.filter(isnotnull("seq") | isnotnull("by_genre"))
    )
    deleted_keys["books"] = books.filter(isnotnull("seq")).select("book_id", "seq")
    unlinked_books = books.filter(col("by_genre") == least("by_genre", "seq"))

    loan_delete_events = union_by_name(
        [deleted_keys["books"], get_earliest_requests("book_loans", "seq")]
    )
    loan_deletes_by_book = loan_delete_events.groupBy("book_id").agg(
        F.min("seq").alias("by_book")
    )
    loans = lookup_join(library.borrowings, loan_deletes_by_book, "book_id")
    loans = lookup_join(
        loans,
        deleted_keys["readers"].withColumnRenamed("seq", "by_reader"),
        "reader_id",
    )
    loans = loans.select("borrowing_id", least("by_book", "by_reader").alias("seq"))
    deleted_keys["borrowings"] = materialize_if_affected(
        "borrowings", loans.filter(isnotnull("seq"))
    )
    return deleted_keys, unlinked_books, loan_deletes_by_book
