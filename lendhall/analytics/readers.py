"""Reader account summaries, loan reminders and cohort retention.

Loans are aggregated before the join to readers, so an institutional reader with a large share of
all loans does not skew the join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    months_between,
    struct,
    trunc,
    try_divide,
    when,
)

from lendhall.functions.dates import run_date_or_today
from lendhall.functions.loans import is_open, loan_days
from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.plans.joins import lookup_join


def reader_accounts(library: Library) -> DataFrame:
    """Return each reader's loans, open loans, distinct books, mean loan duration and top genre.

    Loans are aggregated in stages (by book, then genre, then reader), which yields the distinct
    book count and the top genre from a single scan. Ties between genres go to the lowest id.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("loans", "open_loans", "days", "timed_loans")
    ]
    last_borrowed = F.max("last_borrowed").alias("last_borrowed")
    per_book = library.borrowings.groupBy("reader_id", "book_id").agg(
        count("*").alias("loans"),
        count_if(is_open()).alias("open_loans"),
        F.sum(loan_days()).alias("days"),
        count(loan_days()).alias("timed_loans"),
        F.max("borrow_date").alias("last_borrowed"),
    )
    per_genre = (
        lookup_join(per_book, library.books.select("book_id", "genre_id"), "book_id")
        .groupBy("reader_id", "genre_id")
        .agg(*sum_exprs, last_borrowed, count("book_id").alias("distinct_books"))
    )
    genre_sort_key = when(isnotnull("genre_id"), struct(-col("loans"), "genre_id"))
    per_reader = per_genre.groupBy("reader_id").agg(
        *sum_exprs,
        last_borrowed,
        F.sum("distinct_books").alias("distinct_books"),
        F.min(genre_sort_key)["genre_id"].alias("top_genre_id"),
    )
    return library.readers.join(per_reader, "reader_id", "left").select(
        "reader_id",
        "full_name",
        *(null_to_zero(name) for name in ("loans", "open_loans", "distinct_books")),
        "last_borrowed",
        try_divide("days", "timed_loans").alias("mean_days"),
        "top_genre_id",
    )


def open_loan_ages(
    library: Library, run_date: date | None = None, threshold_days: int = 30
) -> DataFrame:
    """Return readers with open loans older than ``threshold_days``, and each one's oldest loan."""
    age_days = datediff(run_date_or_today(run_date), "borrow_date")
    long_loans = library.borrowings.filter(is_open() & (age_days > threshold_days))
    per_reader = (
        lookup_join(
            long_loans, library.books.select("book_id", "title"), "book_id", "inner"
        )
        .groupBy("reader_id")
        .agg(
            count("*").alias("long_loans"),
            F.max(age_days).alias("oldest_days"),
            F.min(struct("borrow_date", "borrowing_id", "title")).alias("oldest"),
        )
    )
    return library.readers.join(per_reader, "reader_id").select(
        "reader_id",
        "full_name",
        "email",
        "long_loans",
        "oldest_days",
        col("oldest.borrowing_id").alias("oldest_borrowing_id"),
        col("oldest.title").alias("oldest_title"),
    )


def reader_retention(library: Library) -> DataFrame:
    """Return the share of each monthly registration cohort that borrowed in each month since."""
    reader_cohorts = library.readers.select(
        "reader_id", trunc("registration_date", "month").alias("cohort")
    )
    cohort_sizes = reader_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    loan_months = library.borrowings.select(
        "reader_id", trunc("borrow_date", "month").alias("month")
    )
    active_counts = (
        lookup_join(loan_months.distinct(), reader_cohorts, "reader_id", "inner")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_readers"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        "cohort",
        months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active_readers",
        (col("active_readers") / col("cohort_size")).alias("active_share"),
    )
