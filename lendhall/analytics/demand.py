"""Demand analytics: top titles, circulation rollups, daily outstanding loans and idle copies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    when,
)

from lendhall.functions.loans import is_open, loan_days
from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.operators.reports import author_names, genre_names
from lendhall.plans.joins import lookup_join
from lendhall.plans.scratch import materialize
from lendhall.plans.sizing import repartition_by_keys, estimate_task_count


def join_genre(loans: DataFrame, library: Library) -> DataFrame:
    """Add ``genre_id`` to the loans, dropping those whose book or genre does not exist."""
    books = library.books.select("book_id", "genre_id")
    books_with_genre = lookup_join(
        books, library.keys("genres"), "genre_id", "left_semi"
    )
    return lookup_join(loans, books_with_genre, "book_id", "inner")


def count_loans_per_book(library: Library) -> DataFrame:
    """Return the books borrowed at least once, with their loan count in ``loans``."""
    loan_counts = library.borrowings.groupBy("book_id").agg(count("*").alias("loans"))
    return library.books.join(loan_counts, "book_id")


def top_titles_by_genre(library: Library, places: int = 10) -> DataFrame:
    """Return the most borrowed works per genre, summing loans across copies and keeping ties.

    Spark applies the rank limit in each task before the shuffle, so a genre's window only receives
    each task's top rows.
    """
    works = (
        count_loans_per_book(library)
        .filter(isnotnull("title"))
        .groupBy("genre_id", "author_id", "title")
        .agg(F.sum("loans").alias("loans"))
    )
    rank = F.rank().over(Window.partitionBy("genre_id").orderBy(desc("loans")))
    return (
        lookup_join(works, author_names(library), "author_id", "inner")
        .withColumn("place", rank)
        .filter(col("place") <= places)
        .join(genre_names(library), "genre_id")
        .select("genre_id", "genre", "author_id", "author", "title", "loans", "place")
    )


def circulation_rollup(library: Library) -> DataFrame:
    """Roll up loan counts and exact distinct readers by month, genre and author country.

    ``depth`` is the number of grouping columns for a row, which distinguishes a subtotal from a
    group with a null key. Every loan is counted at every depth.

    A single sort per reader and month flags the reader's first loan in each group. Counting those
    flags gives the distinct readers, so no task needs a hash table of every group's readers.
    """
    levels = ["month_start", "genre", "country"]
    books = lookup_join(library.books, genre_names(library), "genre_id")
    books = lookup_join(
        books, library.authors.select("author_id", "country"), "author_id"
    )
    loans = lookup_join(
        library.borrowings, books.select("book_id", "genre", "country"), "book_id"
    )
    loans = loans.withColumn("month_start", trunc("borrow_date", "month"))

    window = Window.partitionBy("reader_id", "month_start").orderBy("genre", "country")
    is_first = row_number().over(window) == 1
    first_loan_flags = {}
    for level in levels:
        is_first |= ~lag(level).over(window).eqNullSafe(col(level))
        first_loan_flags[f"new_in_{level}"] = isnotnull("reader_id") & is_first
    group_counts = (
        repartition_by_keys(
            loans, estimate_task_count(library.borrowings), "reader_id", "month_start"
        )
        .withColumns(first_loan_flags)
        .groupBy(levels)
        .agg(
            count("*").alias("loans"),
            count_if(is_open()).alias("open_loans"),
            *(count_if(name).alias(name) for name in first_loan_flags),
        )
    )
    total_readers = library.borrowings.agg(count_distinct("reader_id")).scalar()
    reader_count = coalesce(get("readers", col("depth") - 1), total_readers)
    return (
        group_counts.rollup(levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("loans").alias("loans"),
            F.sum("open_loans").alias("open_loans"),
            array(*map(F.sum, first_loan_flags)).alias("readers"),
        )
        .filter(col("loans") > 0)
        .select("depth", *levels, "loans", "open_loans", reader_count.alias("readers"))
    )


def daily_loans_out(library: Library) -> DataFrame:
    """Count checkouts, returns and end-of-day outstanding loans per genre and calendar day.

    Each loan is exploded into a checkout and a return event rather than one row per day. The running
    balance is then a window over each genre's days, so the date range bounds the partition size.
    """
    has_ended = isnotnull(loan_days())
    valid_loans = library.borrowings.filter(
        isnotnull("borrow_date") & (is_open() | has_ended)
    )
    event_dates = array("borrow_date", when(has_ended, col("return_date")))
    daily_counts = materialize(
        join_genre(valid_loans, library)
        .select("genre_id", posexplode(event_dates).alias("leg", "on_date"))
        .groupBy("genre_id", "on_date")
        .agg(
            count_if(col("leg") == 0).alias("lent"),
            count_if(col("leg") == 1).alias("came_back"),
        )
    )
    date_spine = daily_counts.filter(col("lent") > 0).agg(
        sequence(F.min("on_date"), F.max("on_date"))
    )
    # The genres table is one small file, so repartition it before exploding the date spine.
    num_partitions = int(library.spark.conf.get("spark.sql.shuffle.partitions"))
    genre_days = library.genres.repartition(num_partitions, "genre_id").withColumn(
        "days", date_spine.scalar()
    )
    running_window = Window.partitionBy("genre_id").orderBy("on_date")
    return (
        genre_days.select("genre_id", explode("days").alias("on_date"))
        .join(daily_counts, ["genre_id", "on_date"], "left")
        .fillna(0, ["lent", "came_back"])
        .withColumn(
            "still_out", F.sum(col("lent") - col("came_back")).over(running_window)
        )
    )


def idle_books(library: Library, since: date) -> DataFrame:
    """Return the copies that are not on loan and have not been borrowed on or after ``since``."""
    loan_stats = library.borrowings.groupBy("book_id").agg(
        count("*").alias("loans"),
        F.max("borrow_date").alias("last_borrowed"),
        count_if(is_open() | (col("borrow_date") >= lit(since))).alias("live_loans"),
    )
    return (
        library.books.join(loan_stats, "book_id", "left")
        .filter(null_to_zero("live_loans") == 0)
        .select("book_id", "title", null_to_zero("loans"), "last_borrowed")
    )
