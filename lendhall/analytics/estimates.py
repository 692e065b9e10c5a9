"""Metrics that tolerate approximation and can be computed from small, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
)

from lendhall.analytics.demand import count_loans_per_book, join_genre
from lendhall.functions.loans import loan_days
from lendhall.library import Library
from lendhall.plans.scratch import materialize

# 2**13 registers: about 4 KB per sketch and a standard error near 1%.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_monthly_reader_sketches(library: Library) -> DataFrame:
    """Return the exact loan count and a HyperLogLog sketch of readers per genre and month."""
    loans = library.borrowings.filter(isnotnull("borrow_date") & isnotnull("reader_id"))
    sketch = hll_sketch_agg("reader_id", SKETCH_BITS)
    return (
        join_genre(loans, library)
        .groupBy("genre_id", trunc("borrow_date", "month").alias("month"))
        .agg(count("*").alias("loans"), sketch.alias("sketch"))
    )


def estimate_active_readers(sketches: DataFrame) -> DataFrame:
    """Return loan counts and approximate distinct readers per genre by month, year and ``all``.

    Longer periods are unions of the monthly sketches, which avoids rescanning the loans.
    """
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        sketches.withColumn("period", explode(array(periods)))
        .groupBy("genre_id", "period")
        .agg(
            F.sum("loans").alias("loans"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("readers"),
        )
    )


def estimate_loan_duration_quantiles(library: Library) -> DataFrame:
    """Return the closed loan count and approximate p50, p90 and p99 loan duration per genre."""
    durations = library.borrowings.select("book_id", loan_days().alias("days")).dropna()
    quantiles = percentile_approx("days", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_genre(durations, library)
        .groupBy("genre_id")
        .agg(count("*").alias("loans"), quantiles.alias("quantiles"))
        .select(
            "genre_id",
            "loans",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def find_top_authors(library: Library, min_share: float = 0.001) -> DataFrame:
    """Return the authors who account for at least ``min_share`` of the loans with a known author.

    The counts are exact. Loans have to be aggregated per book to look up their authors anyway, and
    summing those counts costs little more than building a sketch.
    """
    author_totals = (
        count_loans_per_book(library)
        .groupBy("author_id")
        .agg(F.sum("loans").alias("loans"))
    )
    authors = materialize(
        library.authors.select("author_id", "name").join(author_totals, "author_id")
    )
    return authors.filter(
        col("loans") / authors.agg(F.sum("loans")).scalar() >= min_share
    )
