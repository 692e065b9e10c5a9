"""Process checkout-only and return-only request batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from lendhall.functions.dates import run_date_or_today
from lendhall.functions.loans import is_open
from lendhall.functions.requests import is_accepted
from lendhall.library import Append, Change, Library, Merge
from lendhall.operators.screening import column_default
from lendhall.plans.frames import conform_to_schema, deduplicate_requests, union_by_name
from lendhall.plans.joins import lookup_join, mark, prefilter_by_keys
from lendhall.plans.ordering import assign_ids
from lendhall.plans.scratch import materialize
from lendhall.schema import BORROWINGS

_MIN_SEQ = -(2**63)


def check_book_and_reader(
    library: Library,
    checkouts: DataFrame,
    new_books: DataFrame | None = None,
    new_readers: DataFrame | None = None,
) -> DataFrame:
    """Add a ``refusal`` column: ``book_not_found``, ``reader_not_found`` or null, in that order.

    ``new_books`` and ``new_readers`` contain ids that are not stored yet, each with the ``seq``
    from which it is valid.
    """
    fk_checks = {
        "book_not_found": ("book_id", library.books, new_books),
        "reader_not_found": ("reader_id", library.readers, new_readers),
    }
    checked, rejection_reasons = checkouts, []
    for reason, (key, stored_rows, new_rows) in fk_checks.items():
        valid_from_col = f"_since_{key}"
        known_keys = stored_rows.select(key, lit(_MIN_SEQ).alias(valid_from_col))
        known_keys = prefilter_by_keys(known_keys, checkouts, key)
        if new_rows is not None:
            known_keys = union_by_name(
                [known_keys, new_rows.select(key, col("seq").alias(valid_from_col))]
            )
        checked = lookup_join(checked, known_keys, key)
        rejection_reasons.append(
            when(isnull(valid_from_col) | (col(valid_from_col) > col("seq")), reason)
        )
    return checked.select(
        *checkouts.columns, coalesce(*rejection_reasons).alias("refusal")
    )


def validate_checkouts(library: Library, requests: DataFrame) -> DataFrame:
    """Compute the ``status`` of each checkout request (``seq``, ``book_id``, ``reader_id``).

    The book is checked first, then the reader, then availability. For a copy with no open loan, the
    earliest valid request is accepted. All other valid requests are ``already_on_loan``.
    """
    checked = check_book_and_reader(
        library, deduplicate_requests(requests.select("seq", "book_id", "reader_id"))
    )
    on_loan = prefilter_by_keys(
        library.borrowings.filter(is_open()).select("book_id"), requests, "book_id"
    )
    accepted = (
        checked.filter(isnull("refusal"))
        .groupBy("book_id")
        .agg(F.min("seq").alias("seq"))
        .join(on_loan.distinct(), "book_id", "left_anti")
    )
    status = coalesce("refusal", when(col("won"), "ok").otherwise("already_on_loan"))
    flagged = mark(checked, accepted.select("seq"), "won")
    return flagged.select("seq", "book_id", "reader_id", status.alias("status"))


def checkout_books(
    library: Library, requests: DataFrame, run_date: date | None = None
) -> Change:
    """Open a loan on the run date for each request that passes validation."""
    outcomes, last_ids = assign_ids(
        validate_checkouts(library, requests),
        "borrowing_id",
        when(is_accepted(), "borrowings"),
        library.last_ids("borrowings"),
    )
    defaults = {
        column: column_default(BORROWINGS, column, run_date)
        for column in BORROWINGS.defaults
    }
    loans = conform_to_schema(
        outcomes.filter(is_accepted()).withColumns(defaults), BORROWINGS.schema
    )
    return Change(library, outcomes, {"borrowings": Append(loans)}, last_ids)


def return_loans(
    library: Library, requests: DataFrame, run_date: date | None = None
) -> Change:
    """Close the open loans referenced by ``requests`` (``seq``, ``borrowing_id``) on the run date.

    The first request for an open loan is ``ok``. Others are ``not_open`` or ``loan_not_found``, so
    a duplicate return keeps the original date. The outcomes show each loan's state after the batch.
    """
    requests = requests.select("seq", "borrowing_id")
    first_requests = requests.groupBy("borrowing_id").agg(
        F.min("seq").alias("closed_at")
    )
    loans = prefilter_by_keys(library.borrowings, requests, "borrowing_id")
    matched_loans = loans.join(first_requests, "borrowing_id").withColumns(
        {
            "closed_at": when(is_open(), col("closed_at")),
            "return_date": when(is_open(), run_date_or_today(run_date)).otherwise(
                col("return_date")
            ),
            "returned": when(is_open(), True).otherwise(col("returned")),
        }
    )
    matched_loans = materialize(matched_loans.withColumn("is_stored", lit(True)))
    status = (
        when(col("seq") == col("closed_at"), "ok")
        .when(col("is_stored"), "not_open")
        .otherwise("loan_not_found")
    )
    outcomes = lookup_join(
        deduplicate_requests(requests), matched_loans, "borrowing_id"
    ).select("seq", "borrowing_id", status.alias("status"), "returned", "return_date")
    closed_loans = matched_loans.filter(isnotnull("closed_at")).select(
        BORROWINGS.columns
    )
    return Change(
        library, outcomes, {"borrowings": Merge(["borrowing_id"], closed_loans)}
    )
