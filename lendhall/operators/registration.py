"""Reader registration."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendhall.functions.requests import is_accepted
from lendhall.functions.text import truncate_to_limits
from lendhall.library import Change, Library
from lendhall.operators.screening import append_rows
from lendhall.plans.frames import deduplicate_requests
from lendhall.schema import READERS


def add_readers(
    library: Library, requests: DataFrame, run_date: date | None = None
) -> Change:
    """Register readers in ``seq`` order, using the run date as the registration date.

    A request is rejected as ``too_long`` if it exceeds a length limit, as ``not_null`` if it has no
    name, or as ``unique`` if its email exactly matches that of a stored or previously accepted
    reader. Null emails never count as duplicates, but empty strings do.
    """
    return append_rows(library, READERS, deduplicate_requests(requests), run_date)


def registration_results(outcomes: DataFrame) -> DataFrame:
    """Return each request's status and the stored reader columns, which are null if rejected."""
    reader_columns = (
        when(is_accepted(), col(column)).alias(column) for column in READERS.columns
    )
    return outcomes.withColumns(truncate_to_limits(READERS.limits)).select(
        "seq", "status", *reader_columns
    )
