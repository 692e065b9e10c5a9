"""Column expressions for loan status and duration."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, when


def is_open() -> Column:
    """Return whether ``returned`` is false, regardless of the loan's dates. Null is not open."""
    return col("returned") == lit(False)


def loan_days() -> Column:
    """Return a closed loan's duration in days, or null if its dates are missing or out of order."""
    days = datediff("return_date", "borrow_date")
    return when(col("returned") & (days >= 0), days)
