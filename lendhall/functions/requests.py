"""Predicates on request kind and status."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_checkout() -> Column:
    return col("kind") == "checkout"


def is_return() -> Column:
    return col("kind") == "return"


def is_accepted() -> Column:
    """Return whether the request or row was accepted."""
    return col("status") == "ok"
