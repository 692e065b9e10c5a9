"""Numeric expressions for counts and exact means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, when


def null_to_zero(name: str) -> Column:
    """Replace nulls with 0, keeping the column name."""
    return coalesce(col(name), lit(0)).alias(name)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to one decimal; null if ``count`` is 0.

    Integer division keeps the result exact. A double or decimal quotient would be rounded twice.
    """
    total = total.cast("decimal(30,0)")
    tenths = call_function("div", F.abs(total) * 20 + count, nullif(count, lit(0)) * 2)
    signed_tenths = when(total < 0, -tenths).otherwise(tenths)
    return (signed_tenths.cast("decimal(20,0)") / 10).cast("decimal(10,1)")
