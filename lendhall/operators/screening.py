"""Apply column defaults and validate table constraints before rows are inserted."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, isnotnull, isnull, lit, when

from lendhall.functions.dates import run_date_or_today
from lendhall.functions.requests import is_accepted
from lendhall.functions.text import truncate_to_limits, too_long
from lendhall.library import Append, Change, Library
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import (
    fits_broadcast,
    lookup_join,
    mark,
    prefilter_by_keys,
    find_orphan_keys,
)
from lendhall.plans.ordering import assign_ids
from lendhall.schema import RUN_DATE, Table


def column_default(table: Table, column: str, run_date: date | None) -> Column:
    """Return the column's declared default, or null if it has none."""
    default = table.defaults.get(column)
    value = run_date_or_today(run_date) if default is RUN_DATE else lit(default)
    return value.cast(table.schema[column].dataType)


def validate_rows(
    library: Library, table: Table, rows: DataFrame, order_col: str
) -> DataFrame:
    """Add ``status``: the first constraint each row would violate in ``library``, or ``ok``.

    The checks run in the order ``too_long``, ``not_null``, ``foreign_key``, ``unique``, so a row
    that fails an earlier check does not reserve a unique value. Among rows that share a unique
    value, the one with the lowest ``order_col`` is accepted; ``order_col`` must itself be unique.
    An existing non-null status is preserved.
    """
    rejection_reasons = [col("status")] if "status" in rows.columns else []
    rejection_reasons.append(when(too_long(table.limits), "too_long"))
    rejection_reasons += [
        when(isnull(column), "not_null") for column in (order_col, *table.required)
    ]
    checked = rows
    for foreign_key, parent in table.links.items():
        parent_keys = library.keys(parent)
        flag_col = f"_marked_{foreign_key}"
        if fits_broadcast(parent_keys) or fits_broadcast(rows.select(foreign_key)):
            checked = mark(
                checked, prefilter_by_keys(parent_keys, rows, foreign_key), flag_col
            )
            is_orphan = isnotnull(foreign_key) & ~col(flag_col)
        else:
            checked = mark(checked, find_orphan_keys(rows, parent_keys), flag_col)
            is_orphan = col(flag_col)
        rejection_reasons.append(when(is_orphan, "foreign_key"))
    checked = checked.withColumn("status", coalesce(*rejection_reasons))

    unique_status = lit("ok")
    if table.unique:
        unique_value = truncate_to_limits(table.limits)[table.unique]
        checked = checked.withColumn("_claim", when(isnull("status"), unique_value))
        stored_values = library.table(table.name).select(
            col(table.unique).alias("_claim")
        )
        stored_values = prefilter_by_keys(
            stored_values, rows.select(unique_value.alias("_claim")), "_claim"
        )
        # Stored rows have a null order_col, so their values get a null _owner and cannot be reused.
        grouped_by_value = union_by_name(
            [checked.select("_claim", order_col), stored_values]
        ).groupBy("_claim")
        first_rows = grouped_by_value.agg(
            when(every(isnotnull(order_col)), F.min(order_col)).alias("_owner")
        )
        checked = lookup_join(checked, first_rows.filter(isnotnull("_owner")), "_claim")
        passes_unique_check = isnull("_claim") | (col(order_col) == col("_owner"))
        unique_status = when(passes_unique_check, "ok").otherwise("unique")
    input_columns = [column for column in rows.columns if column != "status"]
    return checked.select(
        *input_columns, coalesce("status", unique_status).alias("status")
    )


def get_accepted_rows(table: Table, validated: DataFrame) -> DataFrame:
    """Return the ``ok`` rows with only the table's columns and text truncated to its limits."""
    return (
        validated.filter(is_accepted())
        .withColumns(truncate_to_limits(table.limits))
        .select(table.columns)
    )


def append_rows(
    library: Library, table: Table, rows: DataFrame, run_date: date | None = None
) -> Change:
    """Append rows that have a unique ``seq`` and a subset of the table's columns.

    Columns missing from ``rows`` get their defaults, while explicit nulls stay null. Rows that pass
    :func:`validate_rows` get consecutive ids in ``seq`` order; rejected rows are not inserted and
    consume no id. The outcomes are the input rows with their defaults, status and id.
    """
    missing_columns = [
        column for column in table.columns[1:] if column not in rows.columns
    ]
    with_defaults = rows.withColumns(
        {c: column_default(table, c, run_date) for c in missing_columns}
    )
    outcomes, last_ids = assign_ids(
        validate_rows(library, table, with_defaults, "seq"),
        table.key,
        when(is_accepted(), table.name),
        library.last_ids(table.name),
    )
    return Change(
        library,
        outcomes,
        {table.name: Append(get_accepted_rows(table, outcomes))},
        last_ids,
    )
