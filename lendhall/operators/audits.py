"""Data quality checks for schema constraints and loan consistency.

The four constraint checks return ``table_name``, ``column_name``, ``rule`` and ``row_id``, the
primary key of the violating row. A valid library produces no rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from lendhall.functions.loans import is_open
from lendhall.functions.text import too_long
from lendhall.library import Library
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import fits_broadcast, lookup_join, mark
from lendhall.plans.scratch import materialize
from lendhall.schema import TABLES, Table


def _find_failed_checks(
    df: DataFrame, conditions: Mapping[str, Column], name: str
) -> DataFrame:
    """Return one row per input row and true condition, labelled in column ``name``, in one scan."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    failed_rows = df.filter(
        coalesce(*(when(condition, True) for condition in conditions.values()))
    )
    return failed_rows.withColumn(name, explode(labels)).filter(isnotnull(name))


def _format_violations(
    df: DataFrame, table: Table, column: Column, rule: str
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        column.alias("column_name"),
        lit(rule).alias("rule"),
        col(table.key).alias("row_id"),
    )


def _audit_columns(
    library: Library, table: Table, rule: str, conditions: Mapping[str, Column]
) -> DataFrame:
    failures = _find_failed_checks(library.table(table.name), conditions, "column_name")
    return _format_violations(failures, table, col("column_name"), rule)


def check_not_null(library: Library) -> DataFrame:
    """Find nulls in primary keys and required columns. An empty string is not null."""
    return union_by_name(
        _audit_columns(
            library,
            table,
            "not_null",
            {c: isnull(c) for c in (table.key, *table.required)},
        )
        for table in TABLES.values()
    )


def check_lengths(library: Library) -> DataFrame:
    """Find strings that exceed their column's length limit, ignoring trailing spaces."""
    return union_by_name(
        _audit_columns(
            library,
            table,
            "too_long",
            {c: too_long({c: n}) for c, n in table.limits.items()},
        )
        for table in TABLES.values()
        if table.limits
    )


def check_unique(library: Library) -> DataFrame:
    """Find all rows with a duplicate primary key or unique value. Nulls are never duplicates."""

    def find_duplicates(table: Table, column: str) -> DataFrame:
        df = library.table(table.name)
        duplicate_values = (
            df.groupBy(column).count().filter(col("count") > 1).select(column)
        )
        duplicate_rows = lookup_join(df, duplicate_values, column, "left_semi")
        return _format_violations(duplicate_rows, table, lit(column), "unique")

    return union_by_name(
        find_duplicates(table, column)
        for table in TABLES.values()
        for column in (table.key, table.unique)
        if column
    )


def check_foreign_keys(library: Library) -> DataFrame:
    """Find foreign keys with no matching parent row. A null foreign key is valid.

    When the parent table is too large to broadcast, only the distinct foreign key values are
    shuffled. The few unmatched values are then used to filter a second scan.
    """

    def find_orphans(table: Table, foreign_key: str) -> DataFrame:
        child_rows = library.table(table.name).filter(isnotnull(foreign_key))
        parent_keys = library.keys(table.links[foreign_key])
        if fits_broadcast(parent_keys):
            orphans = lookup_join(child_rows, parent_keys, foreign_key, "left_anti")
        else:
            # Spark would push an anti-join below the distinct and end up shuffling every row.
            flagged_keys = mark(
                child_rows.select(foreign_key).distinct(), parent_keys, "is_stored"
            )
            missing_keys = materialize(
                flagged_keys.filter("NOT is_stored").select(foreign_key)
            )
            orphans = lookup_join(child_rows, missing_keys, foreign_key, "left_semi")
        return _format_violations(orphans, table, lit(foreign_key), "foreign_key")

    return union_by_name(
        find_orphans(table, fk) for table in TABLES.values() for fk in table.links
    )


def check_rules(library: Library) -> DataFrame:
    """Return all schema constraint violations."""
    checks = (check_not_null, check_lengths, check_unique, check_foreign_keys)
    return union_by_name(check(library) for check in checks)


def check_double_lending(library: Library) -> DataFrame:
    """Find loans that started while the same copy was still out on an earlier loan.

    A book's loans are ordered by date, then id. An open loan overlaps all later loans, and a closed
    loan overlaps those that start before its return date. ``behind_open_loan`` indicates whether
    any of the earlier overlapping loans is open.

    Loans are first aggregated to one row per book and day, so each window partition is bounded by
    the number of days, regardless of how many loans the book has.
    """
    day_keys = ["book_id", "borrow_date"]
    loan_id = col("borrowing_id")
    loans = library.borrowings.filter(isnotnull("book_id") & isnotnull("borrow_date"))
    out_until = when(col("returned"), col("return_date"))
    daily_loans = loans.groupBy(day_keys).agg(
        F.max(out_until).alias("out_until"),
        F.min(when(is_open(), loan_id)).alias("first_open"),
        F.min(when(out_until > col("borrow_date"), loan_id)).alias("first_overnight"),
        F.max(loan_id).alias("last_loan"),
    )
    prior_days_window = (
        Window.partitionBy("book_id")
        .orderBy("borrow_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_loans = daily_loans.withColumns(
        {
            "open_before": count("first_open").over(prior_days_window) > 0,
            "out_before": F.max("out_until").over(prior_days_window)
            > col("borrow_date"),
        }
    )

    def follows_open_loan(id_col: Column) -> Column:
        return coalesce(col("open_before") | (col("first_open") < id_col), lit(False))

    def has_overlap(id_col: Column) -> Column:
        return (
            follows_open_loan(id_col)
            | col("out_before")
            | (col("first_overnight") < id_col)
        )

    return (
        lookup_join(
            loans, daily_loans.filter(has_overlap(col("last_loan"))), day_keys, "inner"
        )
        .filter(has_overlap(loan_id))
        .select(
            "borrowing_id",
            *day_keys,
            follows_open_loan(loan_id).alias("behind_open_loan")
        )
    )


def check_loan_states(library: Library) -> DataFrame:
    """Find loan states that checkouts and returns cannot produce, one row per loan and ``problem``."""
    borrow_date = col("borrow_date")
    return_date = col("return_date")
    conditions = {
        "unknown_state": isnull("returned"),
        "no_borrow_date": borrow_date.isNull(),
        "open_with_date": is_open() & return_date.isNotNull(),
        "closed_without_date": col("returned") & return_date.isNull(),
        "returned_before_borrowed": return_date < borrow_date,
        "before_registration": borrow_date < col("registration_date"),
    }
    registrations = library.readers.select("reader_id", "registration_date")
    loans = lookup_join(library.borrowings, registrations, "reader_id")
    return _find_failed_checks(loans, conditions, "problem").select(
        "borrowing_id", "problem"
    )
