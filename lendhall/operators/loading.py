"""Bulk load a library from full table files or from load script rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from lendhall.functions.dates import parse_iso_date
from lendhall.functions.requests import is_accepted
from lendhall.library import Append, Change, Library
from lendhall.operators.screening import (
    get_accepted_rows,
    append_rows,
    column_default,
    validate_rows,
)
from lendhall.plans.frames import union_by_name
from lendhall.plans.ordering import assign_ids
from lendhall.plans.parallel import for_each, run_concurrently
from lendhall.plans.scratch import materialize
from lendhall.schema import DATE, FEEDS, TABLES, Table

# Foreign keys only reference earlier stages, so the tables within a stage can load in parallel.
LOAD_STAGES = (("authors", "genres", "readers"), ("books",), ("borrowings",))


@dataclass(frozen=True)
class LoadResult:
    """A library that satisfies all constraints, and each table's rejected rows with their status."""

    library: Library
    rejected: Mapping[str, DataFrame]


def load_library(source: Library) -> LoadResult:
    """Load the tables of ``source`` into an empty library, preserving their ids.

    Parent tables are validated before child tables, so a rejection cascades to the rows that
    reference the rejected row. Keys must be unique within each source table. The source's last ids
    are preserved so that a rejected row can be fixed and reloaded with its original id.
    """

    def validate_table(library: Library, name: str) -> DataFrame:
        table = TABLES[name]
        return materialize(validate_rows(library, table, source.table(name), table.key))

    library = Library.of(source.spark).edited({}, source.last_ids(*TABLES))
    rejected = {}
    for stage in LOAD_STAGES:
        for name, rows in for_each(
            source.spark, stage, partial(validate_table, library)
        ).items():
            library = library.edited(
                {name: Append(get_accepted_rows(TABLES[name], rows))}, {}
            )
            rejected[name] = rows.filter(~is_accepted())
    return LoadResult(library, rejected)


def _is_column_provided(column: str) -> Column:
    return array_contains("given_columns", column)


def _script_value(table: Table, column: str, run_date: date | None) -> Column:
    """Return the column's typed value if the script row provides it, otherwise its default."""
    is_date = table.schema[column].dataType == DATE
    value = parse_iso_date(col(column)) if is_date else col(column)
    return when(_is_column_provided(column), value).otherwise(
        column_default(table, column, run_date)
    )


def _parse_script_rows(
    script_rows: DataFrame, table: Table, run_date: date | None
) -> DataFrame:
    """Parse one table's script rows into its column types, keeping any tag columns."""
    has_invalid_date = lit(False)
    for column in (field.name for field in table.schema if field.dataType == DATE):
        has_invalid_date |= (
            _is_column_provided(column)
            & isnotnull(column)
            & isnull(parse_iso_date(col(column)))
        )
    return script_rows.filter(col("table_name") == table.name).select(
        "seq",
        *(
            _script_value(table, column, run_date).alias(column)
            for column in table.columns[1:]
        ),
        when(has_invalid_date, "malformed").alias("status"),
        *_get_tag_columns(script_rows),
    )


def _get_tag_columns(script_rows: DataFrame) -> list[str]:
    """Return the names of the extra columns that the caller added to the script rows."""
    return [
        name for name in script_rows.columns if name not in FEEDS["import_rows"].names
    ]


def apply_defaults(script_rows: DataFrame, run_date: date | None = None) -> DataFrame:
    """Resolve the columns that have defaults, for script rows whose table declares any.

    A column missing from ``given_columns`` gets its default regardless of the row's value. A
    provided column keeps its value, even if null. Invalid date strings become null.
    """
    tables = [table for table in TABLES.values() if table.defaults]
    target_table = col("table_name")
    return script_rows.filter(
        target_table.isin([table.name for table in tables])
    ).select(
        "seq",
        "table_name",
        *(
            when(
                target_table == table.name, _script_value(table, column, run_date)
            ).alias(column)
            for table in tables
            for column in table.defaults
        ),
    )


def number_script_rows(library: Library, script_rows: DataFrame) -> DataFrame:
    """Assign a ``row_id`` to each script row, assuming every row of its table is accepted."""
    known_table_rows = script_rows.filter(col("table_name").isin(list(TABLES))).select(
        "seq", "table_name"
    )
    numbered, _ = assign_ids(
        known_table_rows, "row_id", col("table_name"), library.last_ids(*TABLES)
    )
    return numbered


def bulk_load(
    library: Library, script_rows: DataFrame, run_date: date | None = None
) -> Change:
    """Append script rows to their target tables, applying new ids, defaults and all constraints.

    Parent tables load first, so a row may reference an id assigned in the same load. A row is
    ``malformed`` if its table is unknown or it contains an invalid date. Each outcome has ``seq``,
    ``table_name``, ``status``, ``row_id`` and any columns that the caller added. Outcomes for
    rejected rows also include the original input values.
    """
    spark, run_date = library.spark, run_date or date.today()

    # Validation and id assignment read their input several times, so parse the wide feed only once.
    def parse_table(name: str) -> DataFrame:
        return materialize(_parse_script_rows(script_rows, TABLES[name], run_date))

    parsed, last_ids = run_concurrently(
        spark,
        partial(for_each, spark, TABLES, parse_table),
        partial(library.last_ids, *TABLES),
    )

    def load_table(state: Library, name: str) -> Change:
        return append_rows(state, TABLES[name], parsed[name])

    table_outcomes, edits = [], {}
    for stage in LOAD_STAGES:
        state = library.edited(dict(edits), last_ids)
        for name, change in for_each(spark, stage, partial(load_table, state)).items():
            edits.update(change.edits)
            last_ids.update(change.last_ids)
            id_columns = [
                lit(name).alias("table_name"),
                col(TABLES[name].key).alias("row_id"),
            ]
            table_outcomes.append(
                change.outcomes.select(
                    "seq", "status", *id_columns, *_get_tag_columns(script_rows)
                )
            )

    validated = union_by_name(table_outcomes)
    is_known_table = coalesce(col("table_name").isin(list(TABLES)), lit(False))
    outcomes = [
        script_rows.filter(~is_known_table).withColumn("status", lit("malformed")),
        script_rows.join(
            validated.filter(~is_accepted()).select("seq", "status"), "seq"
        ),
        validated.filter(is_accepted()),
    ]
    return Change(library, union_by_name(outcomes), edits, last_ids)
