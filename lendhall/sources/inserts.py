"""Parse rows from ``INSERT INTO table (columns) VALUES (...), (...);`` without a database."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    exists,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substr,
    transform,
    when,
)

from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate
from lendhall.plans.scratch import materialize
from lendhall.schema import BIGINT, DATE, FEEDS, FLAG, INT, TABLES, TEXT
from lendhall.sources.clauses import read_clauses
from lendhall.sources.filesystem import HadoopPath

EXCERPT_LENGTH = 200

_NAME_PATTERN = r'(?:\w++|"\w++")'
_VALUE_PATTERN = r"(?i:(?:'[^']*+')++|[+-]?\d++|NULL|TRUE|FALSE)"
_HEADER_PATTERN = (
    rf"(?i)\A\s*+INSERT\s++INTO\s++(?:{_NAME_PATTERN}\.)?({_NAME_PATTERN})\s*+"
    rf"\(\s*+({_NAME_PATTERN}(?:\s*+,\s*+{_NAME_PATTERN})*+)\s*+\)\z"
)
_ROW_PATTERN = rf"(?i)\A\s*+(VALUES|,)\s*+\(\s*+{_VALUE_PATTERN}(?:\s*+,\s*+{_VALUE_PATTERN})*+\s*+\)\z"
_END_PATTERN = r"\A\s*+;\z"
_EMPTY_PATTERN = r"\A\s*+[;)]?\z"

# A row's type signature has one code per value: (n)ull, (i)nt, (l)ong, (b)oolean or other (t)ext.
# These patterns match the codes each column type accepts. Dates stay strings until they are loaded.
_COMPATIBLE_TYPE_PATTERNS = {
    INT: "[ni]",
    BIGINT: "[nil]",
    FLAG: "[nb]",
    TEXT: ".",
    DATE: ".",
}
_MAX_COLUMNS = max(len(table.columns) for table in TABLES.values())
_VALUE_FIELDS = FEEDS["import_rows"][3:]


@dataclass(frozen=True)
class ParsedScripts:
    """The result of parsing SQL load scripts.

    Attributes:
        rows: Rows from the valid statements, with the ``import_rows`` schema. ``seq`` is the
            1-based row number across all scripts.
        unreadable: One row per rejected statement: the ``file``, its ``statement`` number in that
            file, the ``reason``, and an ``excerpt`` of its first invalid clause, or else its header.
    """

    rows: DataFrame
    unreadable: DataFrame


def read_scripts(spark: SparkSession, paths: Sequence[str]) -> ParsedScripts:
    """Parse script files in the given order. A directory expands to its files, sorted by path.

    Supported literals are quoted strings, integers, NULL, TRUE and FALSE. Values are not trimmed,
    defaulted or validated against table constraints. As in a database, each statement is accepted
    or rejected atomically. Rejection reasons are ``not_an_insert``; ``malformed``; ``unfinished``
    (the file ends before the semicolon); ``unknown_table``; ``bad_columns`` (an unknown, duplicate
    or primary key column); and ``bad_values`` (a row's values do not match the columns in number or
    type). An unterminated quote invalidates the rest of its file but does not affect other files.
    """
    files = [file for path in paths for file in HadoopPath(spark, path).data_files()]
    clauses = materialize(_classify_clauses(read_clauses(spark, files)))
    statement_keys = ["script", "statement"]
    accepted_row_count = when(isnull("reason"), col("rows"))
    with_totals = with_running_aggregate(
        _summarize_statements(clauses),
        "rows_so_far",
        F.sum,
        accepted_row_count,
        [],
        statement_keys,
    )
    statements = materialize(with_totals)

    seq_offset = (col("rows_so_far") - col("rows") - col("head_clause")).alias("shift")
    valid_statements = statements.filter(isnull("reason")).select(
        *statement_keys, "table_name", "columns", seq_offset
    )
    rows = lookup_join(
        clauses.filter(isnotnull("values")), valid_statements, statement_keys, "inner"
    ).select(
        (col("clause") + col("shift")).alias("seq"),
        "table_name",
        col("columns").alias("given_columns"),
        *(
            _column_value(field.name).cast(field.dataType).alias(field.name)
            for field in _VALUE_FIELDS
        ),
    )
    rejected_statements = statements.filter(isnotnull("reason")).select(
        get(lit(files).cast("array<string>"), "script").alias("file"),
        (col("statement") + 1).alias("statement"),
        "reason",
        "excerpt",
    )
    return ParsedScripts(rows, rejected_statements)


def explode_script_values(script_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per supplied value, with ``row_no``, table, column and ``value_text``."""
    map_args = chain.from_iterable(
        (lit(f.name), col(f.name).cast(TEXT)) for f in _VALUE_FIELDS
    )
    return script_rows.select(
        col("seq").alias("row_no"),
        "table_name",
        create_map(*map_args).alias("texts"),
        explode("given_columns").alias("column_name"),
    ).selectExpr(
        "row_no", "table_name", "column_name", "texts[column_name] AS value_text"
    )


def _column_value(column: str) -> Column:
    return get("values", array_position("columns", column).cast("int") - 1)


def _classify_clauses(clauses: DataFrame) -> DataFrame:
    """Parse each row clause into ``lead`` and ``values``. Only other clauses keep their full text."""

    def parse_literal(value: Column) -> Column:
        content = substr(value, lit(2), length(value) - 2)
        unquoted = when(value.startswith("'"), replace(content, lit("''"), lit("'")))
        return unquoted.otherwise(nullif(lower(value), lit("null")))

    is_row, text = col("lead") != "", col("text")
    values = transform(regexp_extract_all(text, lit(_VALUE_PATTERN), 0), parse_literal)
    return clauses.withColumn(
        "lead", regexp_extract(text, _ROW_PATTERN, 1)
    ).withColumns(
        {
            "values": when(is_row, values),
            "text": when(is_row, col("lead")).otherwise(text),
        }
    )


def _type_signature(values: Column) -> Column:
    def infer_type_code(value: Column) -> Column:
        number = when(value.rlike(r"\A[+-]?\d++\z"), value.try_cast(BIGINT))
        return (
            when(isnull(value), "n")
            .when(number.between(-(2**31), 2**31 - 1), "i")
            .when(isnotnull(number), "l")
            .when(value.isin("true", "false"), "b")
            .otherwise("t")
        )

    return array_join(transform(F.slice(values, 1, _MAX_COLUMNS), infer_type_code), "")


def _summarize_statements(clauses: DataFrame) -> DataFrame:
    """Return each statement's table, columns, number of ``rows`` and any rejection ``reason``.

    All aggregates have bounded size, so statements can be arbitrarily long.
    """
    text, lead = col("text"), col("lead")
    is_valid = coalesce(
        (lead != "") | text.rlike(_HEADER_PATTERN) | text.rlike(_END_PATTERN),
        lit(False),
    )
    excerpt = left(regexp_replace(text, r"\A\s++", ""), lit(EXCERPT_LENGTH))
    aggregated = clauses.groupBy("script", "statement").agg(
        count("*").alias("clauses"),
        count("values").alias("rows"),
        F.min("clause").alias("head_clause"),
        min_by(text, "clause").alias("head"),
        count_if(lead == ",").alias("later_rows"),
        F.min(when(~lead.isin("", ","), col("clause"))).alias("first_row"),
        bool_or(text.endswith(";")).alias("is_finished"),
        count_if(~is_valid).alias("faults"),
        min_by(excerpt, struct(is_valid, "clause")).alias("excerpt"),
        collect_set(_type_signature(col("values"))).alias("shapes"),
    )
    table_name, column_list = (
        lower(
            regexp_replace(regexp_extract("head", _HEADER_PATTERN, group), r'[\s"]', "")
        )
        for group in (1, 2)
    )
    is_blank = (col("clauses") == 1) & col("head").rlike(_EMPTY_PATTERN)
    statements = aggregated.filter(~coalesce(is_blank, lit(False))).withColumns(
        {"table_name": table_name, "columns": split(column_list, ",")}
    )
    return statements.select(
        *(
            "script",
            "statement",
            "head_clause",
            "rows",
            "table_name",
            "columns",
            "excerpt",
        ),
        _rejection_reason().alias("reason"),
    )


def _rejection_reason() -> Column:
    patterns_by_column = create_map(
        *(
            lit(text)
            for table in TABLES.values()
            for field in table.schema[1:]
            for text in (
                f"{table.name}.{field.name}",
                _COMPATIBLE_TYPE_PATTERNS[field.dataType],
            )
        )
    )
    type_patterns = transform(
        "columns", lambda name: patterns_by_column[concat_ws(".", "table_name", name)]
    )
    signature_pattern = concat(lit("^"), array_join(type_patterns, ""), lit("$"))
    is_well_formed = expr(
        "faults = 0 AND clauses = rows + 2"
        " AND first_row <=> head_clause + 1 AND later_rows = rows - 1"
    )
    has_duplicate_columns = array_distinct("columns") != col("columns")
    return (
        when(~coalesce("head", lit("")).rlike(r"(?i)\A\s*+INSERT\b"), "not_an_insert")
        .when(~col("is_finished"), "unfinished")
        .when(~is_well_formed, "malformed")
        .when(~col("table_name").isin(*TABLES), "unknown_table")
        .when(exists(type_patterns, isnull) | has_duplicate_columns, "bad_columns")
        .when(
            ~forall("shapes", lambda signature: rlike(signature, signature_pattern)),
            "bad_values",
        )
    )
