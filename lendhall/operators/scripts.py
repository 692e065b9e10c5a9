"""Export a library as INSERT statements for an empty database with auto-increment keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    shiftright,
    when,
)

from lendhall.library import Library
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import with_running_aggregate
from lendhall.plans.parallel import for_each
from lendhall.plans.scratch import materialize
from lendhall.schema import DATE, TABLES, TEXT, Table


@dataclass(frozen=True)
class Export:
    """Exported rows (``table_name``, ``row_id``, ``new_id``, ``values_text``) and per-table row counts."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def lines(self, name: str, statement_rows: int) -> DataFrame:
        """Return a table's INSERT script in order, one row per line. No statement spans partitions."""
        if statement_rows < 1:
            raise ValueError("a statement needs at least one row")
        new_id = col("new_id")
        columns = ", ".join(TABLES[name].columns[1:])
        is_first = (new_id - 1) % statement_rows == 0
        is_last = (new_id % statement_rows == 0) | (new_id == self.sizes[name])
        line = concat(
            when(is_first, f"INSERT INTO {name} ({columns}) VALUES\n").otherwise(""),
            "values_text",
            when(is_last, ";").otherwise(","),
        )
        return (
            self.rows.filter(col("table_name") == name)
            .repartitionByRange(expr(f"(new_id - 1) div {statement_rows}"))
            .sortWithinPartitions("new_id")
            .select(line.alias("line"))
        )


def renumber(library: Library) -> Export:
    """Assign each table sequential ids from 1 in primary key order and remap foreign keys to match.

    The library must have no orphaned rows.
    """

    def build_export_rows(table: Table) -> DataFrame:
        df = library.table(table.name)
        for foreign_key, parent_table in table.links.items():
            df = _remap_ids(df, foreign_key, id_bitmaps[parent_table], foreign_key)
        df = _remap_ids(df, table.key, id_bitmaps[table.name], "new_id")
        values = concat_ws(
            ", ", *(to_sql_literal(table, column) for column in table.columns[1:])
        )
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "new_id",
            concat(lit("("), values, lit(")")).alias("values_text"),
        )

    def get_row_count(name: str) -> int:
        return id_bitmaps[name].agg(F.max("_last")).first()[0] or 0

    id_bitmaps = for_each(
        library.spark, TABLES, lambda name: _build_id_bitmaps(library.keys(name))
    )
    return Export(
        union_by_name(map(build_export_rows, TABLES.values())),
        for_each(library.spark, TABLES, get_row_count),
    )


def _build_id_bitmaps(keys_df: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``_block`` of 64 ids.

    ``_used`` is a bitmap of the ids present in the block, and ``_last`` is the highest one's new id.

    Sequential ids share blocks, so Spark can still broadcast this table at sizes where one row
    per id would force a shuffle of the full rows. Sparse ids still take one row each.
    """
    [key] = keys_df.columns
    used_bitmap = expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS _used")
    bitmaps_df = keys_df.groupBy(shiftright(key, 6).alias("_block")).agg(used_bitmap)
    return materialize(
        with_running_aggregate(
            bitmaps_df, "_last", F.sum, bit_count("_used"), [], ["_block"]
        )
    )


def _remap_ids(
    df: DataFrame, id_column: str, bitmaps_df: DataFrame, name: str
) -> DataFrame:
    """Map each id in ``id_column`` to its new id and write it to column ``name``, preserving nulls."""
    higher_id_count = expr(f"bit_count(_used & shiftleft(-2L, int({id_column} & 63)))")
    joined_df = lookup_join(
        df.withColumn("_block", shiftright(id_column, 6)), bitmaps_df, "_block"
    )
    return joined_df.withColumn(name, col("_last") - higher_id_count).drop(
        *bitmaps_df.columns
    )


def to_sql_literal(table: Table, column: str) -> Column:
    """Format a column's value as a standard SQL literal, in which only single quotes need escaping."""
    literal = col(column).cast("string")
    if table.schema[column].dataType in (TEXT, DATE):
        literal = concat(lit("'"), replace(literal, lit("'"), lit("''")), lit("'"))
    return coalesce(literal, lit("NULL"))
