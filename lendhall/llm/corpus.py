"""Corpus table schemas and helpers for reading, deduplicating and filtering documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct, to_json

from lendhall.llm.tasks import settle

SCHEMAS = {
    "conversations": "conv_id bigint, turn int, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one row per id, for operators whose results reference rows by id.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the
    first when ordered by the ``by`` columns is kept, with ties broken by the remaining columns.
    The check for duplicates reads only the id column.
    """
    df = df.filter(isnotnull(id_col)).withColumn(id_col, col(id_col).cast("bigint"))
    if df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    min_row = min_by(struct("*"), struct(*by, to_json(struct("*"))))
    return settle(df.groupBy(id_col).agg(min_row.alias("row")).select("row.*"))


def filter_kept_documents(documents: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those whose ``kept`` is false, preserving all columns."""
    dropped_ids = settle(filter_results.filter(~col("kept")).select("doc_id"))
    return (
        deduplicate_by_id(documents)
        .join(dropped_ids, "doc_id", "left_anti")
        .select(quoted_column_names(documents))
    )


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
