"""Helpers for constructing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``; missing columns are null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), non_null_dfs
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``seq``, since feeds have at-least-once delivery."""
    return requests.dropDuplicates(["seq"])
