"""Readers for plain folders that contain one ``NAME.parquet`` per table or feed."""

from pyspark.sql import DataFrame, SparkSession

from lendhall.plans.frames import empty
from lendhall.schema import FEEDS, TABLES


def read_table(
    spark: SparkSession, folder: str | None, name: str, prefix: str = ""
) -> DataFrame:
    """Read ``{prefix}{name}.parquet`` with its declared schema; empty if ``folder`` is None."""
    schema = TABLES[name].schema
    if folder is None:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(f"{folder}/{prefix}{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a recorded request feed with its declared schema, without deduplicating it."""
    return spark.read.schema(FEEDS[name]).parquet(f"{folder}/{name}.parquet")
