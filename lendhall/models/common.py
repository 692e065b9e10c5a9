"""Shared result type and feature expressions for the models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions and evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


def size_class() -> Column:
    """Bucket the page count into log-scale bins about 19% wide; null if it is not positive."""
    return floor(log2("pages") * 4).alias("size_class")
