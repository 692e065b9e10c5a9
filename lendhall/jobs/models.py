"""Model training and inference jobs.

Each job writes two tables to its output directory: the predictions, named after the job, and
``NAME_report``, which evaluates the model against a simple baseline or summarises its results.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendhall.jobs.common import log, publish
from lendhall.library import Library
from lendhall.models import forecast, genres, loan_length, recommendations, segments
from lendhall.models.common import ModelRun
from lendhall.plans.scratch import scratch_scope
from lendhall.sources.snapshots import open_library

DEFAULT_CUTOFF = date(2024, 6, 1)


def _run_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    model: Callable[[Library], ModelRun],
) -> DataFrame:
    with scratch_scope(spark):
        run = model(open_library(spark, data_dir))
        tables = {name: run.predictions, f"{name}_report": run.report}
        snapshot = publish(spark, output_dir, name, tables)
    if log.isEnabledFor(logging.INFO):
        for row in snapshot.read(f"{name}_report").collect():
            log.info("%s: %s", name, row.asDict())
    return snapshot.read(name)


def recommend_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    places: int = 10,
) -> DataFrame:
    """Recommend unread books to each reader, training on the loans before the cutoff."""
    model = partial(recommendations.recommend_books, cutoff=cutoff, places=places)
    return _run_model(spark, data_dir, output_dir, "recommend_books", model)


def predict_missing_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre for every book, so that books missing one can be listed in the catalogue."""
    return _run_model(
        spark, data_dir, output_dir, "predict_missing_genres", genres.predict_genres
    )


def predict_loan_length(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the duration in days of each loan starting on or after the cutoff."""
    model = partial(loan_length.predict_loan_length, cutoff=cutoff)
    return _run_model(spark, data_dir, output_dir, "predict_loan_length", model)


def reader_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Cluster readers into segments with similar genre distributions."""
    model = partial(segments.reader_segments, segments=count)
    return _run_model(spark, data_dir, output_dir, "reader_segments", model)


def forecast_genre_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2024, 11, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast daily loan counts per genre from the start date."""
    model = partial(forecast.forecast_genre_demand, start=start, days=days)
    return _run_model(spark, data_dir, output_dir, "forecast_genre_demand", model)
