"""Forecast daily loans per genre.

Each forecast is the genre's weekday rate multiplied by a seasonal factor. The seasonal factor
combines annual harmonics with a trend and is fitted to weekly totals across all genres, where the
signal-to-noise ratio is higher. A rate is the genre's loan count divided by its seasonal exposure,
both exponentially weighted towards recent days.

With a short history, annual seasonality is indistinguishable from trend. With fewer weeks of data,
the seasonal factor is therefore shrunk further towards 1 and the rates use a shorter half-life.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_distinct,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sin,
    try_divide,
)

from lendhall.analytics.demand import join_genre
from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.models.common import ModelRun
from lendhall.plans.scratch import materialize

DAYS_PER_YEAR = 365.25
HARMONICS = 2
# Clamp the trend this many years back, so a mistyped date in the distant past cannot distort it.
TREND_YEARS = 10
# Confidence in the seasonal fit grows smoothly with the weeks that have loans; 0.5 at this count.
SHRINKAGE_WEEKS = 45
# Half-lives in days of the recency weights, at full and zero confidence in the seasonal fit.
LONG_MEMORY, SHORT_MEMORY = 365, 28
# L2 penalty on each seasonal coefficient, expressed as an equivalent number of loans.
SEASONAL_RIDGE_PENALTY = 10.0
BASELINE_DAYS = 28


def forecast_genre_demand(library: Library, start: date, days: int = 28) -> ModelRun:
    """Forecast ``days`` days from ``start`` for every stored genre, using only earlier loans.

    The report compares the sum of squared errors against a baseline of each genre's recent mean.
    """
    day, loans = col("day"), col("loans")
    weekday = pmod(day, lit(7)).alias("weekday")
    demand = materialize(
        join_genre(library.borrowings.filter(isnotnull("borrow_date")), library)
        .groupBy("genre_id", datediff("borrow_date", lit(start)).alias("day"))
        .agg(count("*").alias("loans"))
    )
    history = demand.filter(day < 0)
    first_day, active_weeks = history.agg(
        F.min(day), count_distinct(floor(day / 7))
    ).first()
    confidence = 1 - 1 / (1 + (active_weeks / SHRINKAGE_WEEKS) ** 8)
    seasonality = exp(confidence * _fit_log_seasonality(history, first_day))
    weight = F.pow(
        lit(2.0), day / (SHORT_MEMORY * (LONG_MEMORY / SHORT_MEMORY) ** confidence)
    )

    operating_days = _get_operating_days(history).filter(day >= lit(first_day))
    exposure = operating_days.groupBy(weekday).agg(
        F.sum(weight * seasonality).alias("exposure")
    )
    rates = (
        history.groupBy("genre_id", weekday)
        .agg(F.sum(weight * loans).alias("weighted_loans"))
        .join(exposure, "weekday")
        .select(
            "genre_id",
            "weekday",
            try_divide("weighted_loans", "exposure").alias("rate"),
        )
    )
    horizon = explode(sequence(lit(0), lit(days - 1)))
    forecasts = (
        library.genres.select("genre_id", horizon.alias("day"))
        .withColumn("weekday", weekday)
        .join(rates, ["genre_id", "weekday"], "left")
        .join(demand, ["genre_id", "day"], "left")
        .select(
            "genre_id",
            date_add(lit(start), day).alias("on_date"),
            null_to_zero("loans").alias("actual_loans"),
            (null_to_zero("rate") * seasonality).alias("forecast_loans"),
        )
    )

    recent_by_genre = history.filter(day >= -BASELINE_DAYS).groupBy("genre_id")
    baseline = recent_by_genre.agg((F.sum(loans) / BASELINE_DAYS).alias("recent_mean"))
    report = forecasts.join(baseline, "genre_id", "left").agg(
        F.sum((col("actual_loans") - col("forecast_loans")) ** 2).alias("model_error"),
        F.sum((col("actual_loans") - null_to_zero("recent_mean")) ** 2).alias(
            "baseline_error"
        ),
    )
    return ModelRun(forecasts, report)


def _get_operating_days(history: DataFrame) -> DataFrame:
    """Return every ``day`` in four-week periods with loans; other periods count as closures."""
    periods = history.select((floor(col("day") / 28) * 28).alias("first")).distinct()
    return periods.select(explode(sequence("first", col("first") + 27)).alias("day"))


def _seasonal_features(day: Column) -> list[Column]:
    years = day / DAYS_PER_YEAR
    angles = [years * (2 * math.pi * harmonic) for harmonic in range(1, HARMONICS + 1)]
    return [greatest(years, lit(-TREND_YEARS)), *map(sin, angles), *map(cos, angles)]


def _fit_log_seasonality(history: DataFrame, first_day: int | None) -> Column:
    """Fit a ridge regression on full-week loan totals and return log seasonality by ``day``.

    Spark aggregates the normal equations, and the resulting small system is solved on the driver.
    """
    day = col("day")
    terms = _seasonal_features(col("day"))
    weekly_totals = (
        history.groupBy((floor(day / 7) * 7 + 3).alias("day"))
        .agg(F.sum("loans").alias("loans"))
        .filter(day - 3 >= lit(first_day))
        .withColumn("weight", col("loans") * F.pow(lit(2.0), day / LONG_MEMORY))
        .withColumn("values", array(*terms, lit(1.0), log("loans")))
    )
    gram_entries = (
        weekly_totals.select(
            "weight", "values", posexplode("values").alias("row", "left")
        )
        .select("*", posexplode("values").alias("column", "right"))
        .groupBy("row", "column")
        .agg(F.sum(col("weight") * col("left") * col("right")))
    )
    gram_matrix = np.zeros((len(terms) + 2, len(terms) + 2))
    for row, column, total in gram_entries.collect():
        gram_matrix[row, column] = total
    penalty = np.diag([SEASONAL_RIDGE_PENALTY] * len(terms) + [1e-9])
    coefficients = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
    )
    return sum(
        term * coefficient for term, coefficient in zip(terms, coefficients.tolist())
    )
