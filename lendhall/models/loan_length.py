"""Predict loan duration at checkout.

Log duration is modelled as the sum of book length, genre, month and reader effects. Each effect is
a DataFrame of regularized mean residuals, so the model scales to any number of readers, and unseen
values contribute zero. Averaging in log space approximates the median, which keeps the absolute
error low.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    isnotnull,
    lit,
    log1p,
    month,
    when,
)

from lendhall.functions.loans import loan_days
from lendhall.functions.numbers import null_to_zero
from lendhall.library import Library
from lendhall.models.common import ModelRun, size_class
from lendhall.plans.joins import lookup_join
from lendhall.plans.parallel import run_concurrently
from lendhall.plans.scratch import materialize

# Factors in fitting order, each with its shrinkage: the loan count at which an effect is halved.
FACTORS = {"size_class": 10.0, "genre_id": 200.0, "month": 200.0, "reader_id": 1.0}


def predict_loan_length(library: Library, cutoff: date) -> ModelRun:
    """Train on loans closed before ``cutoff`` and predict the duration of those made on or after it.

    The report compares the mean absolute error against a baseline of the median duration.
    """
    books = library.books.select("book_id", "genre_id", size_class())

    def add_features(df: DataFrame) -> DataFrame:
        return lookup_join(df, books, "book_id").withColumn(
            "month", month("borrow_date")
        )

    loans = library.borrowings.withColumn("actual_days", loan_days())
    closed_loans = loans.filter(
        isnotnull("actual_days") & (col("return_date") < lit(cutoff))
    )
    # The exact median needs only one counter per distinct duration.
    training, (intercept, median) = run_concurrently(
        library.spark,
        lambda: materialize(add_features(closed_loans).select("actual_days", *FACTORS)),
        lambda: closed_loans.agg(
            avg(log1p("actual_days")), F.median("actual_days")
        ).first(),
    )

    effects: dict[str, DataFrame] = {}

    def apply_effects(df: DataFrame) -> DataFrame:
        df = df.withColumn("fit", lit(intercept).cast("double"))
        for factor, effect in effects.items():
            df = lookup_join(df, effect, factor)
            df = df.withColumn("fit", col("fit") + null_to_zero("effect")).drop(
                "effect"
            )
        return df

    residual = log1p("actual_days") - col("fit")
    for factor, shrinkage in FACTORS.items():
        effect = (F.sum(residual) / (count("*") + shrinkage)).alias("effect")
        effects[factor] = materialize(
            apply_effects(training).groupBy(factor).agg(effect)
        )

    predicted_days = when(col("fit") < 0, 0.0).otherwise(expm1("fit"))
    test_loans = apply_effects(
        add_features(loans.filter(col("borrow_date") >= lit(cutoff)))
    )
    predictions = materialize(
        test_loans.select(
            "borrowing_id", "actual_days", predicted_days.alias("predicted_days")
        )
    )
    report = predictions.agg(
        count("actual_days").alias("scored_loans"),
        avg(F.abs(col("actual_days") - col("predicted_days"))).alias("model_error"),
        avg(F.abs(col("actual_days") - lit(median).cast("double"))).alias(
            "baseline_error"
        ),
    )
    return ModelRun(predictions, report)
