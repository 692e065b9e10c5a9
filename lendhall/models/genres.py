"""Predict each book's genre with naive Bayes on title words, author, length and decade.

Each feature contributes up to two candidate genres: its most frequent and its highest-weighted.
A book's candidates are then scored using all of its features. The model is a DataFrame with one row
per feature, so it scales to any number of words and authors. A bounded number of the most frequent
features is broadcast, and only the remaining features are joined to their books.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from lendhall.library import Library
from lendhall.models.common import ModelRun, size_class
from lendhall.plans.frames import union_by_name
from lendhall.plans.joins import lookup_join, mark
from lendhall.plans.scratch import materialize

HOLDOUT_MODULUS = 5

# Pseudo-count, in books, for smoothing each feature's genre distribution towards the prior.
PRIOR_BOOKS = 5.0

# Limits on broadcast features and weights (features x genres). Neither affects predictions.
SHARED_FEATURES = 2**14
MAX_BROADCAST_WEIGHTS = 2**20


def predict_genres(library: Library) -> ModelRun:
    """Train on the labelled books outside the holdout set and predict every book's genre.

    A deterministic 20% holdout is selected by hashing the book id. The report compares holdout
    accuracy against a majority-class baseline.
    """
    in_holdout_bucket = pmod(xxhash64("book_id"), lit(HOLDOUT_MODULUS)) == 0
    books = mark(library.books, library.keys("genres"), "is_labelled").select(
        "book_id",
        when(col("is_labelled"), col("genre_id")).alias("known_genre_id"),
        (col("is_labelled") & in_holdout_bucket).alias("held_out"),
        _hashed_features().alias("features"),
    )
    books = materialize(books)
    training = books.where(isnotnull("known_genre_id") & ~col("held_out")).select(
        col("known_genre_id").alias("genre_id"), "features"
    )
    genre_counts = materialize(training.groupBy("genre_id").count())
    num_genres, total, majority_genre = genre_counts.agg(
        count("*"), F.sum("count"), _best_genre("count")
    ).first()
    majority_genre = lit(majority_genre).cast("bigint")
    priors = genre_counts.select("genre_id", (col("count") / lit(total)).alias("prior"))

    classified = _classify(books, materialize(_fit_model(training, priors)), num_genres)
    predictions = materialize(
        books.join(classified, "book_id", "left").select(
            *("book_id", "known_genre_id", "held_out"),
            coalesce("genre_id", majority_genre).alias("predicted_genre_id"),
        )
    )

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("known_genre_id")).cast("int"))

    report = predictions.where("held_out").agg(
        count("*").alias("held_out_books"),
        accuracy(col("predicted_genre_id")).alias("model_accuracy"),
        accuracy(majority_genre).alias("baseline_accuracy"),
    )
    return ModelRun(predictions, report)


def _hashed_features() -> Column:
    """Return a book's features as 64-bit hashes. Nulls are hashed too, so it is never empty."""
    words = regexp_extract_all(
        lower(coalesce("title", lit(""))), lit(r"([\p{L}\p{M}]+)")
    )
    attributes = {
        "author": col("author_id"),
        "size": size_class(),
        "decade": floor(col("year_published") / 10),
    }
    return array_union(
        transform(words, lambda word: xxhash64(word)),
        array(
            *(xxhash64(lit(f"{name}:"), value) for name, value in attributes.items())
        ),
    )


def _best_genre(metric: str) -> Column:
    return F.max(struct(metric, "genre_id"))["genre_id"]


def _fit_model(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Fit the model and return one row per feature.

    ``books`` is the feature's book count, ``nominees`` its candidate genres, and ``weights`` its
    contribution to each genre's log odds.
    """
    pairs = training.select(explode("features").alias("feature"), "genre_id")
    counts = lookup_join(
        pairs.groupBy("feature", "genre_id").count(), priors, "genre_id", "inner"
    )
    top_genres = (
        F.max(struct(metric, "genre_id", "prior")).dropFields(metric)
        for metric in ("count", "weight")
    )
    return (
        counts.withColumn("weight", log1p(col("count") / (col("prior") * PRIOR_BOOKS)))
        .groupBy("feature")
        .agg(
            F.sum("count").alias("books"),
            array_distinct(array(*top_genres)).alias("nominees"),
            collect_list(struct("genre_id", "weight")).alias("weights"),
        )
    )


def _classify(books: DataFrame, model: DataFrame, genres: int) -> DataFrame:
    """Return the top-scoring ``genre_id`` for each book with at least one known feature."""
    limit = min(SHARED_FEATURES, MAX_BROADCAST_WEIGHTS // max(genres, 1))
    frequent = materialize(
        model.orderBy(desc("books"), "feature").limit(limit).select("feature")
    )
    frequent = broadcast(frequent)
    features = books.select("book_id", explode("features").alias("feature"))
    rare = lookup_join(
        features.join(frequent, "feature", "left_anti"), model, "feature", "inner"
    )
    array_columns = ("features", "nominees", "weights")
    enriched_books = (
        union_by_name([books, rare])
        .repartition("book_id")
        .groupBy("book_id")
        .agg(*(flatten(collect_list(name)).alias(name) for name in array_columns))
    )
    return _predict_from_candidates(
        enriched_books, model.join(frequent, "feature", "left_semi").toArrow()
    )


def _predict_from_candidates(books: DataFrame, frequent_model: pa.Table) -> DataFrame:
    """Score each book's candidate genres and return the best one.

    Candidates and weights come from the broadcast ``frequent_model`` for frequent features, and
    from the ``nominees`` and ``weights`` columns of ``books`` for rare ones.
    """
    broadcast_model = books.sparkSession.sparkContext.broadcast(frequent_model)

    def parent_indices(lists: pa.ListArray) -> np.ndarray:
        return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())

    def explode_structs(lists: pa.ListArray, parent_column: str) -> pd.DataFrame:
        rows = pa.RecordBatch.from_struct_array(lists.flatten()).to_pandas()
        return rows.assign(**{parent_column: parent_indices(lists)})

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = pd.Index(broadcast_model.value["feature"].to_numpy())
        feature_candidates = explode_structs(
            broadcast_model.value["nominees"].combine_chunks(), "feature"
        )
        feature_weights = explode_structs(
            broadcast_model.value["weights"].combine_chunks(), "feature"
        )
        genre_codes, genre_index = pd.factorize(feature_weights["genre_id"])
        # The extra last column holds zeros for genres never seen with a frequent feature.
        weights = np.zeros((len(feature_index), len(genre_index) + 1))
        weights[feature_weights["feature"], genre_codes] = feature_weights["weight"]

        for batch in batches:
            positions = feature_index.get_indexer(
                batch["features"].flatten().to_numpy()
            )
            book_features = pd.DataFrame(
                {"book": parent_indices(batch["features"]), "feature": positions}
            )[positions >= 0]
            frequent_candidates = book_features.merge(
                feature_candidates, on="feature"
            ).drop(columns="feature")
            candidates = pd.concat(
                [frequent_candidates, explode_structs(batch["nominees"], "book")]
            )
            candidates = candidates.drop_duplicates(
                ["book", "genre_id"], ignore_index=True
            )
            candidate_keys = candidates[["book", "genre_id"]].reset_index()

            frequent_terms = candidate_keys.merge(book_features, on="book")
            frequent_terms["weight"] = weights[
                frequent_terms["feature"],
                genre_index.get_indexer(frequent_terms["genre_id"]),
            ]
            rare_terms = candidate_keys.merge(
                explode_structs(batch["weights"], "book"), on=["book", "genre_id"]
            )
            log_odds = np.log(candidates["prior"])
            for terms in (frequent_terms, rare_terms):
                log_odds += np.bincount(
                    terms["index"], terms["weight"], len(candidates)
                )
            # Round so that tie-breaking does not depend on floating-point summation order.
            ranked = candidates.assign(score=log_odds.round(9)).sort_values(
                ["score", "genre_id"]
            )
            best = ranked.drop_duplicates("book", keep="last")
            book_ids = batch["book_id"].take(best["book"].to_numpy())
            yield pa.record_batch(
                {"book_id": book_ids, "genre_id": best["genre_id"].to_numpy()}
            )

    return books.mapInArrow(predict_batches, "book_id bigint, genre_id bigint")
