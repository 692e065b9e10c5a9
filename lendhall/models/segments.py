"""Reader segmentation with k-means, based on the mix of genres each reader borrows.

Profiles stay sparse throughout, so the cost per reader scales with the number of genres they have
borrowed rather than the total number of genres in the library.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_if,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lendhall.analytics.demand import join_genre
from lendhall.library import Library
from lendhall.models.common import ModelRun
from lendhall.plans.joins import lookup_join
from lendhall.plans.ordering import assign_ids
from lendhall.plans.scratch import materialize

# The first fit runs until no centroid moves further than this.
INITIAL_TOLERANCE = 1e-3
# Refit with a tighter tolerance until this share of readers is nearest to their assigned centroid.
CONVERGENCE_SHARE = 0.98
_UNLIMITED = 2**31 - 1


def reader_segments(library: Library, segments: int = 8, seed: int = 1) -> ModelRun:
    """Assign each reader a ``segment`` and the squared ``distance`` to its centroid.

    The report contains each segment's size and mean profile, as a map from genre id to share.
    """
    profiles = materialize(reader_profiles(library))
    tolerance = INITIAL_TOLERANCE
    while True:
        assignments = profiles.withColumn("segment", lit(0))
        if not profiles.isEmpty():
            kmeans = KMeans(
                k=segments,
                seed=seed,
                maxIter=_UNLIMITED,
                tol=tolerance,
                predictionCol="segment",
            )
            assignments = materialize(
                kmeans.fit(profiles).transform(profiles).drop("features")
            )
        # The fitted centroids come from the second-to-last assignment, so recompute them.
        centroids = materialize(_compute_centroids(assignments))
        members = materialize(_centroid_distances(assignments, centroids, segments))
        is_converged = col("distance") <= col("nearest") + 1e-12
        converged_count, reader_count = members.agg(
            count_if(is_converged), F.count("*")
        ).first()
        if converged_count >= CONVERGENCE_SHARE * reader_count:
            break
        tolerance /= 10

    mean_profile = map_from_entries(
        sort_array(collect_list(struct("genre_id", "mean")))
    )
    report = centroids.groupBy("segment", "readers").agg(
        mean_profile.alias("mean_profile")
    )
    return ModelRun(members.drop("nearest"), report)


def reader_profiles(library: Library) -> DataFrame:
    """Return the ``loans`` total, ``genres`` counts and ``features`` of each reader with loans.

    The features are a sparse vector of genre shares, with one dimension per borrowed genre.
    """
    loans = (
        join_genre(library.borrowings, library).groupBy("reader_id", "genre_id").count()
    )
    counts = materialize(
        lookup_join(loans, library.keys("readers"), "reader_id", "inner")
    )
    borrowed_genres = counts.select("genre_id").distinct()
    genre_index, last_ids = assign_ids(
        borrowed_genres, "axis", lit("axes"), {"axes": -1}, ["genre_id"]
    )
    readers = (
        lookup_join(counts, genre_index, "genre_id", "inner")
        .groupBy("reader_id")
        .agg(
            F.sum("count").alias("loans"),
            sort_array(collect_list(struct("axis", "genre_id", "count"))).alias(
                "genres"
            ),
        )
    )
    # Spark has no function that builds a sparse vector, but it can parse one from JSON.
    vector_fields = struct(
        lit(0).alias("type"),
        lit(last_ids["axes"] + 1).alias("size"),
        col("genres.axis").alias("indices"),
        transform("genres.count", lambda count: count / col("loans")).alias("values"),
    )
    vector_json = to_json(struct(vector_fields.alias("vector")))
    vector = from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    return readers.withColumn("features", vector)


def _genre_shares(assignments: DataFrame) -> DataFrame:
    exploded = assignments.select("reader_id", "loans", "segment", inline("genres"))
    return exploded.withColumn("share", col("count") / col("loans"))


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return the segment size (``readers``) and ``mean`` share per segment and borrowed genre."""
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("readers"))
    totals = (
        _genre_shares(assignments)
        .groupBy("segment", "genre_id")
        .agg(F.sum("share").alias("total"))
    )
    return lookup_join(totals, sizes, "segment").withColumn(
        "mean", col("total") / col("readers")
    )


def _centroid_distances(
    assignments: DataFrame, centroids: DataFrame, segments: int
) -> DataFrame:
    """Return each reader's squared ``distance`` to their own centroid and to the ``nearest`` one.

    Each distance starts from the centroid's squared norm and is adjusted for each genre the reader
    has borrowed.
    """
    share, mean = col("share"), col("mean")
    squared_norms = dict(centroids.groupBy("segment").agg(F.sum(mean * mean)).collect())
    pivoted_means = (
        F.max(when(col("segment") == segment, mean).otherwise(0))
        for segment in range(segments)
    )
    means_by_genre = centroids.groupBy("genre_id").agg(
        array(*pivoted_means).alias("means")
    )
    distances = (
        F.sum(share * (share - 2 * col("means")[segment]))
        + lit(squared_norms.get(segment))
        for segment in range(segments)
    )
    return (
        lookup_join(_genre_shares(assignments), means_by_genre, "genre_id")
        .groupBy("reader_id", "loans", "segment")
        .agg(array(*distances).alias("distances"))
        .withColumn("distance", greatest(get("distances", "segment"), lit(0.0)))
        .withColumn("nearest", array_min("distances"))
        .drop("distances")
    )
