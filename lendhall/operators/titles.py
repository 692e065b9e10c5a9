"""Find near-duplicate titles by the same author, which are probably one work catalogued twice.

Candidate pairs come from MinHash LSH: works are compared only if their titles match on a band, so
a prolific author's titles are spread over many buckets. A bucket can still be oversized, for
example with the volumes of a series. An author's works in such buckets are matched by prefix
filtering on their rarest trigrams, which introduces no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    row_number,
    size,
    struct,
    xxhash64,
)

from lendhall.functions.similarity import (
    jaccard,
    minhash_bands,
    parity_sketch,
    symmetric_difference_lower_bound,
    trigrams,
)
from lendhall.functions.text import normalize_text
from lendhall.library import Library
from lendhall.plans.joins import lookup_join, tiled_join
from lendhall.plans.scratch import materialize

# MinHash values per band: enough that titles sharing only a word or two rarely collide.
BAND_ROWS = 6
# Maximum number of works in a bucket that is self-joined directly.
MAX_PLAIN_BUCKET = 32


def similar_titles(
    library: Library, threshold: float = 0.8, miss_rate: float = 0.005
) -> DataFrame:
    """Return same-author pairs of works with title trigram Jaccard similarity >= ``threshold``.

    A work is a group of books with the same author and normalized title, identified by its lowest
    ``book_id``. Reported similarities are exact. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs are missed far less often.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    works = materialize(
        library.books.filter(isnotnull("author_id"))
        .groupBy("author_id", normalize_text("title").alias("title"))
        .agg(F.min("book_id").alias("book_id"))
        .filter(char_length("title") >= 3)
    )
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_ROWS)))
    collisions = materialize(_find_lsh_collisions(works, num_bands))

    small_buckets = collisions.filter(col("works") <= MAX_PLAIN_BUCKET).select(
        "bucket", "book_id"
    )
    candidates = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    candidates = candidates.select("a", "b")
    large_buckets = collisions.filter(col("works") > MAX_PLAIN_BUCKET)
    if not large_buckets.isEmpty():
        large_bucket_works = works.join(
            large_buckets.select("book_id").distinct(), "book_id"
        )
        candidates = candidates.union(
            _prefix_filter_candidates(materialize(large_bucket_works), threshold)
        )

    pairs = lookup_join(
        candidates.distinct(), works.toDF("author_id", "title_a", "a"), "a", "inner"
    )
    pairs = lookup_join(
        pairs, works.toDF("author_id", "title_b", "b"), ["author_id", "b"], "inner"
    )
    score = jaccard(trigrams(col("title_a")), trigrams(col("title_b")))
    # Exploding a single-element array prevents the filter from being pushed into the join, where
    # Spark would recompute both titles' trigrams for every reference to them.
    return (
        pairs.withColumn("score", score)
        .select("a", "b", "author_id", explode(array("score")))
        .toDF("book_a", "book_b", "author_id", "similarity")
        .filter(col("similarity") >= threshold)
    )


def _find_lsh_collisions(works: DataFrame, num_bands: int) -> DataFrame:
    """Return ``book_id``, ``bucket`` and bucket size (``works``) for multi-work LSH buckets."""
    band_keys = explode(minhash_bands(trigrams(col("title")), num_bands, BAND_ROWS))
    banded = works.withColumn("key", band_keys)
    bucketed = materialize(
        banded.select("book_id", xxhash64("author_id", "key").alias("bucket"))
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(count("*").alias("works"))
    return lookup_join(
        bucketed, bucket_sizes.filter(col("works") > 1), "bucket", "inner"
    )


def _prefix_filter_candidates(works: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs ``a < b`` of works by the same author using prefix filtering.

    If two sets share ``n`` items, they still share one after each drops its ``n - 1`` most
    frequent items. Similar titles share at least a fraction ``t`` of the larger title's trigrams
    and ``2t / (1 + t)`` of the smaller title's, where ``t`` is the threshold.
    """
    grams = (
        works.withColumn("grams", trigrams(col("title")))
        .select("book_id", "author_id", size("grams").alias("size"), explode("grams"))
        .select("book_id", "size", xxhash64("author_id", "col").alias("gram"))
    )
    # Skip trigrams unique to one of these works: they would rank last and match nothing.
    shared_grams = grams.groupBy("gram").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("book_id").orderBy(desc("count"), "gram")
    ranked = lookup_join(grams, materialize(shared_grams), "gram", "inner").withColumn(
        "rank", row_number().over(frequency_window)
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("rank") >= col("size") * min_overlap_ratio - 1e-6

    sketches = works.select(
        "book_id", parity_sketch(trigrams(col("title"))).alias("sketch")
    )
    prefixes = materialize(
        ranked.filter(is_in_prefix(threshold)).drop("count").join(sketches, "book_id")
    )
    larger = prefixes.select("gram", struct("size", "book_id", "sketch").alias("other"))
    smaller = prefixes.filter(is_in_prefix(2 * threshold / (1 + threshold)))
    # Most pairs that share a rare trigram differ in too many others and are pruned in the join.
    max_difference = (col("size") + col("other.size")) * (1 - threshold) / (
        1 + threshold
    ) + 1e-6
    return (
        tiled_join(smaller, larger, ["gram"])
        .filter("size < other.size OR size = other.size AND book_id < other.book_id")
        .filter(
            symmetric_difference_lower_bound(col("sketch"), col("other.sketch"))
            <= max_difference
        )
        .select(least("book_id", "other.book_id"), greatest("book_id", "other.book_id"))
    )
