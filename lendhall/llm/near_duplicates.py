"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Comparing all pairs in a bucket would take quadratic time on a large group of duplicates, or on
unrelated documents that collide because they share a common passage. Instead:

1. Documents with the same word sequence are deduplicated by SHA-256 to one representative.
2. Each member of a bucket is compared only with the bucket's pivot. This links a group of near
   duplicates of any size in linear time.
3. A bucket is resolved if its non-pivot members are all in one component. The members of the
   remaining buckets go through an exact prefix filter, which finds all other links among them.

As a result, bucket sizes are not capped and no link between documents in the same bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    row_number,
    struct,
)

from lendhall.functions.similarity import symmetric_difference_lower_bound
from lendhall.llm.arrays import segment_ids
from lendhall.llm.corpus import deduplicate_by_id
from lendhall.llm.minhash import CirculantMinHash, hash_shingles, shingles
from lendhall.llm.tasks import Columns, map_batches, settle, materialize_and_clean_up
from lendhall.llm.texts import TextBatch
from lendhall.plans.components import connected_components
from lendhall.plans.joins import lookup_join, tiled_join

_SKETCH_WORDS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Links texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Candidate generation hashes each word to ``word_bits`` bits. Using fewer bits increases the
    runtime but never loses a link.
    """

    width: int = 5
    percent: int = 75
    word_bits: int = 64

    def hashed(self, texts: TextBatch) -> list[np.ndarray]:
        return list(hash_shingles(texts, self.width, self.word_bits))

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def reachable(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the threshold for two sets of combined size ``total_size``."""
        return overlap * (100 + self.percent) >= total_size * self.percent


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster documents that are directly or transitively linked as near duplicates.

    Reads ``doc_id`` and ``text`` and ignores other columns. Null or blank texts have no shingles
    and never match. Texts are compared in full regardless of length, and the similarity threshold
    is inclusive. Rows with a null id are dropped, and the rest are deduplicated by id.
    Empty input produces an empty result.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
        its cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    return materialize_and_clean_up(
        documents.sparkSession, lambda: _cluster_documents(documents, config, minhash)
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, minhash: CirculantMinHash
) -> DataFrame:
    signatures = settle(_compute_signatures(documents, config, minhash))
    by_digest = signatures.filter(col("n_shingles") > 0).groupBy("digest")
    representatives = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )

    members = settle(_find_shared_buckets(representatives))
    candidates = settle(members.select("doc_id").distinct())
    texts = settle(documents.join(candidates, "doc_id", "left_semi"))
    non_pivots = settle(_get_non_pivot_members(members))
    pivot_pairs = non_pivots.select("doc_id", col("pivot").alias("other_id")).distinct()
    parents = _find_connected_components(
        _verify_pairs(pivot_pairs, texts, config), "doc_id", "other_id"
    )

    unresolved = _find_unresolved_documents(
        _map_to_parent(non_pivots, parents, "doc_id")
    )
    prefix_pairs = _find_prefix_candidates(
        settle(texts.join(unresolved, "doc_id")), config
    )
    merged_parents = _find_connected_components(
        _verify_pairs(prefix_pairs, texts, config), "component", "other_component"
    )

    digest_counts = by_digest.agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    clustered = lookup_join(
        signatures.drop("buckets"), digest_counts.filter(col("copies") > 1), "digest"
    )
    clustered = clustered.withColumn("component", coalesce("first_id", "doc_id"))
    return _map_to_parent(
        _map_to_parent(clustered, parents, "component"), merged_parents, "component"
    ).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )


def _compute_signatures(
    documents: DataFrame, config: SimilarityConfig, minhash: CirculantMinHash
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in TextBatch.of(batch["text"]).slices():
            shingle_sets = config.hashed(texts)
            yield {
                "doc_id": batch["doc_id"][rows],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    sha256(text.strip()).digest() for text in texts.lowered().squeezed()
                ],
                "buckets": [minhash.buckets(hashes) for hashes in shingle_sets],
            }

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_batches(documents, compute_batch_signatures, schema)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document.

    ``company`` is the total size of all such buckets that the document belongs to.
    """
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    shared_members = lookup_join(members, bucket_sizes.hint("merge"), "bucket", "inner")
    return shared_members.select("bucket", "doc_id", total_bucket_size.alias("company"))


def _get_non_pivot_members(members: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members, paired with the bucket's ``pivot``.

    The pivot is the member with the largest total bucket size (``company``). In a group of edited
    copies, this is the one closest to the original, which matches the most other members.
    """
    pivot_id = F.max(struct("company", "doc_id"))["doc_id"]
    pivots = members.groupBy("bucket").agg(pivot_id.alias("pivot"))
    with_pivots = lookup_join(members.drop("company"), pivots, "bucket", "inner")
    return with_pivots.filter(col("doc_id") != col("pivot"))


def _find_unresolved_documents(non_pivots: DataFrame) -> DataFrame:
    """Return documents that share a bucket with a non-pivot member of another component."""
    has_multiple_components = (F.min("component") < F.max("component")).alias("mixed")
    unresolved_buckets = (
        non_pivots.groupBy("bucket").agg(has_multiple_components).filter("mixed")
    )
    return (
        lookup_join(non_pivots, unresolved_buckets, "bucket", "inner")
        .select("doc_id", "component")
        .distinct()
    )


def _find_prefix_candidates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return cross-component pairs that pass the prefix and positional filters.

    The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). With shingles sorted by ascending frequency, the overlap of two sets is bounded by the
    number ``remaining`` from their first shared shingle onward, so it must occur early in both.
    Common passages sort last and only pair documents that contain little else. Parity sketches
    then prune, within the same join, nearly all pairs that differ in too many shingles.
    """
    entries = settle(_build_prefix_index(texts, config))
    # The smaller set of a pair only matches sets at least as large, so it needs a shorter prefix.
    indexed = entries.filter(
        config.reachable(col("remaining"), 2 * col("size"))
    ).select(
        "shingle",
        col("doc_id").alias("other_id"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("component", "size", "remaining")
        ),
    )
    positional_filter = (col("other_size") <= col("size")) & config.reachable(
        least("remaining", "other_remaining"), col("size") + col("other_size")
    )
    # Join against per-component bounds first to avoid generating pairs within a component.
    join_keys = ["shingle", "other_component"]
    component_bounds = indexed.groupBy(join_keys).agg(
        F.min("other_size").alias("other_size"),
        F.max("other_remaining").alias("other_remaining"),
    )
    probes = settle(
        tiled_join(entries, component_bounds, ["shingle"])
        .filter(positional_filter & (col("component") != col("other_component")))
        .drop("other_size", "other_remaining")
    )
    sketches = settle(_build_parity_sketches(texts, config))
    matched_entries = lookup_join(
        indexed, probes.select(join_keys).distinct(), join_keys, "left_semi"
    )
    probes = lookup_join(probes, sketches, "doc_id", "inner")
    matched_entries = lookup_join(
        matched_entries, sketches.toDF("other_id", "other_sketch"), "other_id", "inner"
    )
    total_size = col("size") + col("other_size")
    min_difference = symmetric_difference_lower_bound(
        col("sketch"), col("other_sketch"), _SKETCH_WORDS
    )
    sketch_filter = config.reachable((total_size - min_difference) / 2, total_size)
    pairs = tiled_join(probes, matched_entries, join_keys).filter(
        positional_filter & sketch_filter
    )
    return pairs.select("doc_id", "other_id", "component", "other_component").distinct()


def _build_parity_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build a fixed-size bitmap per document, in which each shingle toggles one bit."""

    def build_sketch(hashes: np.ndarray) -> np.ndarray:
        num_bits = 64 * _SKETCH_WORDS
        return np.packbits(
            np.bincount(np.int64(hashes % num_bits), minlength=num_bits) % 2
        ).view(np.int64)

    def build_batch_sketches(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, chunk in TextBatch.of(batch["text"]).slices():
            sketches = list(map(build_sketch, config.hashed(chunk)))
            yield {"doc_id": batch["doc_id"][rows], "sketch": sketches}

    return map_batches(
        texts, build_batch_sketches, "doc_id bigint, sketch array<bigint>"
    )


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's prefix: the shingles that could be the first shared with a match."""

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, chunk in TextBatch.of(batch["text"]).slices():
            shingle_sets = config.hashed(chunk)
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            yield {
                "doc_id": batch["doc_id"][rows].take(segment_ids(sizes)),
                "component": batch["component"][rows].take(segment_ids(sizes)),
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }

    schema = "doc_id bigint, component bigint, size bigint, shingle bigint"
    entries = settle(map_batches(texts, explode_shingles, schema))
    # Shingles unique to one document are its rarest, so dropping them does not affect `remaining`.
    shared_shingles = entries.groupBy("shingle").count().filter(col("count") > 1)
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        lookup_join(entries, shared_shingles, "shingle", "inner")
        .withColumn("remaining", row_number().over(by_frequency_desc).cast("bigint"))
        .filter(100 * col("remaining") >= config.percent * col("size"))
        .drop("count")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``other_id``) pairs whose unhashed shingles meet the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_match = []
        cached_text = None
        other_shingles = set()
        for text, other_text in zip(
            TextBatch.of(batch["text"]), TextBatch.of(batch["other_text"])
        ):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = shingles(other_text, config.width)
            is_match.append(config.links(shingles(text, config.width), other_shingles))
        yield {
            name: batch[name].filter(pa.array(is_match, pa.bool_()))
            for name in column_names
        }

    column_names = pairs.columns
    other_texts = texts.select(
        col("doc_id").alias("other_id"), col("text").alias("other_text")
    )
    text_pairs = lookup_join(
        lookup_join(pairs, texts, "doc_id", "inner"), other_texts, "other_id", "inner"
    )
    return map_batches(
        text_pairs, verify_batch, ", ".join(f"{name} bigint" for name in column_names)
    )


def _find_connected_components(edges: DataFrame, *endpoint_columns: str) -> DataFrame:
    directed_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    return connected_components(settle(directed_edges))


def _map_to_parent(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Set ``component`` to the parent of ``column``, or to its own value if it has none."""
    joined = lookup_join(df, parents.withColumnRenamed("node", column), column)
    return joined.withColumn("component", coalesce("parent", column)).drop("parent")
