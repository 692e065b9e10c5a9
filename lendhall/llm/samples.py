"""Size-limited samples of labelled rows for training classifiers.

Rows are sampled by a hash of their id, so the result does not depend on the input's partitioning.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from lendhall.llm.tasks import settle
from lendhall.plans.joins import lookup_join


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the minimum ``label`` per ``doc_id``, dropping null ids and labels other than 0 or 1."""
    valid_labels = labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def sample_labels(
    labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``doc_id`` and ``label``, with their sort key ``turn``.

    If ``balanced``, take roughly the same number of rows per label, as far as class sizes allow.
    """
    if balanced:
        with_counts = lookup_join(
            labels, labels.groupBy("label").count(), "label", "inner"
        )
    else:
        with_counts = labels.withColumn("count", labels.agg(count("*")).scalar())
    ranked = with_counts.select(
        "doc_id", "label", (uniform_hash("doc_id") * col("count")).alias("turn")
    )
    # Prefilter so that the top-k step does not collect ``max_rows`` rows from every partition.
    candidates = ranked.filter(col("turn") < 2 * max_rows)
    return candidates.orderBy("turn", "doc_id").limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample labelled documents with ``sample_labels`` and attach their full ``text``.

    The sampled ids are broadcast, so unsampled text is never shuffled. Rows with duplicate ids
    resolve to the lexicographically smallest text.
    """
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        settle(sample_labels(matched_labels, max_rows, balanced))
    )
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.groupBy("doc_id", "label", "turn").agg(F.min("text").alias("text"))


def collect_texts(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the output of ``sample_labelled_texts`` to the driver, ordered by ``turn``.

    Any text that would push the running total over ``max_bytes`` is skipped.
    """
    examples = settle(examples.fillna({"text": ""}))
    sizes = examples.select("turn", "doc_id", octet_length("text")).collect()
    skipped_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(sizes):
        if size > remaining_bytes:
            skipped_ids.append(doc_id)
        else:
            remaining_bytes -= size
    table = examples.filter(~col("doc_id").isin(skipped_ids)).toArrow()
    return table.sort_by([("turn", "ascending"), ("doc_id", "ascending")])
