"""Document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lendhall.llm.byte_network import ByteNetwork, NetworkTrainer
from lendhall.llm.samples import (
    clean_binary_labels,
    collect_texts,
    sample_labelled_texts,
)
from lendhall.llm.tasks import prepare_workers
from lendhall.llm.texts import TextBatch


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_example_bytes: int = 32 * 2**20,
    trainer: NetworkTrainer = NetworkTrainer(),
) -> ByteNetwork:
    """Train a network to predict ``label`` (1 good, 0 bad) from ``text``, joined on ``doc_id``.

    Training uses at most ``max_examples`` untruncated texts, totalling at most
    ``max_example_bytes``. Labels other than 0 and 1 are ignored, and conflicting labels resolve to
    the lower value. If there are no valid labels, the network scores every text 0.5.
    """
    examples = sample_labelled_texts(
        documents, clean_binary_labels(labels), max_examples
    )
    table = collect_texts(examples, max_example_bytes)
    return trainer.fit(TextBatch.of(table["text"]), table["label"].to_numpy())


def score_quality(
    documents: DataFrame, network: ByteNetwork, name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability that ``text`` is high quality, without a shuffle.

    Each row is scored independently, including duplicates. Other columns are preserved, but an
    existing ``name`` column is replaced. Null text is scored as an empty string, and texts are
    never truncated. Empty input produces an empty result.
    """
    return documents.withColumn(name, _quality_score(documents, network))


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return documents.filter(_quality_score(documents, network) >= min_score)


def _quality_score(documents: DataFrame, network: ByteNetwork) -> Column:
    @arrow_udf("double")
    def predict_probability(column: pa.Array) -> pa.Array:
        scores = np.empty(len(column))
        for rows, texts in TextBatch.of(column).slices():
            scores[rows] = network.probabilities(texts)
        return pa.array(scores)

    prepare_workers(documents.sparkSession)
    return predict_probability("text")
