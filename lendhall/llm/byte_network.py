"""A small convolutional network over raw bytes, in NumPy.

Each text is split into overlapping chunks, which are convolved and max-pooled. A hidden layer maps
the pooled activations to a chunk embedding, and the mean embedding over all of a text's chunks is
mapped to a single probability.

Filters only a few bytes wide cannot detect repetitive text. A byte that continues a repeat within
its chunk is therefore replaced with a special symbol, whose weights are learned from the labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendhall.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sigmoid,
    segment_sums,
)
from lendhall.llm.texts import TextBatch, rolling_hashes

CHUNK_BYTES = 160
OVERLAP_BYTES = 16
# Special symbols after the 256 byte values. ``PADDING`` pads the chunk of a short text. ``ECHO``
# replaces the last byte of an n-gram of ``ECHO_BYTES`` bytes that also occurs earlier in the chunk.
PADDING, ECHO = 256, 257
NUM_SYMBOLS = ECHO + 1
ECHO_BYTES = 16

_CHUNKS_PER_STEP = 32


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[offset, symbol]`` is a symbol's contribution to each filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunk_counts = count_chunks(texts.lengths)
        rows = segment_ids(chunk_counts)
        max_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
        starts = (
            concat_ranges(0, chunk_counts)
            * max_starts[rows]
            // np.maximum(chunk_counts - 1, 1)[rows]
        )
        batches = (
            slice(i, i + _CHUNKS_PER_STEP)
            for i in range(0, len(rows), _CHUNKS_PER_STEP)
        )
        pooled = [
            self.convolve(extract_chunks(texts, rows[batch], starts[batch])).max(0)
            for batch in batches
        ]
        embedding_sums = segment_sums(
            self.describe(np.concatenate(pooled)),
            lengths_to_offsets(chunk_counts),
            np.float64,
        )
        return sigmoid(embedding_sums @ self.output / chunk_counts + self.output_bias)

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations of shape (position, chunk, filter), given one chunk per column."""
        num_positions = len(chunks) - len(self.filters) + 1
        activations = self.filters[0].take(chunks[:num_positions], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                chunks[offset : offset + num_positions], axis=0
            )
        return activations

    def describe(
        self, pooled: np.ndarray, dropout_mask: np.ndarray | float = 1.0
    ) -> np.ndarray:
        return np.tanh(
            ((pooled + self.filter_bias) * dropout_mask) @ self.hidden
            + self.hidden_bias
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, dropout_mask: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy and its gradients. Examples must have equal chunk counts.

        ``dropout_mask`` scales the pooled activation of each chunk and filter.
        """
        activations = self.convolve(chunks)
        max_positions = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        embeddings = self.describe(pooled, dropout_mask)
        chunks_per_example = len(pooled) // len(labels)
        mean_embeddings = embeddings.reshape(len(labels), chunks_per_example, -1).mean(
            axis=1
        )
        logits = mean_embeddings @ self.output + self.output_bias

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_chunks = np.repeat(grad_logits, chunks_per_example) / chunks_per_example
        grad_hidden = np.outer(grad_chunks, self.output) * (1 - embeddings**2)
        grad_pooled = (grad_hidden @ self.hidden.T) * dropout_mask
        # Max pooling passes gradients only to the bytes in each filter's argmax window.
        width, num_symbols, num_filters = self.filters.shape
        grad_filters = np.empty_like(self.filters)
        for offset in range(width):
            symbols = chunks[max_positions + offset, np.arange(len(pooled))[:, None]]
            flat_indices = (symbols * num_filters + np.arange(num_filters)).ravel()
            grad_filters[offset].flat = np.bincount(
                flat_indices, grad_pooled.ravel(), num_symbols * num_filters
            )
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        return loss, ByteNetwork(
            filters=grad_filters,
            filter_bias=grad_pooled.sum(axis=0),
            hidden=((pooled + self.filter_bias) * dropout_mask).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ mean_embeddings,
            output_bias=grad_logits.sum(keepdims=True),
        )


def count_chunks(lengths: np.ndarray) -> np.ndarray:
    """Count the evenly spaced chunks (at least one) that cover each text with the minimum overlap."""
    return np.maximum(-((OVERLAP_BYTES - lengths) // (CHUNK_BYTES - OVERLAP_BYTES)), 1)


def extract_chunks(
    texts: TextBatch, rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return one column of symbols for each pair of text row and start offset."""
    positions = texts.offsets[rows] + starts + np.arange(CHUNK_BYTES)[:, None]
    in_bounds = positions < texts.offsets[rows + 1]
    chunks = np.full(positions.shape, PADDING)
    chunks[in_bounds] = texts.data[positions[in_bounds]]
    chunks[in_bounds & _mark_repeats(chunks)] = ECHO
    return chunks


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Flag each symbol that ends an n-gram of length ``ECHO_BYTES`` seen earlier in its column."""
    hashes = rolling_hashes(chunks, ECHO_BYTES).T.astype(np.int64, order="C")
    keys = np.sort((hashes << 16) | np.arange(ECHO_BYTES - 1, len(chunks)))
    columns, ranks = np.nonzero(np.diff(keys >> 16) == 0)
    is_repeat = np.zeros(chunks.shape, bool)
    is_repeat[keys[columns, ranks + 1] & 0xFFFF, columns] = True
    return is_repeat


@dataclass(frozen=True)
class NetworkTrainer:
    """Minibatch Adam trainer that samples a few random chunks from each example at every step."""

    filters: int = 48
    width: int = 4
    hidden: int = 16
    steps: int = 500
    batch: int = 32
    chunks: int = 4
    learning_rate: float = 0.01
    dropout: float = 0.4
    seed: int = 0

    def fit(self, texts: TextBatch, labels: np.ndarray) -> ByteNetwork:
        """Fit a network. With no training examples, it predicts 0.5 for every text."""
        rng = np.random.default_rng(self.seed)
        network = self.untrained(rng)
        if not len(labels):
            return network
        # Centre the pooled activations so the hidden layer does not start out saturated.
        network.filter_bias[:] = (
            -network.convolve(self._draw(texts, rng)[1]).max(0).mean(0)
        )
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        for step in range(1, self.steps + 1):
            rows, chunks = self._draw(texts, rng)
            keep_mask = rng.random((chunks.shape[1], self.filters)) >= self.dropout
            _, gradients = network.gradients(
                chunks, labels[rows], keep_mask / (1 - self.dropout)
            )
            step_size = self.learning_rate * (1 - (step - 1) / self.steps)
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weights, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def untrained(self, rng: np.random.Generator) -> ByteNetwork:
        shape = (self.width, NUM_SYMBOLS, self.filters)
        return ByteNetwork(
            filters=rng.normal(0, (3 * self.width) ** -0.5, shape).astype(np.float32),
            filter_bias=np.zeros(self.filters),
            hidden=rng.normal(0, self.filters**-0.5, (self.filters, self.hidden)),
            hidden_bias=np.zeros(self.hidden),
            output=np.zeros(self.hidden),
            output_bias=np.zeros(1),
        )

    def _draw(
        self, texts: TextBatch, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        example_ids = rng.integers(len(texts), size=self.batch)
        rows = np.repeat(example_ids, self.chunks)
        starts = rng.integers(np.maximum(texts.lengths[rows] - CHUNK_BYTES, 0) + 1)
        return example_ids, extract_chunks(texts, rows, starts)
