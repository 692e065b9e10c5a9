"""One shard of a BM25 inverted index over token ids, scored with corpus-wide statistics."""

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from lendhall.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    split_by_budget,
    concat_ranges,
    segment_sums,
    value_counts,
)

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# A term that occurs in more than this fraction of both documents and queries is cheaper to score
# with a dense matrix product than by traversing its posting list.
_DENSE_SHARE = 1 / 20
_QUERIES_AT_ONCE = 512
_POSTINGS_PER_BATCH = 2**15
# Number of most frequent terms used to order queries. Scoring still uses all terms.
_ORDERING_TERMS = 1024
_POWER_ITERATIONS = 6


@dataclass(frozen=True)
class CorpusStatistics:
    """Document frequency of each term, plus the corpus's total document and token counts."""

    frequencies: np.ndarray
    documents: int
    tokens: int

    def idf(self) -> np.ndarray:
        return np.log1p(
            (self.documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )


class BagsOfWords(NamedTuple):
    """CSR layout: document ``i``'s distinct ``terms`` and their ``counts`` start at ``offsets[i]``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray) -> Self:
        """Build bags of words from concatenated token ids and document lengths."""
        term_bits = int(ids.max(initial=0)).bit_length()
        key_dtype = (
            np.uint32 if len(lengths).bit_length() + term_bits <= 32 else np.int64
        )
        doc_prefixes = np.arange(len(lengths) + 1, dtype=key_dtype) << term_bits
        keys, counts = value_counts(
            np.repeat(doc_prefixes[:-1], lengths) | ids.astype(key_dtype)
        )
        return cls(
            keys & (2**term_bits - 1), counts, np.searchsorted(keys, doc_prefixes)
        )


class InvertedIndex:
    """Posting lists for one shard: the documents containing each term, with term frequencies."""

    def __init__(self, bags: BagsOfWords, corpus_stats: CorpusStatistics):
        doc_lengths = segment_sums(bags.counts, bags.offsets)
        self._damping = np.float32(
            K1
            * (1 - B + B * doc_lengths * (corpus_stats.documents / corpus_stats.tokens))
        )
        self._terms, self._sizes = value_counts(bags.terms)
        self._idf = np.float32(corpus_stats.idf()[self._terms])
        term_order = np.argsort(bags.terms, kind="stable")
        self._documents = _downcast(segment_ids(np.diff(bags.offsets)))[term_order]
        self._counts = _downcast(bags.counts)[term_order]

    def only(self, kept: np.ndarray) -> Self:
        """Return a copy filtered to the documents in the ``kept`` mask, renumbered from zero."""
        index = copy(self)
        postings = np.flatnonzero(kept.take(self._documents))
        index._damping, index._counts = self._damping[kept], self._counts.take(postings)
        index._sizes = np.diff(
            np.searchsorted(postings, lengths_to_offsets(self._sizes))
        )
        index._documents = _downcast(np.cumsum(kept) - kept).take(
            self._documents.take(postings)
        )
        return index

    def search(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a query-by-document matrix of BM25 scores for each batch of queries.

        Query ``i`` consists of the distinct ``terms[offsets[i]:offsets[i + 1]]``. Scoring is
        fastest when adjacent queries share most terms; see ``order_queries_by_similarity``.
        """
        num_docs = len(self._damping)
        term_freqs = self._counts.astype(np.float32)
        weights = term_freqs / (term_freqs + self._damping.take(self._documents))
        weights *= np.repeat(self._idf * np.float32(K1 + 1), self._sizes)
        # Map each term to its slot in the index. Unknown terms share a final slot with no postings.
        posting_offsets = lengths_to_offsets(self._sizes)
        doc_freqs = np.append(self._sizes, 0)
        term_to_slot = np.full(
            int(max(terms.max(), self._terms.max())) + 1, len(self._terms)
        )
        term_to_slot[self._terms] = np.arange(len(self._terms))
        is_common = doc_freqs > _DENSE_SHARE / 2 * num_docs
        dense_weights = np.zeros((is_common.sum(), num_docs), np.float32)
        for row, start, count in zip(
            dense_weights, posting_offsets[is_common], doc_freqs[is_common]
        ):
            row[self._documents[start : start + count]] = weights[start : start + count]

        for batch_start in range(0, len(offsets) - 1, _QUERIES_AT_ONCE):
            bounds = offsets[batch_start : batch_start + _QUERIES_AT_ONCE + 1]
            slots = term_to_slot.take(terms[bounds[0] : bounds[-1]])
            query_ids = segment_ids(np.diff(bounds))
            match_counts = np.bincount(slots, minlength=len(doc_freqs)) * doc_freqs
            is_dense = is_common & (
                match_counts > _DENSE_SHARE**2 * num_docs * (len(bounds) - 1)
            )
            # All sparse terms map to column 0, which is excluded from the matrix product.
            query_matrix = np.zeros((len(bounds) - 1, is_dense.sum() + 1), np.float32)
            query_matrix[query_ids, (np.cumsum(is_dense) * is_dense).take(slots)] = 1
            scores = query_matrix[:, 1:] @ dense_weights.compress(
                is_dense[is_common], axis=0
            )

            sparse = np.flatnonzero(~is_dense.take(slots))
            row_offsets = query_ids[sparse] * num_docs
            starts = posting_offsets[slots[sparse]]
            lengths = doc_freqs[slots[sparse]]
            for chunk in split_by_budget(lengths, _POSTINGS_PER_BATCH):
                postings = concat_ranges(starts[chunk], lengths[chunk])
                flat_indices = np.repeat(
                    row_offsets[chunk], lengths[chunk]
                ) + self._documents.take(postings)
                np.add.at(scores.reshape(-1), flat_indices, weights.take(postings))
            yield scores


def order_queries_by_similarity(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a permutation that puts queries with similar terms in the same scoring batch.

    A batch in one language or on one topic can then skip the dense matrix rows of all the others.
    Queries are recursively bisected along the first principal axis of their most frequent terms.
    """
    num_queries = len(offsets) - 1
    query_freqs = np.bincount(terms)
    top_terms = np.argsort(-query_freqs, kind="stable")[:_ORDERING_TERMS]
    term_to_column = np.full(len(query_freqs), len(top_terms), np.int16)
    term_to_column[top_terms] = np.arange(len(top_terms))
    term_matrix = np.zeros((num_queries, len(top_terms) + 1), bool)
    term_matrix[segment_ids(np.diff(offsets)), term_to_column[terms]] = True

    def bisect_queries(query_ids: np.ndarray) -> np.ndarray:
        if len(query_ids) <= _QUERIES_AT_ONCE:
            return query_ids
        sorted_ids = query_ids[
            np.argsort(
                _project_on_principal_axis(term_matrix[query_ids]), kind="stable"
            )
        ]
        mid = math.ceil(len(query_ids) / _QUERIES_AT_ONCE) // 2 * _QUERIES_AT_ONCE
        return np.concatenate(
            [bisect_queries(sorted_ids[:mid]), bisect_queries(sorted_ids[mid:])]
        )

    return bisect_queries(np.arange(num_queries))


def _project_on_principal_axis(term_matrix: np.ndarray) -> np.ndarray:
    """Project L2-normalised rows onto their first principal axis, estimated by power iteration."""
    points = term_matrix / np.sqrt(term_matrix.sum(1, dtype=np.float32, keepdims=True))
    points -= points.mean(0)
    projection = points @ points[0]
    for _ in range(_POWER_ITERATIONS):
        projection = points @ (projection @ points)
        projection /= np.abs(projection).max() or 1
    return projection


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
