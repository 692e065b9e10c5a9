"""Word shingles and their circulant MinHash signatures.

Follows Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An
initial permutation removes any structure in the set. A second permutation, circularly shifted by
one position per coordinate, replaces the hundreds of independent permutations of classical MinHash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendhall.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    value_counts,
)
from lendhall.llm.texts import TextBatch, span_hashes

_SHINGLES_PER_STEP = 1024


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ASCII-lowercased ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    return set(_iter_shingles(text, width))


def _iter_shingles(text: bytes, width: int) -> Iterator[tuple[bytes, ...]]:
    words = text.lower().split()
    return zip(*(words[shift:] for shift in range(min(width, len(words)))))


def hash_shingles(
    texts: TextBatch, width: int, word_bits: int = 64
) -> Iterator[np.ndarray]:
    """Yield an array for each text, with one 64-bit hash per distinct shingle.

    The hash is fast but not collision-resistant, so correctness does not depend on it. Colliding
    shingles within a text are distinguished by their words and given a sequence number. Two texts
    therefore share at least as many hashes as shingles, and a collision can only overestimate their
    similarity.
    """
    words = texts.words()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes = span_hashes(texts.lowered().data, words.starts, words.lengths)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = word_hashes >> (
        64 - word_bits
    )
    hashes = padded_hashes
    for shift in range(1, width):
        hashes = mix64(hashes[:-1]) + padded_hashes[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for text, start, num_shingles in zip(
        texts, offsets.tolist(), shingle_counts.tolist()
    ):
        text_hashes = np.sort(hashes[start : start + num_shingles])
        if not changes(text_hashes).all():
            positions = dict(zip(_iter_shingles(text, width), count(start))).values()
            unique_hashes, hash_counts = value_counts(
                hashes[np.fromiter(positions, np.int64)]
            )
            text_hashes = np.repeat(unique_hashes, hash_counts) + mix64(
                concat_ranges(0, hash_counts) << 32
            )
        yield text_hashes


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of ``bands * rows`` coordinates and their LSH bucket keys.

    Sets with Jaccard similarity ``s`` share no band with probability ``(1 - s**rows) ** bands``.
    With the defaults, this false negative rate is 2e-6 at ``s = 0.75`` and 5e-9 at ``s = 0.8``.
    """

    bands: int = 48
    rows: int = 5
    universe: int = 2**20
    seed: int = 0

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of shingle hashes.

        Coordinate ``k`` is the minimum of ``second_perm[(first_perm[x] + k) % universe]`` over the
        set.
        """
        first_perm, shifted_perms = _generate_permutations(
            self.universe, self.bands * self.rows, self.seed
        )
        indices = first_perm[hashes % self.universe]
        batch_starts = range(0, len(indices), _SHINGLES_PER_STEP)
        return np.minimum.reduce(
            [
                shifted_perms[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0)
                for start in batch_starts
            ]
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into an LSH bucket key. An empty set has no keys."""
        if not len(hashes):
            return np.empty(0, np.int64)
        signature = self.signature(hashes)
        coordinate_hashes = mix64(np.arange(len(signature)) * self.universe + signature)
        return (
            coordinate_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        )


@lru_cache(maxsize=2)
def _generate_permutations(
    universe: int, coordinates: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a sliding-window view of the second.

    Row ``x`` of the view holds every shift of the second permutation at ``x``. Each worker generates
    the permutations from the seed, so they never need to be broadcast.
    """
    rng = np.random.default_rng(seed)
    first_perm, second_perm = (
        rng.permutation(universe).astype(np.int32) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.resize(second_perm, universe + coordinates - 1), coordinates
    )
