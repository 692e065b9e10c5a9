"""Blocking keys and similarity measures for fuzzy string matching with equi-joins."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    char_length,
    concat,
    lit,
    pandas_udf,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    substr,
    transform,
    xxhash64,
)

_SKETCH_WORDS = 4


def deletion_keys(text: Column) -> Column:
    """Return hashes of the string and of each of its single-character deletions.

    Two strings with an edit distance of at most 1 always share a key.
    """
    positions = sequence(lit(0), char_length(text))
    variant_hashes = transform(
        positions,
        lambda pos: xxhash64(concat(F.left(text, pos), substr(text, pos + 2))),
    )
    return array_distinct(variant_hashes)


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points in ``text``."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...)).")))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def parity_sketch(items: Column) -> Column:
    """Build a 256-bit sketch of a set, in which each item flips the bit selected by its hash."""
    bit_positions = transform(
        items, lambda item: pmod(F.hash(item), lit(64 * _SKETCH_WORDS))
    )

    def build_word(word_index: int) -> Column:
        word_bits = F.filter(
            bit_positions, lambda bit: shiftright(bit, 6) == word_index
        )
        one = lit(1).cast("bigint")
        zero = lit(0).cast("bigint")
        return aggregate(
            word_bits,
            zero,
            lambda acc, bit: acc.bitwiseXOR(call_function("shiftleft", one, bit)),
        )

    return array(*map(build_word, range(_SKETCH_WORDS)))


def symmetric_difference_lower_bound(
    left: Column, right: Column, num_words: int = _SKETCH_WORDS
) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, given their parity sketches."""
    return sum(bit_count(left[i].bitwiseXOR(right[i])) for i in range(num_words))


def minhash_bands(items: Column, num_bands: int, rows_per_band: int) -> Column:
    """Return one MinHash LSH key per band for a non-empty set.

    Two sets with Jaccard similarity ``j`` collide in a band with probability ``j ** rows_per_band``.
    """

    @pandas_udf("array<bigint>")
    def band_keys(hashed_sets: pd.Series) -> pd.Series:
        hashes = np.concatenate(hashed_sets.tolist()).view(np.uint64)
        sizes = hashed_sets.map(len).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        # Multiplying by an odd number permutes the 64-bit hashes.
        odd_multipliers = np.random.PCG64(0).random_raw(
            (num_bands, rows_per_band)
        ) | np.uint64(1)
        keys = np.zeros((num_bands, len(sizes)), np.uint64)
        for band, multipliers in enumerate(odd_multipliers):
            for multiplier in multipliers:
                keys[band] += np.minimum.reduceat(hashes * multiplier, offsets)
        return pd.Series(list(np.ascontiguousarray(keys.T).view(np.int64)))

    return band_keys(transform(items, lambda item: xxhash64(item)))
