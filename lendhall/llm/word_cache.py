"""Cache per-word results, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np

from lendhall.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from lendhall.llm.texts import LOW_BYTE_MASKS, TextBatch

SLOTS = 2**21
CAPACITY = 2**23

# Each slot is four uint64s. The first three are the key: the word's bytes, with its length in the
# last byte. The fourth packs the offset and count of the word's values.
_KEY_BYTES = 24
_COUNT_BITS = 24


class WordCache:
    """Fixed-size, direct-mapped cache from short words to arrays of values.

    The hash only selects a slot. Lookups compare the full key, so collisions cause no false hits.
    """

    def __init__(
        self,
        compute: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
    ):
        """``compute`` maps a batch of words to their concatenated values and per-word offsets."""
        self._compute = compute
        self._slots = np.zeros((SLOTS, 4), np.uint64)
        self._values = np.empty(CAPACITY, dtype)
        self._used = 0

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return values and offsets for non-empty spans of ``data``, computing any cache misses."""
        if self._used > CAPACITY * 7 // 8:
            self._slots[:], self._used = 0, 0
        keys = _pack_keys(data, starts, lengths)
        slot_ids = (_hash_keys(keys) & (len(self._slots) - 1)).view(np.int64)
        slots = self._slots.take(slot_ids, axis=0)
        value_starts = (slots[:, 3] >> _COUNT_BITS).view(np.int64)
        counts = (slots[:, 3] & (2**_COUNT_BITS - 1)).view(np.int64)

        key_diffs = (
            (slots[:, 0] ^ keys[0]) | (slots[:, 1] ^ keys[1]) | (slots[:, 2] ^ keys[2])
        )
        misses = np.flatnonzero(key_diffs != 0)
        words = TextBatch(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        value_starts[misses], counts[misses] = self._learn(words)
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        # Insert only one word per slot, so a slot never mixes fields from colliding words.
        to_insert = cacheable[np.unique(slot_ids[cacheable], return_index=True)[1]]
        locations = (value_starts[to_insert] << _COUNT_BITS | counts[to_insert]).view(
            np.uint64
        )
        self._slots[slot_ids[to_insert]] = np.column_stack(
            [*keys[:, to_insert], locations]
        )
        return self._values.take(
            concat_ranges(value_starts, counts)
        ), lengths_to_offsets(counts)

    def _learn(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute and store each distinct word's values; return every word's offset and count."""
        encoded = words.to_arrow().dictionary_encode()
        values, offsets = self._compute(TextBatch.of(encoded.dictionary))
        offsets = offsets + self._used
        if offsets[-1] > len(self._values):
            self._values = np.resize(self._values, offsets[-1])
        self._values[self._used : offsets[-1]], self._used = values, offsets[-1]
        indices = encoded.indices.to_numpy()
        return offsets[indices], np.diff(offsets)[indices]


def _pack_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each span into three uint64s. Oversized spans get a key that never matches a slot."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = uint64_windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    for row in (1, 2):
        long_spans = np.flatnonzero(lengths > 8 * row)
        masks = LOW_BYTE_MASKS.take(lengths[long_spans] - 8 * row, mode="clip")
        keys[row, long_spans] = uint64_windows[starts[long_spans] + 8 * row] & masks
    keys[2] |= np.where(lengths < _KEY_BYTES, lengths, 0xFF).astype(np.uint64) << 56
    return keys


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys[0] + keys[1] * 0x9E3779B97F4A7C15 + keys[2] * 0xC2B2AE3D27D4EB4F)
