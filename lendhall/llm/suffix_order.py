"""Suffix array construction from a prefix-free parse.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Each phrase ends with a
trigger string and contains no other, so no phrase suffix that includes the trigger is a prefix of
another. Two text suffixes can therefore be compared by their first phrase suffixes in the
dictionary, with ties broken by the parse suffixes that follow. Only the distinct phrases and one
suffix per phrase occurrence need sorting, which is cheap for repetitive text.

Suffixes are sorted only to a depth of one window, which is enough to find identical windows.
"""

from typing import NamedTuple

import numpy as np

from lendhall.llm.arrays import changes, segment_ids, concat_ranges
from lendhall.llm.phrases import PrefixFreeParse, PrefixFreeParser, extract_spans
from lendhall.llm.texts import TextBatch


class WindowOrder(NamedTuple):
    """Windows sorted in lexicographic byte order.

    ``suffix_array`` holds the window indices, and ``differs`` flags the first entry in each group
    of identical windows.
    """

    suffix_array: np.ndarray
    differs: np.ndarray


def sort_windows(texts: TextBatch, parser: PrefixFreeParser) -> WindowOrder:
    """Sort all windows of the texts. Windows are indexed by text, then by offset within the text."""
    length, parse = parser.length, parser.parse(texts)
    dictionary = parse.dictionary
    phrase_ids = parse.ids.data
    dictionary_ranks = suffix_ranks(dictionary, length)
    parse_ranks, lcp = _sort_parse(
        parse, dictionary_ranks[dictionary.offsets[:-1]], length
    )

    # Assign each window to the last phrase that starts at or before it.
    strides = np.diff(parse.starts, append=len(texts.data))
    remaining_windows = (
        np.repeat(texts.offsets[1:], parse.ids.lengths) - parse.starts - length + 1
    )
    window_counts = np.clip(remaining_windows, 0, strides)
    phrase_indices = segment_ids(window_counts)
    offsets = concat_ranges(0, window_counts)
    dictionary_keys = dictionary_ranks[
        np.repeat(dictionary.offsets[phrase_ids], window_counts) + offsets
    ]
    parse_keys = np.repeat(np.roll(parse_ranks, -1), window_counts)
    suffix_array = np.argsort(dictionary_keys * len(parse_ranks) + parse_keys)

    # Adjacent windows with the same phrase suffix are identical if the longest common prefix (LCP)
    # of the following parse suffixes covers the rest of the window.
    differs = changes(dictionary_keys[suffix_array])
    extends_past_phrase = (
        np.repeat(dictionary.lengths[phrase_ids], window_counts) - offsets < length
    )
    ties = np.flatnonzero(~differs & extends_past_phrase[suffix_array])
    previous = suffix_array[ties - 1]
    current = suffix_array[ties]
    remaining_bytes = length - strides[phrase_indices[current]] + offsets[current]
    differs[ties] = (
        _range_minima(lcp, parse_keys[previous], parse_keys[current]) < remaining_bytes
    )
    return WindowOrder(suffix_array, differs)


def suffix_ranks(texts: TextBatch, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of byte or phrase-rank sequences by prefix doubling.

    Suffixes stop at text boundaries, and those with the same first ``depth`` symbols share a rank.
    Each round packs as many ranks as fit into one sort key, so the sorted prefix length usually
    more than doubles.
    """
    suffix_lengths = np.repeat(texts.offsets[1:], texts.lengths) - np.arange(
        len(texts.data)
    )
    ranks = texts.data.astype(np.int64) + 1
    sorted_depth = 1
    while sorted_depth < min(depth, suffix_lengths.max(initial=0)):
        rank_bits = int(ranks.max()).bit_length()
        next_depth = min(depth, sorted_depth * (63 // rank_bits))
        keys = ranks
        for offset in range(sorted_depth, next_depth, sorted_depth):
            shift = min(offset, next_depth - sorted_depth)
            keys = (keys << rank_bits) | np.where(
                suffix_lengths > shift, np.roll(ranks, -shift), 0
            )
        order = np.argsort(keys)
        ranks[order] = np.cumsum(changes(keys[order]))
        sorted_depth = next_depth
    return ranks


def _sort_parse(
    parse: PrefixFreeParse, phrase_ranks: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's inverse suffix array and its longest common prefix (LCP) array in bytes.

    Because phrases are prefix-free, sequences of phrase ranks sort in the same order as the texts
    they encode. LCP values are only counted until they reach ``depth``.
    """
    _, sorted_phrase_ids, symbols = np.unique(
        phrase_ranks, return_index=True, return_inverse=True
    )
    symbols = symbols[parse.ids.data]
    suffix_array = np.argsort(
        suffix_ranks(TextBatch(symbols, parse.ids.offsets), depth)
    )

    sizes = np.minimum(parse.dictionary.lengths[sorted_phrase_ids], depth)
    sorted_phrases = extract_spans(
        parse.dictionary.data, parse.dictionary.offsets[sorted_phrase_ids], sizes
    )
    is_last = np.zeros(len(symbols), bool)
    is_last[parse.ids.offsets[1:] - 1] = True

    # Advance each pair of adjacent suffixes past their common phrases, then look up the LCP of the
    # next two phrases in the dictionary.
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    active = np.arange(len(left))
    while len(active):
        active = active[symbols[left[active]] == symbols[right[active]]]
        is_done = (
            is_last[left[active]]
            | is_last[right[active]]
            | (sizes[symbols[left[active]]] == depth)
        )
        active = active[~is_done]
        left[active] += 1
        right[active] += 1
    left_symbols = symbols[left]
    right_symbols = symbols[right]
    phrase_lcp = _range_minima(
        _common_prefix_lengths(sorted_phrases), left_symbols, right_symbols
    )
    matched_bytes = parse.starts[left] - parse.starts[suffix_array[:-1]]
    return np.argsort(suffix_array), matched_bytes + np.where(
        left_symbols == right_symbols, sizes[left_symbols], phrase_lcp
    )


def _common_prefix_lengths(texts: TextBatch) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each text and the next."""
    lengths = texts.lengths
    padded = np.full((len(texts), lengths.max(initial=0) + 1), -1, np.int16)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = texts.data
    return ((padded[1:] != padded[:-1]) | (padded[1:] < 0)).argmax(axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` using a sparse table, or 0 if it is empty."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    pending = np.flatnonzero(ends > starts)
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[ends[pending] - starts[pending] >= width]
    return minima
