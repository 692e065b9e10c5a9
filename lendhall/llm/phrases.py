"""Content-defined chunking of texts, so that identical windows are split identically.

A window is a fixed-length substring identified by its start offset. Each window has an anchor
(its minimizer): the leftmost substring with the lowest hash. Identical windows have the same
anchor at the same relative offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendhall.llm.arrays import (
    changes,
    lengths_to_offsets,
    segment_ids,
    split_by_budget,
    concat_ranges,
)
from lendhall.llm.texts import CHUNK_BYTES, TextBatch, rolling_hashes, span_hashes


class Windows(NamedTuple):
    """Runs of windows. Run ``i`` has start offsets ``range(starts[i], ends[i])`` in ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, length: int) -> "Windows":
        """Return one run per text, covering all of its windows."""
        counts = np.maximum(texts.lengths - length + 1, 0)
        return cls(np.arange(len(texts)), np.zeros_like(counts), counts)


class AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor, with the hash of each anchor.

    ``firsts`` holds the start offset of each run in ``data``.
    """

    windows: Windows
    hashes: np.ndarray
    data: np.ndarray
    firsts: np.ndarray


def split_by_anchor(
    texts: TextBatch, windows: Windows, length: int, anchor_width: int
) -> Iterator[AnchoredRuns]:
    """Split runs of windows by their ``anchor_width``-byte anchor, in chunks of bounded size."""
    rows, starts, ends = _split_long_runs(windows)
    sizes = ends - starts + length - 1
    for chunk in split_by_budget(sizes, CHUNK_BYTES):
        spans = zip(
            (texts.offsets[rows[chunk]] + starts[chunk]).tolist(), sizes[chunk].tolist()
        )
        data = np.concatenate(
            [texts.data[start : start + size] for start, size in spans]
        )
        priorities = rolling_hashes(data, anchor_width).astype(np.uint64)
        keys = (priorities << 32) | np.arange(len(priorities), dtype=np.uint64)
        anchor_keys = _sliding_minima(keys, length - anchor_width + 1)

        offsets = lengths_to_offsets(sizes[chunk])
        limits = offsets[1:] - length + 1
        is_boundary = np.append(changes(anchor_keys), True)
        is_boundary[offsets[:-1]] = is_boundary[limits] = True
        boundaries = np.flatnonzero(is_boundary)
        span_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < limits[span_ids]
        run_starts = boundaries[:-1][in_bounds]
        run_ends = boundaries[1:][in_bounds]
        span_ids = span_ids[in_bounds]
        shift = (starts[chunk] - offsets[:-1])[span_ids]
        runs = Windows(rows[chunk][span_ids], run_starts + shift, run_ends + shift)
        anchor_offsets = (anchor_keys[run_starts] & 0xFFFFFFFF).astype(np.int64)
        hashes = span_hashes(
            data, anchor_offsets, np.full(len(anchor_offsets), anchor_width)
        ).view(np.int64)
        yield AnchoredRuns(runs, hashes, data, run_starts)


class PrefixFreeParse(NamedTuple):
    """Texts encoded as a ``dictionary`` of distinct phrases and a sequence of phrase ``ids`` each.

    ``starts`` holds the offset of each phrase occurrence in the texts' data buffer.
    """

    dictionary: TextBatch
    ids: TextBatch
    starts: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for windows of ``length`` bytes.

    A trigger is a short string whose rolling hash falls into the lowest ``1 / period`` of the hash
    range. A phrase runs from the start of one trigger to the end of the next, so adjacent phrases
    overlap. The first and last phrases of a text extend to its start and end.
    """

    length: int = 100
    period: int = 40

    @property
    def trigger_width(self) -> int:
        return 1 + self.length // 20

    def parse(self, texts: TextBatch) -> PrefixFreeParse:
        """Split texts into phrases at every trigger. Texts must be at least ``length`` bytes."""
        width = self.trigger_width
        is_phrase_start = np.zeros(len(texts.data), bool)
        hashes = rolling_hashes(texts.data, width)
        is_phrase_start[: len(hashes)] = hashes <= (2**32 - 1) // self.period
        is_phrase_start[texts.offsets[1:, None] - np.arange(1, width)] = False
        is_phrase_start[texts.offsets[:-1]] = True

        starts = np.flatnonzero(is_phrase_start)
        phrase_offsets = np.searchsorted(starts, texts.offsets)
        ends = np.roll(starts, -1) + width
        ends[phrase_offsets[1:] - 1] = texts.offsets[1:]
        phrases = (
            extract_spans(texts.data, starts, ends - starts)
            .to_arrow()
            .dictionary_encode()
        )
        ids = TextBatch(phrases.indices.to_numpy(), phrase_offsets)
        return PrefixFreeParse(TextBatch.of(phrases.dictionary), ids, starts)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> TextBatch:
    """Return the given spans of ``data`` as a batch with one text per span."""
    return TextBatch(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def _split_long_runs(windows: Windows) -> Windows:
    chunk_counts = -((windows.starts - windows.ends) // CHUNK_BYTES)
    run_ids = segment_ids(chunk_counts)
    starts = windows.starts[run_ids] + CHUNK_BYTES * concat_ranges(0, chunk_counts)
    return Windows(
        windows.rows[run_ids],
        starts,
        np.minimum(starts + CHUNK_BYTES, windows.ends[run_ids]),
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
