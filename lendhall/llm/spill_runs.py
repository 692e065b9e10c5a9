"""Sorted, compressed spill runs of (pair, document) records, and their k-way merge.

A record counts the occurrences of one id pair in one document. A run is stored as two columns:
``pairs`` holds each distinct pair with its total count, and ``records`` holds the per-document
counts. Merging reads only ``pairs``. Pairs are sorted by major id, so those that share a major id
are contiguous.
"""

import heapq
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard

from lendhall.llm.arrays import changes, value_counts

ID_BITS = 20
DOCUMENT_BITS = 23
# The low bits of the major id determine the partition.
RADIX_BITS = 6

_ENTRY_STRUCT = struct.Struct("<qq")
_READ_BYTES = 1024 * _ENTRY_STRUCT.size


class SpillRun(NamedTuple):
    partition: int
    pairs: bytes
    records: bytes


class MergedPair(NamedTuple):
    """A pair, its total count across the merged runs, and the indices of the runs containing it."""

    pair: int
    count: int
    holders: list[int]


def encode_record_keys(
    major: np.ndarray, minor: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Pack each occurrence into an integer that sorts by partition, major id, minor id and document."""
    if max(major.max(initial=0), minor.max(initial=0)) >= 2**ID_BITS:
        raise ValueError(f"ids must be below {2**ID_BITS}")
    rotated = (major % 2**RADIX_BITS) << (ID_BITS - RADIX_BITS) | major >> RADIX_BITS
    return (rotated.astype(np.int64) << ID_BITS | minor) << DOCUMENT_BITS | doc_ids


def build_sorted_runs(keys: np.ndarray) -> Iterator[SpillRun]:
    """Sort keys from ``encode_record_keys`` into one run per non-empty partition."""
    keys, counts = value_counts(keys)
    partition_starts = np.flatnonzero(
        changes(keys >> (DOCUMENT_BITS + 2 * ID_BITS - RADIX_BITS))
    )
    for start, end in pairwise([*partition_starts, len(keys)]):
        run_keys = keys[start:end]
        run_counts = counts[start:end]
        pairs = run_keys >> DOCUMENT_BITS
        doc_ids = run_keys & (2**DOCUMENT_BITS - 1)
        is_pair_start = changes(pairs)
        pair_starts = np.flatnonzero(is_pair_start)
        deltas = np.where(is_pair_start, doc_ids, np.diff(doc_ids, prepend=0))
        fields = np.column_stack([2 * deltas + is_pair_start, run_counts]).astype("<u4")
        yield SpillRun(
            int(pairs[0] >> (2 * ID_BITS - RADIX_BITS)),
            _compress_ints(
                np.column_stack(
                    [pairs[pair_starts], np.add.reduceat(run_counts, pair_starts)]
                )
            ),
            # Transpose into byte planes so that the mostly zero high bytes compress well.
            zstandard.compress(fields.view(np.uint8).T.tobytes(), 1),
        )


def merge(runs: Sequence[bytes]) -> Iterator[MergedPair]:
    """Merge ``pairs`` columns and sum the counts per pair, streaming each run to bound memory."""

    def read_entries(run_index: int) -> Iterator[tuple[int, int, int]]:
        reader = zstandard.ZstdDecompressor().stream_reader(runs[run_index])
        while chunk := reader.read(_READ_BYTES):
            for pair, count in _ENTRY_STRUCT.iter_unpack(chunk):
                yield pair, run_index, count

    for pair, group in groupby(
        heapq.merge(*map(read_entries, range(len(runs)))), itemgetter(0)
    ):
        _, run_indices, counts = zip(*group)
        yield MergedPair(pair, sum(counts), run_indices)


def serialize_merged_run(merged_pairs: Iterable[MergedPair]) -> bytes:
    """Serialize merged pairs as a ``pairs`` column for the next merge pass."""
    return _compress_ints(
        np.fromiter((entry[:2] for entry in merged_pairs), (np.int64, 2))
    )


def with_verdicts(
    merged_pairs: Iterable[MergedPair],
) -> Iterator[tuple[MergedPair, int]]:
    """Yield each pair with its verdict, packed as ``2 * count + is_max``.

    ``is_max`` is 1 if no pair with the same major id has a higher count.
    """
    for _, group in groupby(merged_pairs, lambda entry: entry.pair >> ID_BITS):
        entries = list(group)
        max_count = max(entry.count for entry in entries)
        yield from (
            (entry, 2 * entry.count + (entry.count == max_count)) for entry in entries
        )


def split_verdicts_by_run(
    pair_verdicts: Iterable[tuple[MergedPair, int]], num_runs: int
) -> list[bytes]:
    """Return one compressed column per input run with the verdicts for its pairs, in pair order."""
    verdicts_by_run = [array("q") for _ in range(num_runs)]
    for entry, verdict in pair_verdicts:
        for run_index in entry.holders:
            verdicts_by_run[run_index].append(verdict)
    return [_compress_ints(np.asarray(verdicts)) for verdicts in verdicts_by_run]


def compute_contributions(
    records: bytes, verdicts: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a run's records and compute each record's contribution to its document's totals.

    Returns:
        Three arrays with one element per record: the document id; the occurrence count if the pair
        is a most frequent one for its major id, otherwise zero; and the occurrence count
        multiplied by the pair's total count.
    """
    byte_planes = np.frombuffer(zstandard.decompress(records), np.uint8).reshape(8, -1)
    flagged_deltas, counts = (
        np.ascontiguousarray(byte_planes.T).view("<u4").T.astype(np.int64, order="C")
    )
    deltas = flagged_deltas >> 1
    pair_starts = np.flatnonzero(flagged_deltas & 1 == 1)
    group_sizes = np.diff(pair_starts, append=len(deltas))
    prefix_sums = np.cumsum(deltas)
    doc_ids = prefix_sums - np.repeat((prefix_sums - deltas)[pair_starts], group_sizes)
    record_verdicts = np.repeat(decompress_ints(verdicts), group_sizes)
    return doc_ids, counts * (record_verdicts & 1), counts * (record_verdicts >> 1)


def decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), "<i8")


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").tobytes(), 1)
