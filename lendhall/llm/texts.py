"""A batch of texts as one byte array, so that tasks can work on it without a loop over bytes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from lendhall.llm.arrays import lengths_to_offsets, split_by_budget, mix64, segment_sums

# Texts are worked on in slices of about this size, which keeps temporary arrays in the CPU's cache.
CHUNK_BYTES = 256 * 1024
# What a text costs in a slice besides its bytes. It limits a slice to 4,096 texts.
ROW_BYTES = 64

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64
_ROLLING_BASE = 0x9E3779B1


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | between(data, "\t", "\r")


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Whether each byte lies in an inclusive range of characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


class WordSpans(NamedTuple):
    """Where the words of a batch lie. Text ``i`` has those from ``offsets[i]`` to the next."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """The bytes of a string or binary column. A null becomes an empty text."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        edges = self.offsets.tolist()
        return (self.data[start:end].tobytes() for start, end in zip(edges, edges[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slices(self, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Self]]:
        """Consecutive groups of whole texts, each with the rows that it covers."""
        for rows in split_by_budget(self.lengths + ROW_BYTES, size):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are marked."""
        return segment_sums(marked, self.offsets)

    def without(self, marked: np.ndarray) -> Self:
        """The texts with the marked bytes cut out."""
        return TextBatch(
            self.data[~marked], lengths_to_offsets(self.lengths - self.count(marked))
        )

    def lowered(self) -> Self:
        """The texts with A to Z in lower case."""
        return TextBatch(
            self.data + between(self.data, "A", "Z") * np.uint8(0x20), self.offsets
        )

    def squeezed(self) -> Self:
        """The texts with each run of white space replaced by one space."""
        space = is_space(self.data)
        plain = TextBatch(np.maximum(self.data, space * np.uint8(0x20)), self.offsets)
        return plain.without(self._continues(space)[:-1])

    def words(self) -> WordSpans:
        """The maximal runs of bytes that are not white space."""
        solid = ~is_space(self.data)
        joined = self._continues(solid)
        starts = np.flatnonzero(solid & ~joined[:-1])
        ends = np.flatnonzero(solid & ~joined[1:]) + 1
        return WordSpans(starts, ends - starts, np.searchsorted(starts, self.offsets))

    def _continues(self, marked: np.ndarray) -> np.ndarray:
        """For each gap before, between and after the bytes: whether a marked run spans it."""
        spanned = np.zeros(len(marked) + 1, bool)
        spanned[1:-1] = marked[1:] & marked[:-1]
        spanned[self.offsets] = False
        return spanned


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span's bytes. Short spans are hashed together, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    seeds = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64(seeds ^ (eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    unfinished = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_SPAN_BYTES, 8):
        left = lengths[unfinished] - done
        more = eights[starts[unfinished] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[unfinished] = mix64(hashes[unfinished] ^ more)
        unfinished = unfinished[left > 8]
    for span in unfinished:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit Karp-Rabin hash of every ``width`` consecutive bytes, by where they start.

    Hashes of short windows are combined into those of windows twice as long.
    """
    symbols = data.astype(np.uint32) + 1
    hashes, covered = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * pow(_ROLLING_BASE, covered, 2**32) + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * _ROLLING_BASE + symbols[covered:]
            covered += 1
    return (hashes ^ (hashes >> 15)) * 0x85EBCA6B
