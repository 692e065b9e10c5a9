"""Align the tokens of two tokenizers by the bytes they cover in a text."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lendhall.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from lendhall.llm.texts import TextBatch
from lendhall.llm.token_bytes import Encoder, is_non_space_char_end, word_starts
from lendhall.llm.word_cache import WordCache

_WORDS_PER_CALL = 32
# Padding word that can precede any word and follow any word ending in a non-whitespace character.
_FILLER_BYTES = np.frombuffer(b" a", np.uint8)


@dataclass(frozen=True)
class TokenLinks:
    """Pairs of overlapping tokens in a batch. Text ``i`` has links ``offsets[i]:offsets[i + 1]``.

    Each link pairs token ids ``a`` and ``b``. At least one of the two tokens ends at each link, and
    an alignment group ends where both do.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    offsets: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the links selected by ``mask`` in each text."""
        return segment_sums(mask, self.offsets)

    def sides(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the token ids and per-group token counts for tokenizers A and B."""
        ends_group, result = self.ends_a & self.ends_b, []
        for ids, is_end in ((self.a, self.ends_a), (self.b, self.ends_b)):
            ends = np.flatnonzero(is_end)
            result.append(
                (ids.take(ends), np.diff(np.flatnonzero(ends_group[ends]), prepend=-1))
            )
        return result

    def notation(self) -> list[bytes]:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, with decimal ids."""
        (a, sizes_a), (b, sizes_b) = self.sides()
        group_ends = np.cumsum(sizes_a + sizes_b)
        # Each token takes eight bytes: its digits, NUL padding (stripped below) and a separator.
        slots = np.empty(len(a) + len(b), "<u8")
        digit_table = _pack_bits(
            int(max(a.max(initial=0), b.max(initial=0))).bit_length()
        )
        slots[concat_ranges(group_ends - sizes_b - sizes_a, sizes_a)] = (
            digit_table.take(a)
        )
        slots[concat_ranges(group_ends - sizes_b, sizes_b)] = digit_table.take(b)
        separators = slots.view(np.uint8)[7::8]
        separators[group_ends - sizes_b - 1], separators[group_ends - 1] = ord(
            "|"
        ), ord(";")
        bounds = lengths_to_offsets(self.count(self.ends_a) + self.count(self.ends_b))
        return [
            row.tobytes().translate(None, b"\0")[:-1]
            for row in np.split(slots, bounds[1:-1])
        ]


@lru_cache(maxsize=4)
def _pack_bits(bits: int) -> np.ndarray:
    slots = (
        str(token_id).encode().ljust(7, b"\0") + b"," for token_id in range(2**bits)
    )
    return np.frombuffer(b"".join(slots), "<u8")


class TokenLinker:
    """Aligns the tokens of each space-prefixed text, word by word if that gives the same result.

    Internally, a link is packed into two 32-bit halves, each holding ``2 * token_id + is_end``.
    """

    def __init__(self, a: Encoder, b: Encoder):
        self._encoders = a, b
        is_wordwise = a.is_wordwise and b.is_wordwise
        self._cache = WordCache(self._link_words, np.uint64) if is_wordwise else None

    def link(self, texts: TextBatch) -> TokenLinks:
        """Align each text. Texts that are empty or fail either round trip have no links."""
        shifts = np.arange(len(texts) + 1)
        prefixed = TextBatch(
            np.insert(texts.data, texts.offsets[:-1], ord(" ")), texts.offsets + shifts
        )
        if self._cache is None:
            starts = prefixed.offsets[:-1]
            links, ends = self._link_whole(prefixed)
            link_offsets = np.searchsorted(ends, prefixed.offsets, "right")
        else:
            starts = word_starts(prefixed)
            lengths = np.diff(starts, append=len(prefixed.data))
            links, link_offsets = self._cache.look_up(prefixed.data, starts, lengths)

        word_offsets = np.searchsorted(starts, prefixed.offsets)
        counts = np.diff(link_offsets[word_offsets])
        is_valid = (segment_sums(np.diff(link_offsets) == 0, word_offsets) == 0) & (
            texts.lengths > 0
        )
        packed = links[np.repeat(is_valid, counts)].view(np.uint32)
        a, b = packed[0::2], packed[1::2]
        return TokenLinks(
            a >> 1,
            b >> 1,
            a & 1 == 1,
            b & 1 == 1,
            lengths_to_offsets(counts * is_valid),
        )

    def _link_whole(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return links and their end offsets for texts that round-trip through both tokenizers."""
        tokens = [encoder.tokens(texts) for encoder in self._encoders]
        is_lossless = tokens[0].is_faithful & tokens[1].is_faithful
        skipped_bytes = np.cumsum(texts.lengths * ~is_lossless)
        ids = [batch.ids[np.repeat(is_lossless, batch.counts)] for batch in tokens]
        is_end = np.zeros((2, len(texts.data) + 1), bool)
        for side, encoder in enumerate(self._encoders):
            shifts = np.repeat(skipped_bytes, tokens[side].counts * is_lossless)
            is_end[side, np.cumsum(encoder.entries.lengths[ids[side]]) + shifts] = True

        ends = np.flatnonzero(is_end[0] | is_end[1])
        packed = np.empty((len(ends), 2), np.uint32)
        for side, end_flags in enumerate(is_end[:, ends]):
            packed[:, side] = (
                2 * ids[side][np.cumsum(end_flags) - end_flags] + end_flags
            )
        return packed.view(np.uint64).ravel(), ends

    def _link_words(
        self, words: TextBatch, words_per_call: int = _WORDS_PER_CALL
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return links and per-word offsets, concatenating words to reduce tokenizer calls."""
        is_chunk_start = np.arange(len(words)) % words_per_call == 0
        is_chunk_start[1:] |= ~is_non_space_char_end(words.data)[
            words.offsets[1:-1] - 1
        ]
        needs_filler = is_chunk_start | (words.data[words.offsets[:-1]] != ord(" "))
        filler_positions = np.repeat(
            words.offsets[:-1][needs_filler], len(_FILLER_BYTES)
        )
        data = np.insert(
            words.data, filler_positions, np.tile(_FILLER_BYTES, needs_filler.sum())
        )
        starts = words.offsets[:-1] + len(_FILLER_BYTES) * np.cumsum(needs_filler)

        chunks = TextBatch(
            data, np.append(starts[is_chunk_start] - len(_FILLER_BYTES), len(data))
        )
        links, ends = self._link_whole(chunks)
        link_starts = np.searchsorted(ends, starts, "right")
        counts = np.searchsorted(ends, starts + words.lengths, "right") - link_starts
        if words_per_call > 1 and not counts.all():
            # A word that fails to round-trip invalidates its whole chunk, so retry word by word.
            return self._link_words(words, 1)
        return links[concat_ranges(link_starts, counts)], lengths_to_offsets(counts)
