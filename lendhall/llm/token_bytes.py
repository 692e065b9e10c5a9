"""A common interface to ``tokenizers`` and SentencePiece that exposes the bytes of each token."""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendhall.llm.arrays import lengths_to_offsets, concat_ranges
from lendhall.llm.texts import TextBatch, between

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"


class TokenBatch(NamedTuple):
    """Concatenated token ``ids``, each text's token count, and whether each text round-trips."""

    ids: np.ndarray
    counts: np.ndarray
    is_faithful: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer for texts that begin with a space.

    Attributes:
        entries: The bytes of each token, indexed by id.
        is_wordwise: Whether splitting a text at ``word_starts`` and encoding each part is
            guaranteed to give the same ids as encoding the whole text, regardless of context.
    """

    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    entries: TextBatch
    is_wordwise: bool

    def tokens(self, texts: TextBatch) -> TokenBatch:
        encoded = self.encode([text.decode(errors="replace") for text in texts])
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        counts = np.fromiter(map(len, encoded), np.int64)
        token_lengths = self.entries.lengths[ids]
        data = self.entries.data[
            concat_ranges(self.entries.offsets[ids], token_lengths)
        ]
        decoded = TextBatch(
            data, lengths_to_offsets(token_lengths)[lengths_to_offsets(counts)]
        )
        is_lossless = pc.equal(decoded.to_arrow(), texts.to_arrow())
        return TokenBatch(ids, counts, is_lossless.to_numpy(zero_copy_only=False))


class TokenizerFile(Protocol):
    """The hashable contents of a tokenizer file, so executors do not need access to the file."""

    def load(self) -> Encoder: ...


@dataclass(frozen=True)
class ByteLevelFile:
    """A byte-level ``tokenizers`` vocabulary. Special tokens are encoded as plain text."""

    definition: str

    @classmethod
    def read(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def load(self) -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]

        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 0x100)
        )
        pieces = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        entries = [
            piece.translate(byte_decoder).encode("latin-1", "replace")
            for piece in pieces
        ]
        pre_tok = tokenizer.pre_tokenizer and json.loads(
            tokenizer.pre_tokenizer.__getstate__()
        )
        is_wordwise = (
            tokenizer.normalizer is None
            and bool(
                pre_tok and pre_tok["type"] == "ByteLevel" and pre_tok["use_regex"]
            )
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        return Encoder(encode, TextBatch.of(pa.array(entries)), is_wordwise)


@dataclass(frozen=True)
class SentencePieceFile:
    """A SentencePiece model that adds its own leading space (dummy prefix) to each text."""

    model: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        return cls(Path(path).read_bytes())

    def load(self) -> Encoder:
        processor = SentencePieceProcessor(model_proto=self.model)

        def encode(texts: list[str]) -> list[list[int]]:
            return processor.encode([text[1:] for text in texts], num_threads=1)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        entries = TextBatch.of(
            pa.array(map(id_to_bytes, range(processor.get_piece_size())))
        )
        has_multiword_tokens = len(word_starts(entries)) > len(entries)
        return Encoder(encode, entries, not has_multiword_tokens)


def is_non_space_char_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end a one- or two-byte character known not to be whitespace."""
    mask = between(data, "!", "~")
    mask[1:] |= between(data[:-1], "\xc3", "\xdf")
    return mask


def word_starts(texts: TextBatch) -> np.ndarray:
    """Return the offsets of text starts and of word boundaries that tokens rarely cross.

    Texts must be non-empty. A boundary precedes a space or line feed that follows a non-whitespace
    character, and a comma or period that follows a lowercase letter.
    """
    prev, curr = texts.data[:-1], texts.data[1:]
    is_start = np.ones(len(texts.data), bool)
    is_start[1:] = ((curr == ord(" ")) | (curr == ord("\n"))) & is_non_space_char_end(
        prev
    )
    is_start[1:] |= ((curr == ord(",")) | (curr == ord("."))) & between(prev, "a", "z")
    is_start[texts.offsets[:-1]] = True
    return np.flatnonzero(is_start)
