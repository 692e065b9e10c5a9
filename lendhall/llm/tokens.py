"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from lendhall.llm.arrays import lengths_to_offsets
from lendhall.llm.texts import TextBatch, between, is_space
from lendhall.llm.word_cache import WordCache

# Normalizers whose output for a word does not depend on its context.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# First-stage pre-tokenizers that drop all whitespace and split letters from punctuation.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Delimits words that are encoded in a single call. It cannot occur within a word.
_SEPARATOR = "\n"
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Read the file eagerly on the driver, so executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def size(self) -> int:
        """Return the highest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids and per-text offsets, adding no special token but ``end_id``."""
        ids, offsets = _load_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> "_Encoder":
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        _CachedWordEncoder
        if _supports_wordwise_encoding(json.loads(definition))
        else _Encoder
    )
    return encoder_cls(Tokenizer.from_str(definition))


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding word by word after ``_normalize_words`` always gives the same ids."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and {"type": "Lowercase"} in normalizers
        and first_step in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(re.fullmatch(r"[<\[][^\s.,]*", token) for token in added_tokens)
    )


def _normalize_words(texts: TextBatch) -> TextBatch:
    """Lowercase initial capitals and insert a space between a lowercase letter and ``,`` or ``.``.

    These variants account for about a third of all distinct words. A capital is only lowercased
    before a lowercase ASCII letter, because a combining mark may compose differently with the
    lowercase form.
    """
    data = texts.data.copy()
    is_lower = between(texts.data, "a", "z")
    data[1:-1] += (
        is_space(data[:-2]) & between(data[1:-1], "A", "Z") & is_lower[2:]
    ) * np.uint8(0x20)
    punct_idx = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        )
        + 1
    )
    offsets = texts.offsets + np.searchsorted(punct_idx, texts.offsets)
    return TextBatch(np.insert(data, punct_idx, 0x20), offsets)


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_all(list(texts))

    def _encode_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


class _CachedWordEncoder(_Encoder):
    """Caches recently seen words and encodes only cache misses, for a speedup of about 10x."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        tokenizer.add_special_tokens([_SEPARATOR])
        self._separator_id = tokenizer.token_to_id(_SEPARATOR)
        self._cache = WordCache(
            self._encode_words, np.min_scalar_type(self._separator_id)
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = _normalize_words(texts)
        words = texts.words()
        ids, offsets = self._cache.look_up(texts.data, words.starts, words.lengths)
        return ids.astype(np.uint32), offsets[words.offsets]

    def _encode_words(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        delimited = np.insert(words.data, words.offsets[1:], ord(_SEPARATOR))
        starts = (words.offsets + np.arange(len(words) + 1))[:-1:_WORDS_PER_CALL]
        ids, _ = self._encode_all(
            list(TextBatch(delimited, np.append(starts, len(delimited))))
        )
        word_ends = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )
