"""Shared utilities for byte-level tokenizers: vocabulary paths and a per-word encoding cache.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, the layout
that training jobs memory-map.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import build_binary_column, byte_strings, flatten_binary
from tickerloom.llm.words import is_space

ID_TYPE = "<u4"
ID_BYTES = 4

# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_ENTRY_OVERHEAD_BYTES = 120


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts word by word, caching up to roughly `max_bytes` of words and token ids.

    Each word includes its leading whitespace. With the GPT-2 split pattern, a pre-token never
    crosses from non-whitespace into whitespace, so words can be encoded independently.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[bytes]],
        max_bytes: int = 64 * 2**20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text yields no tokens."""
        text_offsets, data = flatten_binary(texts)
        word_offsets = _word_boundaries(text_offsets, data)
        words = build_binary_column(word_offsets, data).dictionary_encode()
        word_ids = pa.array(
            self._look_up(byte_strings(words.dictionary)), pa.large_binary()
        )
        id_offsets, ids = flatten_binary(word_ids.take(words.indices))
        return build_binary_column(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        if self._known_bytes > self._max_bytes:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            ids = self._encode_words([word.decode(errors="replace") for word in misses])
            cache.update(zip(misses, ids))
            self._known_bytes += sum(map(len, misses)) + sum(map(len, ids))
            self._known_bytes += _ENTRY_OVERHEAD_BYTES * len(misses)
        return [cache[word] for word in words]


def _word_boundaries(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of whitespace after unambiguous non-whitespace."""
    spaces = np.flatnonzero(is_space(data))
    last = data.take(spaces - 1, mode="clip")
    second_last = data.take(spaces - 2, mode="clip")
    is_ambiguous = (last <= 0x20) | (
        (last >= 0x80) & np.isin(second_last, _WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~is_ambiguous]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
