"""Vectorized word splitting and hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.arrays import counts_to_offsets, byte_strings

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_bytes(values: Collection[bytes], seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    hashes = map(xxhash.xxh3_64_intdigest, values, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(values))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a 64-bit hash, using SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes, indexed by start position."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span += step
    return hashes


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(counts)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(byte_strings(self.distinct), seed)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )
