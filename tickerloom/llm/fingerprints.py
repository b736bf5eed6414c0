"""Locality-sensitive text digests, where similar texts get similar digests.

The scheme follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but the digests
are not compatible with TLSH. Byte triplets from a sliding window are hashed into buckets and
counted. A digest encodes the quartile of each bucket's count, the ratios between the quartiles, and
the text length. It is hex-encoded: two digits for the length, one for each of two quartile ratios,
then two bit planes with one bit per bucket, for "above the median" and "within the interquartile
range".
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    conv,
    least,
    length,
    lit,
    sequence,
    substring,
    when,
)

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.arrays import (
    byte_lengths,
    flatten_binary,
    slice_by_size,
    offsets_to_row_indices,
)
from tickerloom.llm.columns import text_column, with_computed_columns

BUCKETS = 256

_WINDOW = 5
# A triplet is a window's last byte plus two of the preceding four, given here by position.
_TRIPLETS = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3))
_HEADER_DIGITS = 4
_LENGTH_BINS_PER_DOUBLING = 4

# Windows processed per chunk, so the working set fits in the CPU cache regardless of text length.
_CHUNK_SIZE = 2**16


def fingerprint_documents(
    docs: DataFrame,
    text: Column | None = None,
    name: str = "fingerprint",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add a digest of each document's full text, or of another string column, without a shuffle.

    `buckets` must be a power of two from 32 to 4,096; a digest has 4 + `buckets` / 2 hex digits.
    Equal texts have equal digests, and null text is treated as empty. Texts of any length get a
    digest, though it carries little information for very short ones. Null ids and duplicate rows
    pass through, and empty input produces empty output.
    """
    if buckets.bit_count() != 1 or not 32 <= buckets <= 4096:
        raise ValueError("The buckets must be a power of two from 32 to 4096.")
    input_col = text_column() if text is None else text
    return with_computed_columns(
        docs,
        input_col,
        lambda texts: [compute_digests(texts, buckets)],
        f"`{name}` string",
    )


def digest_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 for equal digests to at most 1.

    The result is null if either digest is null or their sizes differ. Each bucket contributes its
    difference in quartiles, except that lowest versus highest counts as 6. The sum is normalised
    by 2 per bucket, slightly more than unrelated digests score. Each doubling of text length adds
    0.05, and each 1/16 of difference in a quartile ratio adds 0.01.
    """
    plane_digits = ((length(left) - _HEADER_DIGITS) / 2).cast("int")

    def parse_hex_fields(start: Column | int, digits: int) -> list[Column]:
        fields = (substring(digest, start + 1, digits) for digest in (left, right))
        return [conv(field, 16, 10).cast("long") for field in fields]

    def abs_diff(start: int, digits: int) -> Column:
        left_value, right_value = parse_hex_fields(start, digits)
        return F.abs(left_value - right_value)

    def add_bucket_distances(acc: Column, offset: Column) -> Column:
        left_bits, right_bits = parse_hex_fields(_HEADER_DIGITS + offset, 8)
        median_diff = left_bits.bitwiseXOR(right_bits)
        left_bits, right_bits = parse_hex_fields(
            _HEADER_DIGITS + plane_digits + offset, 8
        )
        opposite_extremes = median_diff.bitwiseAND(
            bitwise_not(left_bits.bitwiseOR(right_bits))
        )
        hamming_distance = bit_count(median_diff) + bit_count(
            left_bits.bitwiseXOR(right_bits)
        )
        return acc + hamming_distance + 5 * bit_count(opposite_extremes)

    body_distance = aggregate(
        sequence(lit(0), plane_digits - 1, lit(8)), lit(0), add_bucket_distances
    )
    header_distance = (
        abs_diff(0, 2) / (20 * _LENGTH_BINS_PER_DOUBLING)
        + (abs_diff(2, 1) + abs_diff(3, 1)) / 100
    )
    distance = least(body_distance / (8 * plane_digits) + header_distance, lit(1.0))
    return when((length(left) == length(right)) & (plane_digits > 0), distance)


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the similarity of two digests, defined as `1 - digest_distance`."""
    return 1 - digest_distance(left, right)


def compute_digests(texts: pa.Array, buckets: int = BUCKETS) -> pa.Array:
    """Return the hex digest of each text."""
    lengths, digests = byte_lengths(texts), []
    for chunk in slice_by_size(lengths + buckets, _CHUNK_SIZE):
        encoded = _encode_digests(bucket_counts(texts[chunk], buckets), lengths[chunk])
        digests += [row.tobytes().hex() for row in encoded]
    return pa.array(digests, pa.string())


def bucket_counts(texts: pa.Array, buckets: int) -> np.ndarray:
    """Count the triplets in each bucket for each text. Texts are zero-padded on both sides."""
    offsets, data = flatten_binary(texts)
    padded = np.insert(data, np.repeat(offsets, _WINDOW - 1), 0)
    offsets = offsets + (_WINDOW - 1) * np.arange(len(offsets))
    counts = np.zeros(len(texts) * buckets, np.int64)
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        row_starts = (
            offsets_to_row_indices(np.clip(offsets, start, start + _CHUNK_SIZE)).astype(
                np.uint32
            )
            * buckets
        )
        chunk = padded[start : start + _CHUNK_SIZE + _WINDOW - 1].astype(np.uint32)
        *preceding, last = (chunk[i : i + len(row_starts)] for i in range(_WINDOW))
        for salt, (first, second) in enumerate(_TRIPLETS, start=1):
            hashes = _mix_hash32(
                preceding[first] << 16 | preceding[second] << 8 | last | salt << 24
            )
            flat_indices = row_starts + (hashes >> (33 - buckets.bit_length()))
            counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(len(texts), buckets)


def _mix_hash32(values: np.ndarray) -> np.ndarray:
    """Hash 32-bit values in place so the upper bits are well mixed. Uses MurmurHash3 constants."""
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    return values


def _encode_digests(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode bucket counts and text lengths as one row of digest bytes per text."""
    quarter = counts.shape[1] // 4
    q1, median, q3 = np.sort(counts, axis=1).T[quarter - 1 : -1 : quarter, :, None]
    ratios = [
        np.minimum(16 * quartile // np.maximum(q3, 1), 15) for quartile in (q1, median)
    ]
    parts = [
        (_LENGTH_BINS_PER_DOUBLING * np.log2(lengths + 1))[:, None],
        ratios[0] << 4 | ratios[1],
        np.packbits(counts > median, axis=1),
        np.packbits((counts > q1) & (counts <= q3), axis=1),
    ]
    return np.hstack([part.astype(np.uint8) for part in parts])
