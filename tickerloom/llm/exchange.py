"""Distributed duplicate hash detection that shuffles only two or three bytes per hash.

Each block sorts its distinct fingerprints, partitions them by range, and sends them to each range's
owner as Golomb-coded deltas. The owner replies with one bit per fingerprint. See Sanders, Schlag
and Mueller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013).
There are no false negatives, but there are a few false positives, so matches must be verified.

When there are too many owners for every block to send to directly, messages go through relays. A
relay merges one range from a subset of senders and forwards it as if it were a block. This keeps
messages large enough to compress and limits fan-in: no task receives from every block, even for a
hash that occurs in all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    flatten_binary,
    concat_ranges,
    row_sums,
)
from tickerloom.session import checkpoint

# Target number of fingerprints per owner. The number of owners scales with the data.
HASHES_PER_OWNER = 2**19

# A sender may fan out to 2 ** MIN_HOP_BITS receivers, or more if each gets 2 ** _MESSAGE_BITS hashes.
MIN_HOP_BITS = 8
_MESSAGE_BITS = 7

LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Exchange:
    """Codec shared by senders and receivers. The Golomb divisor is `256 ** remainder_bytes`.

    The leading `owner_bits` of a fingerprint identify its range. If `relay_bits` is zero, each
    range has one owner. Otherwise it is shared by `2 ** relay_bits` relays, each of which
    subpartitions it by up to `hop_bits` more bits.
    """

    bits: int
    owner_bits: int
    remainder_bytes: int
    relay_bits: int
    hop_bits: int

    # Binary payload columns of a message. A reply replaces them with a bitmap.
    contents = ("quotients", "remainders")

    @classmethod
    def sized(cls, num_hashes: int, num_blocks: int, spare_bits: int) -> Exchange:
        """Size an exchange for a false positive rate of about `2 ** -spare_bits` or lower."""
        num_blocks = max(1, num_blocks)
        block_bits = max(1, num_hashes // num_blocks).bit_length()
        target_bytes = -(-(num_blocks.bit_length() + spare_bits) // 8)
        remainder_bytes = min(target_bytes, (64 - block_bits) // 8)
        routing_bits = max(num_blocks, num_hashes // HASHES_PER_OWNER).bit_length()
        num_hops = -(-routing_bits // max(MIN_HOP_BITS, block_bits - _MESSAGE_BITS))
        hop_bits = -(-routing_bits // num_hops)
        bits = block_bits + 8 * remainder_bytes
        return cls(bits, hop_bits, remainder_bytes, routing_bits - hop_bits, hop_bits)

    @property
    def message_schema(self) -> str:
        """The DDL schema of a message: sender, range, fingerprint count and payload columns."""
        payload_fields = [f"{name} binary" for name in self.contents]
        return ", ".join(["block long", "owner long", "count long", *payload_fields])

    @property
    def onward(self) -> Exchange:
        """The codec that relays use for the next hop. Narrower ranges have smaller deltas."""
        step = min(self.hop_bits, self.relay_bits)
        return replace(
            self,
            owner_bits=self.owner_bits + step,
            relay_bits=self.relay_bits - step,
            remainder_bytes=max(1, self.remainder_bytes - self.hop_bits // 8),
        )

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to their leading bits."""
        return hashes.view(np.uint64) >> (64 - self.bits)

    def ask(self, block: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Build a block's request messages from its deduplicated fingerprints."""
        sorted_keys = np.sort(self.fingerprints(hashes))
        return self.encode(
            block, np.delete(sorted_keys, np.flatnonzero(np.diff(sorted_keys) == 0))
        )

    def merge(self, relay_id: int, messages: pa.Table) -> pa.RecordBatch:
        """Merge a relay's messages into one entry per `judge` group, in group order."""
        return self.onward.encode(relay_id, np.unique(self.decode(messages)))

    def judge(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's group id (dense rank) and whether multiple senders have it."""
        _, group_ids, sender_counts = np.unique(
            self.decode(messages), return_inverse=True, return_counts=True
        )
        return group_ids, sender_counts[group_ids] > 1

    def answer(self, messages: pa.Table, bitmaps: pa.Table | None = None) -> pa.Table:
        """Build replies with one flag per fingerprint. Relays OR in the next hop's `bitmaps`."""
        group_ids, flags = self.judge(messages)
        if bitmaps is not None:
            flags |= decode_reply_flags(bitmaps)[group_ids]
        packed = pack_bits(flags, messages["count"].to_numpy())
        return messages.drop_columns(list(self.contents)).append_column(
            "bitmap", packed
        )

    def repeated(self, hashes: np.ndarray, bitmaps: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the block's hashes that may be duplicated within or across blocks."""
        _, group_ids, counts = np.unique(
            self.fingerprints(hashes), return_inverse=True, return_counts=True
        )
        return ((counts > 1) | decode_reply_flags(bitmaps))[group_ids]

    def encode(self, block: int, sorted_keys: np.ndarray) -> pa.RecordBatch:
        """Encode sorted fingerprints as one message per owner: unary quotients, raw remainders."""
        range_bits = self.bits - self.owner_bits
        owners, counts = np.unique(sorted_keys >> range_bits, return_counts=True)
        offsets = counts_to_offsets(counts)
        previous = np.roll(sorted_keys, 1)
        previous[offsets[:-1]] = owners << range_bits
        deltas = (sorted_keys - previous).astype("<u8", copy=False)

        unary_lengths = (deltas >> (8 * self.remainder_bytes)).astype(np.int64) + 1
        unary = np.zeros(unary_lengths.sum(), bool)
        unary[np.cumsum(unary_lengths) - 1] = True
        remainders = (
            deltas.view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes].ravel()
        )
        return pa.record_batch(
            {
                "block": np.full(len(owners), block),
                "owner": owners.astype(np.int64),
                "count": counts,
                "quotients": pack_bits(unary, row_sums(offsets, unary_lengths)),
                "remainders": build_binary_column(
                    offsets * self.remainder_bytes, remainders
                ),
            }
        )

    def decode(self, messages: pa.Table) -> np.ndarray:
        """Decode messages into one concatenated array of fingerprints."""
        counts = messages["count"].to_numpy()
        first_indices = counts_to_offsets(counts)[:-1]
        byte_offsets, unary = flatten_binary(messages["quotients"])
        stops = np.flatnonzero(np.unpackbits(unary))
        starts = np.roll(stops, 1) + 1
        starts[first_indices] = 8 * byte_offsets[:-1]

        deltas = (stops - starts).astype("<u8") << (8 * self.remainder_bytes)
        remainders = flatten_binary(messages["remainders"])[1].reshape(
            -1, self.remainder_bytes
        )
        deltas.view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes] = remainders
        prefix_sums = np.cumsum(deltas)
        range_starts = messages["owner"].to_numpy().astype(np.uint64) << (
            self.bits - self.owner_bits
        )
        return prefix_sums + np.repeat(
            range_starts - (prefix_sums - deltas)[first_indices], counts
        )


class OrderingExchange(Exchange):
    """An exchange that flags all but the first occurrence of an entry, by document id and block.

    An entry is a fingerprint plus a secondary check hash. Entries are equal if both match.
    """

    # Metadata columns sent with each fingerprint, and their dtypes.
    claims = {"checks": "u8", "doc_ids": "i8", "origins": "i8"}
    contents = (*Exchange.contents, *claims)

    def claim(
        self, sender: int, sorted_keys: np.ndarray, **metadata: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages from distinct entries already sorted by fingerprint and check hash."""
        messages = self.encode(sender, sorted_keys)
        offsets = counts_to_offsets(messages["count"].to_numpy())
        for name in self.claims:
            messages = messages.append_column(
                name, build_binary_column(offsets, metadata[name])
            )
        return messages

    def merge(self, relay_id: int, messages: pa.Table) -> pa.RecordBatch:
        """Merge a relay's messages, keeping the first occurrence of each entry."""
        group_ids, is_duplicate = self.judge(messages)
        first_indices = np.flatnonzero(~is_duplicate)[
            np.argsort(group_ids[~is_duplicate])
        ]
        metadata = {
            name: values[first_indices]
            for name, values in self._claims(messages).items()
        }
        return self.onward.claim(
            relay_id, self.decode(messages)[first_indices], **metadata
        )

    def judge(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's group id (dense rank) and whether an equal entry precedes it."""
        checks, doc_ids, origins = self._claims(messages).values()
        group_ids = rank_pairs(self.decode(messages), checks)
        tied_origins = np.where(
            doc_ids == lowest(group_ids, doc_ids)[group_ids], origins, LAST
        )
        return group_ids, origins != lowest(group_ids, tied_origins)[group_ids]

    def _claims(self, messages: pa.Table) -> dict[str, np.ndarray]:
        return {
            name: flatten_binary(messages[name], dtype)[1]
            for name, dtype in self.claims.items()
        }


def answered(exchange: Exchange, messages: DataFrame) -> DataFrame:
    """Run the exchange, replacing each payload with a reply `bitmap` and keeping other columns."""
    schema = StructType(list(messages.drop(*exchange.contents).schema)).add(
        "bitmap", "binary"
    )
    if not exchange.relay_bits:
        return messages.groupBy("owner").applyInArrow(
            lambda group: exchange.answer(group), schema
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        return pa.table(exchange.merge(group["relay"][0].as_py(), group))

    def build_replies(group: pa.Table, bitmaps: pa.Table) -> pa.Table:
        return exchange.answer(group.drop_columns("relay"), bitmaps)

    relays_per_range = 2**exchange.relay_bits
    relay_id = col("owner") * relays_per_range + pmod(
        xxhash64("block"), relays_per_range
    )
    relays = checkpoint(messages.withColumn("relay", relay_id)).groupBy("relay")
    replies = answered(
        exchange.onward, relays.applyInArrow(forward_requests, exchange.message_schema)
    )
    return relays.cogroup(replies.groupBy("block")).applyInArrow(build_replies, schema)


def rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the dense rank of each pair, ordered by `first` and then `second`."""
    major, minor = (np.unique(keys, return_inverse=True)[1] for keys in (first, second))
    return np.unique(major * len(minor) + minor, return_inverse=True)[1]


def lowest(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value in each group."""
    minima = np.full(group_ids.max(initial=-1) + 1, LAST)
    np.minimum.at(minima, group_ids, values)
    return minima


def decode_reply_flags(bitmaps: pa.RecordBatch) -> np.ndarray:
    """Decode a block's reply bitmaps into flags, in the order its fingerprints were sent."""
    bitmaps = bitmaps.sort_by("owner")
    return unpack_bits(bitmaps["bitmap"], bitmaps["count"].to_numpy())


def pack_bits(bits: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack runs of bits into binary values, zero-padding each to a byte boundary."""
    padding = -lengths % 8
    padded = np.insert(bits, np.repeat(np.cumsum(lengths), padding), False)
    return build_binary_column(
        counts_to_offsets((lengths + padding) // 8), np.packbits(padded)
    )


def unpack_bits(column: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Unpack binary values into a flat boolean array. The inverse of `pack_bits`."""
    offsets, data = flatten_binary(column)
    return (
        np.delete(
            np.unpackbits(data), concat_ranges(8 * offsets[:-1] + lengths, -lengths % 8)
        )
        == 1
    )
