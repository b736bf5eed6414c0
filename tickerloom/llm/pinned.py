"""A checkpointed corpus that supports joins without shuffling the document text.

A regular join of results to documents would shuffle every text. Instead, documents are written once
to the checkpoint directory as compressed, size-bounded blocks, and only the results are shuffled.
Blocks follow the input partitioning rather than a key, so they are unaffected by key skew, and a
retried task always reads the same rows in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, shiftright, struct
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import byte_lengths, slice_by_size
from tickerloom.llm.columns import checkpoint_in_small_batches, iter_releasing_memory
from tickerloom.session import checkpoint

BLOCK_BYTES = 4 * 2**20

# A row id packs the partition id, the block index in the partition and the row offset in the block.
_BLOCK_BITS, _PLACE_BITS = 17, 22
_ROW_OVERHEAD_BYTES = 64
_ENVELOPE_COLUMNS = ("address", "notes")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Block:
    """A batch of documents from one partition, sorted by `doc_id` with nulls last."""

    number: int
    docs: pa.RecordBatch

    def row_numbers(self) -> np.ndarray:
        """Return an id for each row that is unique across the corpus."""
        return (self.number << _PLACE_BITS) + np.arange(self.docs.num_rows)

    def places(self, row_ids: pa.Array) -> np.ndarray:
        """Convert row ids to offsets into `docs`."""
        return row_ids.to_numpy() - (self.number << _PLACE_BITS)


def get_block_id(row_id_col: str) -> Column:
    """Extract the block id from a row id column."""
    return shiftright(row_id_col, _PLACE_BITS)


class PinnedCorpus:
    """Rows with at least `doc_id` and `text`, checkpointed in blocks of about `block_bytes`."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        if not 0 < block_bytes <= _ROW_OVERHEAD_BYTES << (_PLACE_BITS - 1):
            raise ValueError("block_bytes must be between 1 and 128 MiB.")
        self.spark = rows.sparkSession
        self.schema = rows.schema.toNullable()
        block_schema = "block long, row_count long, text_bytes long, payload binary"
        self._blocks = checkpoint_in_small_batches(
            rows.mapInArrow(partial(_serialize_blocks, block_bytes), block_schema)
        )
        self._index = checkpoint(self._blocks.drop("payload"))
        totals = self._index.agg(
            count("*"), F.sum("row_count"), F.sum("text_bytes")
        ).first()
        self.block_count, self.row_count, self.text_bytes = (
            total or 0 for total in totals
        )

    def scan(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply `func` to each block and return the output as a DataFrame."""

        def map_blocks(batches: Batches) -> Batches:
            for block_id, payload in _iter_rows(batches, "block", "payload"):
                yield func(_deserialize_block(block_id, payload))

        return self._blocks.mapInArrow(map_blocks, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.RecordBatch], pa.RecordBatch],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with `messages` on the `block` column and apply `func` to each group.

        All messages for a block are loaded at once, so their size must be bounded by the block's.
        """
        if not self.block_count:
            return self.spark.createDataFrame([], schema)

        def map_blocks(batches: Batches) -> Batches:
            for block_id, payload, target_id, group in _iter_rows(
                batches, "block", "payload", *_ENVELOPE_COLUMNS
            ):
                if block_id != target_id:
                    raise RuntimeError("Notes are not in the order of their blocks.")
                yield func(
                    _deserialize_block(block_id, payload),
                    pa.RecordBatch.from_struct_array(group.values),
                )

        partition_id = shiftright("block", _BLOCK_BITS).cast("int")
        messages_by_block = (
            messages.select(
                "block", struct(*messages.drop("block").columns).alias("note")
            )
            .unionByName(self._index.select("block"), allowMissingColumns=True)
            .withColumn("partition", partition_id)
            .repartitionById(self._blocks.rdd.getNumPartitions(), "partition")
            .groupBy("partition", "block")
            .agg(collect_list("note"))
            .drop("partition")
            .toDF(*_ENVELOPE_COLUMNS)
            .sortWithinPartitions("address")
        )
        return _zip_rows(self._blocks, messages_by_block).mapInArrow(map_blocks, schema)

    def join(self, results: DataFrame) -> DataFrame:
        """Left-join the corpus to `results` on row id. The join key `row` must be unique."""

        def join_block(block: Block, block_results: pa.RecordBatch) -> pa.RecordBatch:
            aligned = block_results.drop_columns("row").take(
                pc.index_in(block.row_numbers(), block_results["row"])
            )
            names = block.docs.schema.names + aligned.schema.names
            return pa.record_batch(block.docs.columns + aligned.columns, names)

        schema = StructType([*self.schema, *results.drop("row").schema.toNullable()])
        return self.deliver(
            results.withColumn("block", get_block_id("row")), join_block, schema
        )


def _zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two identically partitioned DataFrames by row position, inside the JVM."""
    spark = left.sparkSession
    pairs = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(left._jdf.encoder(), right._jdf.encoder())
    zipped = spark._jsparkSession.createDataset(pairs.rdd(), encoder).toDF()
    return DataFrame(zipped, spark).select("_1.*", "_2.*")


def _serialize_blocks(block_bytes: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for block_index, docs in enumerate(rebatch_by_size(batches, block_bytes)):
        if block_index >> _BLOCK_BITS:
            raise ValueError("A partition has too many blocks; raise block_bytes.")
        docs = docs.take(pc.sort_indices(docs["doc_id"]))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            {
                "block": [(partition_id << _BLOCK_BITS) + block_index],
                "row_count": [docs.num_rows],
                "text_bytes": [byte_lengths(docs["text"]).sum()],
                "payload": [sink.getvalue().to_pybytes()],
            }
        )


def rebatch_by_size(batches: Batches, block_bytes: int) -> Batches:
    """Regroup rows into batches of `block_bytes`, to within one eighth or one oversized row."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        avg_non_text_bytes = (batch.nbytes - batch["text"].nbytes) // max(
            1, batch.num_rows
        )
        row_sizes = byte_lengths(batch["text"]) + max(
            avg_non_text_bytes, _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_size(row_sizes, block_bytes // 8):
            buffered.append(batch[row_slice])
            buffered_bytes += row_sizes[row_slice].sum()
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_rows(batches: Batches, *column_names: str) -> Iterator[tuple[pa.Scalar, ...]]:
    return iter_releasing_memory(
        row for batch in batches for row in zip(*batch.select(column_names).columns)
    )


def _deserialize_block(block_id: pa.Scalar, payload: pa.Scalar) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    reader = pa.ipc.open_stream(payload.as_buffer(), options=options)
    return Block(block_id.as_py(), reader.read_next_batch())
