"""Helpers for adding result columns to documents without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import byte_lengths, slice_by_size
from tickerloom.session import checkpoint

# Maximum bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
MAX_BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_column() -> Column:
    """Return the `text` column cast to string, which also handles a column of untyped nulls."""
    return col("text").cast("string")


def checkpoint_in_small_batches(df: DataFrame) -> DataFrame:
    """Checkpoint with Arrow batches capped at `MAX_BATCH_BYTES`, unless a limit is already set.

    By default, Spark sends Python up to 64 MB per batch and holds several copies of it off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None):
        return checkpoint(df)
    conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    try:
        return checkpoint(df)
    finally:
        conf.unset(_BATCH_BYTES_SETTING)


def iter_releasing_memory(items: Iterable) -> Iterator:
    """Yield each item, then release unused Arrow pool memory so that NumPy can use it."""
    for item in items:
        yield item
        pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for chunk in iter_releasing_memory(
            slice_by_size(byte_lengths(batch["text"]), max_bytes)
        ):
            yield batch[chunk]


def with_computed_columns(
    docs: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to chunks of `input_col`."""
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_releasing_memory(
                slice_by_size(byte_lengths(values), MAX_BATCH_BYTES)
            ):
                yield pa.StructArray.from_arrays(compute(values[chunk]), names)

    computed = arrow_udf(compute_in_chunks, return_type)(input_col)
    return docs.withColumns({name: computed[name] for name in names})


def alias_passthrough_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Give all columns except `doc_id` and `text` positional aliases to avoid name collisions."""
    df = docs.select("*", *extra_cols.values()).toDF(
        *_passthrough_aliases(docs), *extra_cols
    )
    return df.withColumns({"doc_id": col("doc_id").cast("long"), "text": text_column()})


def restore_column_names(
    df: DataFrame, docs: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo `alias_passthrough_columns` and append `result_cols`, dropping same-named inputs."""
    passthrough_cols = [
        col(alias).alias(name)
        for alias, name in zip(_passthrough_aliases(docs), docs.columns)
        if name.lower() not in result_cols
    ]
    return df.select(*passthrough_cols, *result_cols)


def doc_id_sort_key() -> Column:
    """Return a sort key that orders by `doc_id` with nulls last."""
    return coalesce("doc_id", lit(2**63 - 1))


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    names = [name.lower() for name in docs.columns]
    return [
        name if name in ("doc_id", "text") else f"passed_{i}"
        for i, name in enumerate(names)
    ]
