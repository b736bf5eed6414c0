"""Exactly-once ingestion of landed files, using Spark's checkpointed file source to find new ones."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import folders
from tickerloom.sources.files import stream_files


def take_in(
    spark: SparkSession, landed_path: str, schema: str, folder: str
) -> list[str]:
    """Ingest files landed since the last call as a new load, and return the paths of all loads."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not folders.exists(spark, _load_path(folder, batch_id + 1)):
            staging_dir = f"{folder}/drafts/{uuid.uuid4().hex}"
            batch_df.write.parquet(f"{staging_dir}/rows")
            folders.publish(spark, staging_dir, _load_path(folder, batch_id + 1))

    writer = stream_files(spark, landed_path, schema).writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(write_batch).start(
        checkpointLocation=f"{folder}/progress"
    ).awaitTermination()
    return _load_data_paths(
        folder, folders.find_last_sequence_number(spark, partial(_load_path, folder))
    )


def list_existing_loads(spark: SparkSession, folder: str, num_loads: int) -> list[str]:
    """List which of the first `num_loads` loads exist. Loads merged into a table may be deleted."""
    return [
        path
        for path in _load_data_paths(folder, num_loads)
        if folders.exists(spark, path)
    ]


def _load_data_paths(folder: str, num_loads: int) -> list[str]:
    return [f"{_load_path(folder, index + 1)}/rows" for index in range(num_loads)]


def _load_path(folder: str, number: int) -> str:
    return f"{folder}/loads/{number:08d}"
