"""Message topics backed by Kafka or a directory.

A topic is written from the columns `key` and `payload`, and read as `msg_offset`,
`published_at`, `key` and `payload`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from tickerloom.schemas import get_schema_ddl
from tickerloom.session import new_scratch_path
from tickerloom.sources import folders
from tickerloom.sources.files import COMPRESSION, literal, scan_parquet, stream_files

KAFKA_SCHEME = "kafka://"
MESSAGE_SCHEMA = "msg_offset bigint, published_at timestamp, key string, payload string"
# Small files let a micro-batch span many write tasks, so its symbols cover many shuffle partitions.
MESSAGES_PER_FILE = 500


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Messages published together share one sequential offset."""

    path: str

    def publish(
        self, messages: DataFrame, published_at: datetime | None = None
    ) -> Column:
        """Append messages and return a predicate that selects them. Expects at most one per key."""
        offset = self._next_offset(messages.sparkSession)
        timestamp = current_timestamp() if published_at is None else lit(published_at)
        metadata = {"msg_offset": lit(offset).cast("bigint"), "published_at": timestamp}
        records = messages.withColumns(metadata).select(*metadata, "key", "payload")
        writer = records.write.mode("append").option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        )
        writer.parquet(self.path, compression=COMPRESSION)
        return col("msg_offset") == offset

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession, max_messages: int) -> DataFrame:
        """Stream the topic from the start, sizing micro-batches by `MESSAGES_PER_FILE`.

        Files from other producers may be larger; use `split_by_offset_range` on oversized batches.
        """
        max_files = max(1, max_messages // MESSAGES_PER_FILE)
        return stream_files(spark, self.path, MESSAGE_SCHEMA, max_files)

    def _next_offset(self, spark: SparkSession) -> int:
        """Reserve the next offset with a marker file. Only the first reservation scans messages."""

        def marker_path(sequence_number: int) -> str:
            return f"{self.path}/_publishes/{sequence_number:08d}"

        last_offset = 0
        if num_markers := folders.find_last_sequence_number(spark, marker_path):
            last_offset = int(folders.read_text(spark, marker_path(num_markers)))
        elif folders.exists(spark, self.path):
            last_offset = self.read(spark).agg(F.max("msg_offset")).first()[0] or 0
        folders.create_text_atomically(
            spark, marker_path(num_markers + 1), str(last_offset + 1)
        )
        return last_offset + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Offsets are ordered only within a partition, so all messages for a symbol must go to the same
    partition. The ingest job ensures this by using the symbol as the message key.
    """

    servers: str
    name: str

    def publish(
        self, messages: DataFrame, published_at: datetime | None = None
    ) -> Column:
        """Send messages at least once and return a predicate selecting them by Kafka timestamp."""
        started_at = datetime.now(UTC)
        records = messages.select("key", col("payload").alias("value"))
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()
        return col("published_at") >= lit(started_at)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession, max_messages: int) -> DataFrame:
        """Stream the topic from its earliest offset, with up to `max_messages` per micro-batch."""
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", max_messages).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return the connector options for subscribing from the earliest offset."""
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, anything else as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name)


def open_topic_or_default(address: str | None, out_dir: str, name: str) -> Topic:
    """Open the topic at `address`, defaulting to the directory `<out_dir>/topics/<name>`."""
    return open_topic(address or f"{out_dir}/topics/{name}")


def split_by_offset_range(
    messages: DataFrame, max_messages: int
) -> Iterator[DataFrame]:
    """Yield all messages of a batch in consecutive offset ranges of at most `max_messages` rows."""
    spark = messages.sparkSession
    count = messages.count()
    if count <= max_messages:
        if count:
            yield messages
        return
    scratch_dir = new_scratch_path(spark)
    num_partitions = 2 * count // max_messages
    partitioned = messages.repartitionByRange(num_partitions, "msg_offset", "key")
    writer = partitioned.sortWithinPartitions("msg_offset").write
    # Several small files fill a chunk better than one large file, and are decoded in parallel.
    files_per_chunk = max(1, max_messages // MESSAGES_PER_FILE)
    writer = writer.option("maxRecordsPerFile", max_messages // files_per_chunk)
    writer.parquet(scratch_dir, compression=COMPRESSION)
    files = folders.glob_paths(spark, f"{literal(scratch_dir)}/*.parquet")
    for start in range(0, len(files), files_per_chunk):
        yield scan_parquet(
            spark, files[start : start + files_per_chunk], get_schema_ddl(messages)
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to `MESSAGE_SCHEMA`."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("timestamp").alias("published_at"),
        col("key").cast("string"),
        col("value").cast("string").alias("payload"),
    )
