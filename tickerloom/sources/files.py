"""Readers and writers for vendor files and exports. Every reader uses an explicit schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickerloom.schemas import MONEY_TYPE, TABLES, get_schema_ddl

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Parquet codec for tables and topics. Spark's default compresses JSON payloads much less.
COMPRESSION = "zstd"

# The bank's field names for a statement line's description and amount.
BANK_DESCRIPTION_FIELD = "Mô tả"
BANK_AMOUNT_FIELD = "Giá trị"

_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": TIMESTAMP_FORMAT,
        # Multiline CSV files are not splittable, so keep each small enough for one task.
        "maxRecordsPerFile": 1_000_000,
    },
    "json": {"ignoreNullFields": False, "timestampFormat": TIMESTAMP_FORMAT},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        # A random null marker matches no data, so unquoted empty fields are null and "" stays empty.
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read CSV with a header, JSON Lines or Parquet, failing on records that violate the schema."""
    options = _READ_OPTIONS[_known(file_format)]
    return spark.read.schema(schema).options(**options).format(file_format).load(path)


def write_files(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Append `df` to a directory losslessly and return the directory's full contents."""
    options = _WRITE_OPTIONS[_known(file_format)]
    df.write.mode("append").options(**options).format(file_format).save(path)
    return read_files(df.sparkSession, path, get_schema_ddl(df), file_format)


def scan_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet paths without glob expansion. Return an empty DataFrame if there are none."""
    if paths:
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(literal, paths))
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("nothing")
    # limit(0) lets the optimiser eliminate any join with this DataFrame.
    return spark.range(1).select(null_struct).select("nothing.*").limit(0)


def scan_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read partitions from multiple writes under `base_path`, including their partition columns."""
    reader = spark.read.schema(schema).options(
        basePath=base_path, ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(*map(literal, paths))


def scan_bars(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read the vendor's daily bar files with the `daily_bars` schema."""
    return read_files(spark, path, TABLES["daily_bars"], file_format)


def scan_listing(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read the vendor's ticker list with the `listings` schema."""
    return read_files(spark, path, TABLES["listings"], file_format)


def scan_quote_board(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read the vendor's nested quote board with the `quote_board` schema."""
    return read_files(spark, path, TABLES["quote_board"], file_format)


def scan_bank_statement(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON statement pages and map the bank's field names to the `bank_statement` schema."""
    line_schema = (
        f"`{BANK_DESCRIPTION_FIELD}` string, `{BANK_AMOUNT_FIELD}` {MONEY_TYPE}"
    )
    schema = f"page_id bigint, fetched_at timestamp, data array<struct<{line_schema}>>"
    renamed = col("data").cast(
        f"array<struct<description string, amount {MONEY_TYPE}>>"
    )
    return read_files(spark, path, schema, "json").withColumn("data", renamed)


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or single file, reading at most `max_files` per micro-batch."""
    # The file source requires a directory unless the path is a glob pattern.
    parent, _, name = literal(path.rstrip("/")).rpartition("/")
    return stream_glob(spark, f"{parent or '.'}/{{{name}}}", schema, max_files)


def stream_glob(
    spark: SparkSession, pattern: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Recursively stream Parquet files from current and future directories matching a glob."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _known(file_format: str) -> str:
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"The format must be one of {', '.join(_READ_OPTIONS)}: {file_format!r}"
        )
    return file_format
