"""Partitioning for mutable tables, so that Spark reads and rewrites only the affected partitions.

IDs and dates are bucketed by range to co-locate recent rows. Other keys are bucketed by hash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, shiftright, unix_date, xxhash64
from pyspark.sql.types import DateType, IntegralType

from tickerloom.session import get_shuffle_partitions
from tickerloom.sources.files import COMPRESSION

PARTITIONS_SETTING = "spark.tickerloom.tablePartitions"
ID_RANGE_BITS = 12
DAY_RANGE_BITS = 3

PARTITION_COLUMN = "part"
# Partition ID for appended or landed rows, whose keys may belong to any other partition.
UNSORTED = -1


class Partitioning(NamedTuple):
    """A partition spec that distributes rows across `count` partitions by `column`."""

    column: str
    count: int

    @classmethod
    def by(cls, spark: SparkSession, column: str) -> Partitioning:
        """Create a spec sized by `PARTITIONS_SETTING`, defaulting to the shuffle partition count."""
        num_partitions = spark.conf.get(
            PARTITIONS_SETTING, None
        ) or get_shuffle_partitions(spark)
        return cls(column, int(num_partitions))

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return df.agg(collect_set(self._number(df))).first()[0]

    def write(self, df: DataFrame, path: str, *outer_columns: str) -> None:
        """Write `df` to a new directory, partitioned by `outer_columns` and then by partition ID."""
        partitioned = df.withColumn(PARTITION_COLUMN, self._number(df)).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned.write.partitionBy(*outer_columns, PARTITION_COLUMN).parquet(
            path, compression=COMPRESSION
        )

    def _number(self, df: DataFrame) -> Column:
        match df.schema[self.column].dataType:
            case IntegralType():
                bucket = shiftright(self.column, ID_RANGE_BITS)
            case DateType():
                bucket = shiftright(unix_date(self.column), DAY_RANGE_BITS)
            case _:
                bucket = xxhash64(self.column)
        return pmod(bucket, self.count)
