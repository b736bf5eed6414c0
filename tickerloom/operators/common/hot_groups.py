"""Detect skewed groups that are too large for one task and range-partition them into slices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tickerloom.functions.columns import evaluate_once
from tickerloom.operators.common.keyed import broadcast_if_few_rows, lookup
from tickerloom.session import checkpoint, get_shuffle_partitions

GROUP_COLUMN = "hot_group"
SLICE_COLUMN = "hot_slice"
MAX_GROUP_ROWS_CONF = "spark.tickerloom.maxGroupRows"
# Expected number of sampled rows for a group at the size limit when estimating group sizes.
SAMPLES_AT_LIMIT = 100


class SlicePlan:
    """Fixed range boundaries for splitting hot groups, at most a few per shuffle partition.

    The boundaries are sampled but only affect work distribution, never which rows are included.
    They are checkpointed, so a retried task assigns every row to the same slice.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], boundaries: DataFrame
    ) -> None:
        self._keys, self._order = keys, order
        self._cuts = checkpoint(boundaries)
        self.cut_count = self._cuts.count()

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `GROUP_COLUMN` (the key struct) and `SLICE_COLUMN` (boundary count up to the row).

        Slice ids increase with the sort order. A group that is not hot maps to a single slice.
        """
        sort_key = struct(GROUP_COLUMN, *self._order)
        boundaries = self._cuts.agg(sort_array(collect_list(sort_key))).scalar()
        index = col("passed")
        indexed = _with_group_key(rows, self._keys).withColumn("passed", lit(0))
        # Binary search with one projection per step, which Spark compiles into the scan.
        for power in reversed(range(self.cut_count.bit_length())):
            can_advance = get(boundaries, index + (2**power - 1)) <= sort_key
            indexed = indexed.withColumn(
                "passed", index + when(can_advance, 2**power).otherwise(0)
            )
        return indexed.select(
            *rows.columns, GROUP_COLUMN, evaluate_once(index).alias(SLICE_COLUMN)
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return self._filter(rows, "left_semi")

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._filter(rows, "left_anti")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = broadcast_if_few_rows(
            self._cuts.select(GROUP_COLUMN).distinct(), self.cut_count
        )
        return lookup(
            _with_group_key(rows, self._keys), hot_keys, GROUP_COLUMN, how
        ).drop(GROUP_COLUMN)


def max_group_size(rows: DataFrame, key: str) -> int:
    """Return the largest group's row count. Computing it once can let later steps skip sampling."""
    return rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def may_have_hot_groups(spark: SparkSession, max_size: float, small_group: int) -> bool:
    """Check whether `plan_slices` would sample for hot groups if none exceeds `max_size` rows."""
    return max_size > int(spark.conf.get(MAX_GROUP_ROWS_CONF, None) or small_group)


def plan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    small_group: int,
    slices_at_limit: int = 2,
    max_size: float = math.inf,
) -> SlicePlan | None:
    """Return a plan for splitting the hot groups of `rows` by `order`, or None if there are none.

    A group is hot when its row count exceeds both `small_group` and the average shuffle partition
    size, or `spark.tickerloom.maxGroupRows` instead if set. A group at that limit is split into
    `slices_at_limit` slices, and larger groups into more slices of the same size. Pass `max_size`
    if an upper bound on the rows per group is known.
    """
    spark = rows.sparkSession
    configured_limit = spark.conf.get(MAX_GROUP_ROWS_CONF, None)
    min_limit = int(configured_limit or small_group)
    if max_size <= min_limit:
        return None
    threshold = min(SAMPLES_AT_LIMIT, min_limit)
    sort_keys = _with_group_key(rows, keys).select(GROUP_COLUMN, *order)
    sample = checkpoint(sort_keys.sample(threshold / min_limit, seed=1))

    sizes = sample.groupBy(GROUP_COLUMN).count()
    sample_count, max_size = sizes.agg(F.sum("count"), F.max("count")).first()
    if sample_count and not configured_limit:
        threshold = max(threshold, sample_count // get_shuffle_partitions(spark))
    if not sample_count or max_size <= threshold:
        return None

    target_samples = min(SAMPLES_AT_LIMIT, threshold)
    subsample = sample.sample(target_samples / threshold, seed=2)
    hot_sample = lookup(
        subsample, sizes.filter(col("count") > threshold), GROUP_COLUMN, "left_semi"
    )
    row_num = row_number().over(Window.partitionBy(GROUP_COLUMN).orderBy(*order))
    is_boundary = row_num % max(1, target_samples // slices_at_limit) == 0
    return SlicePlan(
        keys, order, hot_sample.withColumn("is_cut", is_boundary).filter("is_cut")
    )


def _with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(GROUP_COLUMN, struct(*keys))
