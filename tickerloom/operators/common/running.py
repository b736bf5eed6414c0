"""Skew-tolerant running aggregates and ranks within groups.

Small groups use a regular window. A hot (skewed) group is split into ordered slices: the window
is evaluated per slice, then merged with the aggregate carried over from the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit, struct

from tickerloom.functions.columns import ColumnOrName
from tickerloom.operators.common.hot_groups import (
    GROUP_COLUMN,
    SLICE_COLUMN,
    plan_slices,
)
from tickerloom.operators.common.keyed import Keys, broadcast_if_few_rows, as_key_list
from tickerloom.session import checkpoint

# Break-even point: sorting a group of this size in one task takes about as long as slicing it.
SMALL_GROUP_ROWS = 200_000
# Slices are hash partitioned, so many small ones distribute more evenly than a few large ones.
SLICES_AT_LIMIT = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from a group's first row to `frame_end`; `merge` combines partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(value, F.sum, _add, Window.currentRow)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(value, F.max, greatest, Window.currentRow)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum that includes the current row."""
    return RunningAggregate(value, F.min, least, Window.currentRow)


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum that excludes the current row."""
    return RunningAggregate(value, F.max, greatest, -1)


def rank_in_group() -> RunningAggregate:
    """Define a 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_size() -> RunningAggregate:
    """Define a row count over the whole group."""
    return RunningAggregate(lit(1), F.sum, _add, Window.unboundedFollowing)


def with_running_aggregates(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[str],
    descending: bool = False,
    largest: float = math.inf,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` per key, sorted by `order`, which must be unique within each key."""
    keys = as_key_list(keys)
    direction = desc if descending else asc
    window = Window.orderBy(*map(direction, order))
    slice_plan = plan_slices(
        rows, keys, order, SMALL_GROUP_ROWS, SLICES_AT_LIMIT, largest
    )
    if slice_plan is None:
        return _with_window_aggregates(rows, window.partitionBy(*keys), aggregates)

    hot_rows = slice_plan.assign(slice_plan.hot_rows(rows))
    carries = checkpoint(
        _compute_slice_carries(hot_rows, direction(SLICE_COLUMN), aggregates)
    )
    return (
        _with_window_aggregates(
            slice_plan.assign(rows), window.partitionBy(*keys, SLICE_COLUMN), aggregates
        )
        .withColumn(GROUP_COLUMN, struct(*keys))
        .join(
            broadcast_if_few_rows(carries, 2 * slice_plan.cut_count),
            [GROUP_COLUMN, SLICE_COLUMN],
            "left",
        )
        .select(
            *rows.columns,
            *[_merge_carry(name, spec) for name, spec in aggregates.items()],
        )
    )


def _with_window_aggregates(
    rows: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                window.rowsBetween(Window.unboundedPreceding, spec.frame_end)
            )
            for name, spec in aggregates.items()
        }
    )


def _compute_slice_carries(
    hot_rows: DataFrame, order: Column, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate the preceding slices, or all slices for whole-group aggregates."""
    per_slice = hot_rows.groupBy(GROUP_COLUMN, SLICE_COLUMN).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    group_window = Window.partitionBy(GROUP_COLUMN)
    prior_window = group_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carries = [
        spec.aggregate(name)
        .over(group_window if _spans_group(spec) else prior_window)
        .alias(name)
        for name, spec in aggregates.items()
    ]
    return per_slice.select(
        GROUP_COLUMN, SLICE_COLUMN, struct(*carries).alias("carried")
    )


def _merge_carry(name: str, spec: RunningAggregate) -> Column:
    merge = coalesce if _spans_group(spec) else spec.merge
    return merge(col("carried")[name], col(name)).alias(name)


def _spans_group(spec: RunningAggregate) -> bool:
    return spec.frame_end == Window.unboundedFollowing


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
