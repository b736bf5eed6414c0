"""Skew-tolerant helpers for deduplicating, joining and aggregating by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    row_number,
    struct,
)

from tickerloom.functions.columns import ColumnOrName, is_true
from tickerloom.functions.numbers import zero_if_null, total
from tickerloom.session import checkpoint

Keys = str | Sequence[str]

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20


def as_key_list(keys: Keys) -> list[str]:
    """Normalise one or more key column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def first_per_key(rows: DataFrame, keys: Keys, *order: ColumnOrName) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle.

    `order` must be unique within each key.
    """
    return _select_per_key(rows, as_key_list(keys), order, min_by)


def last_per_key(rows: DataFrame, keys: Keys, *order: ColumnOrName) -> DataFrame:
    """Return the last row per key by `order`, using partial aggregation before the shuffle.

    `order` must be unique within each key.
    """
    return _select_per_key(rows, as_key_list(keys), order, max_by)


def _select_per_key(
    rows: DataFrame, keys: list[str], order: Sequence[ColumnOrName], agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Aggregating each column separately allows column pruning and, for numeric columns,
        # hash aggregation.
        return grouped.agg(
            *[agg_func(name, order[0]).alias(name) for name in value_columns]
        )
    selected_row = agg_func(struct(*value_columns), struct(*order))
    return grouped.agg(selected_row.alias("picked")).select(*keys, "picked.*")


def top_per_key(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[ColumnOrName],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based rank.

    Each task applies the limit locally before the shuffle.
    """
    window = Window.partitionBy(*map(reshuffled, as_key_list(keys))).orderBy(*order)
    return rows.withColumn(rank, row_number().over(window)).filter(col(rank) <= count)


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` that has at most one row per key.

    Adaptive query execution (AQE) broadcasts a small table and otherwise splits skewed partitions.
    """
    keys = as_key_list(on)
    return rows.join(
        table.withColumns({key: reshuffled(key) for key in keys}), keys, how
    )


def reshuffled(key: str) -> Column:
    """Wrap `key` in an identity expression so that Spark does not reuse an existing partitioning.

    Reuse is harmful with skewed keys. A skew join is only split when both sides come directly
    from a shuffle, and a top-N limit is only applied early when a shuffle follows. Worse, if a
    `repartition` after a join is optimised away, a key's rows are no longer co-located once that
    join has been split.
    """
    return greatest(key, key)


def broadcast_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of keys if `row_count` is within `MAX_BROADCAST_ROWS`."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Scan `rows` to estimate its size and add a broadcast hint if within `MAX_BROADCAST_BYTES`.

    AQE would also detect a small table, but only after shuffling the other side of the join.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(rows.columns)
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def with_exists_flag(rows: DataFrame, existing_keys: DataFrame, name: str) -> DataFrame:
    """Flag the rows that have a match in `existing_keys`, whose columns form the join key."""
    flagged_keys = existing_keys.distinct().withColumn(name, lit(True))
    return lookup(rows, flagged_keys, existing_keys.columns).withColumn(
        name, is_true(name)
    )


def with_sums(
    parent_rows: DataFrame,
    rows: DataFrame,
    key: str,
    *columns: str,
    **named_exprs: Column,
) -> DataFrame:
    """Sum `rows` by `key` and left join the sums to `parent_rows`.

    Missing sums default to 0, and decimal (money) sums are converted to report totals.
    """
    exprs = {name: col(name) for name in columns} | named_exprs
    sums = rows.groupBy(key).agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    filled_sums = {
        name: total(name) if dtype.startswith("decimal") else zero_if_null(name)
        for name, dtype in sums.dtypes[1:]
    }
    return parent_rows.join(sums, key, "left").withColumns(filled_sums)


def with_group_totals(rows: DataFrame, keys: Keys, **totals: Column) -> DataFrame:
    """Add group-level aggregates to each row, using partial aggregation instead of a window."""
    rows = checkpoint(rows)
    aggregates = [aggregate.alias(name) for name, aggregate in totals.items()]
    return lookup(rows, rows.groupBy(*as_key_list(keys)).agg(*aggregates), keys)
