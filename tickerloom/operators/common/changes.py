"""Set-based inserts and updates that produce the next version of a table.

Change sets are sized first, so a small one never causes a large table to be shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickerloom.operators.common.keyed import (
    Keys,
    broadcast_if_small,
    as_key_list,
    lookup,
)

# Fixed so that a row gets the same id regardless of cluster size.
ID_BUCKETS = 4096
# Job-generated ids start far above the application's to avoid collisions with its future rows.
GENERATED_ID_START = 2**52
# Id generation never resumes from ids this high, or a single outlier could exhaust the id range.
OUT_OF_RANGE_ID_START = 2**62


def update_rows(table: DataFrame, changes: DataFrame, on: Keys) -> DataFrame:
    """Update matching rows with the non-key columns of `changes`, which must be unique by key."""
    keys = as_key_list(on)
    fields = [name for name in changes.columns if name not in keys]
    change = col("change")
    updates = changes.select(*keys, struct(*fields).alias("change"))
    joined = lookup(table, broadcast_if_small(updates), keys)
    return joined.withColumns(
        {
            name: when(change.isNotNull(), change[name]).otherwise(col(name))
            for name in fields
        }
    ).select(*table.columns)


def align_to_schema(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Project `rows` onto the columns of `table`, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in table.schema
        if field.name not in existing_cols
    }
    return rows.withColumns(missing_cols).select(*table.columns)


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Return `table` with `rows` appended."""
    return table.unionByName(align_to_schema(rows, table))


def free_id_bounds(id_col: str) -> Column:
    """Aggregate ids into an array of the exclusive lower and upper bounds for `with_new_ids`."""
    is_outlier = col(id_col) >= OUT_OF_RANGE_ID_START
    return array(
        F.max(when(~is_outlier, col(id_col))), F.min(when(is_outlier, col(id_col)))
    )


def with_new_ids(
    rows: DataFrame, id_col: str, unique_key: Keys, *used_ids: DataFrame
) -> DataFrame:
    """Assign each row an unused id above `GENERATED_ID_START` and the in-range `used_ids`.

    Each of `used_ids` is a single-column DataFrame. Rows are hashed by `unique_key` into buckets,
    which are numbered in parallel and interleaved. Ids are unique and deterministic, with gaps.
    """
    keys = as_key_list(unique_key)
    bounds = (
        reduce(DataFrame.union, used_ids).toDF("id").agg(free_id_bounds("id")).scalar()
    )
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    numbered = rows.withColumn(
        id_col, (row_num - 1) * ID_BUCKETS + bucket + 1
    ).withColumn("limits", bounds)

    new_id = greatest(col("limits")[0], lit(GENERATED_ID_START)) + col(id_col)
    overflow_check = when(
        new_id >= col("limits")[1], raise_error(f"No unused {id_col} is left.")
    )
    return numbered.withColumn(id_col, overflow_check.otherwise(new_id)).drop("limits")
