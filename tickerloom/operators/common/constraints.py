"""Validate integrity constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct

from tickerloom.functions.columns import any_of
from tickerloom.operators.common.keyed import with_exists_flag


@dataclass(frozen=True)
class Constraint:
    """A column constraint. `prepare` adds the columns the `broken` predicate needs. Nulls pass."""

    column: str
    rule: str
    broken: Column
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows


def one_of(column: str, choices: Sequence[str]) -> Constraint:
    """Require the value to exactly match one of `choices`."""
    return Constraint(column, "choice", ~col(column).isin(*choices))


def length_between(column: str, min_length: int, max_length: int) -> Constraint:
    """Require the string length, in code points, to be within the inclusive bounds."""
    return Constraint(column, "length", ~length(column).between(min_length, max_length))


def positive(column: str) -> Constraint:
    """Require the value to be greater than zero."""
    return Constraint(column, "range", col(column) <= 0)


def non_negative(column: str) -> Constraint:
    """Require the value to be zero or greater."""
    return Constraint(column, "range", col(column) < 0)


def foreign_key(column: str, parent: DataFrame) -> Constraint:
    """Require the value to exist in the `parent` column of the same name."""
    exists_col = f"{column}_found"
    return Constraint(
        column,
        "reference",
        col(column).isNotNull() & ~col(exists_col),
        lambda rows: with_exists_flag(rows, parent.select(column), exists_col),
    )


def unique(column: str, table: DataFrame) -> Constraint:
    """Require the value to be unique within `table`."""
    return _unique_constraint(column, table, column, lit(True))


def unique_flag_per(column: str, group_key: str, table: DataFrame) -> Constraint:
    """Require the flag to be set on at most one row per `group_key` in `table`."""
    return _unique_constraint(column, table, group_key, col(column))


def _unique_constraint(
    column: str, table: DataFrame, key: str, condition: Column
) -> Constraint:
    flag_col = f"{column}_shared"
    duplicates = (
        table.filter(condition)
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    return Constraint(
        column,
        "unique",
        condition & col(flag_col),
        lambda rows: with_exists_flag(rows, duplicates, flag_col),
    )


def find_violations(
    table_name: str, table: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint violation, using the table's first column as `row_id`."""
    rows = table
    for constraint in constraints:
        rows = constraint.prepare(rows)
    checks = [
        struct(
            lit(constraint.column).alias("column_name"),
            lit(constraint.rule).alias("rule"),
            constraint.broken.alias("broken"),
        )
        for constraint in constraints
    ]
    row_id = col(table.columns[0]).alias("row_id")
    return (
        rows.filter(any_of(constraint.broken for constraint in constraints))
        .select(lit(table_name).alias("table_name"), row_id, inline(array(*checks)))
        .filter("broken")
        .drop("broken")
    )
