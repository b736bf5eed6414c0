"""Helpers for building predicates and conditional column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def first_match(*rules: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN from ordered `(condition, value)` rules. Null conditions do not match."""
    case_expr = when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr.otherwise(otherwise)


def code_to_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its display label, falling back to the code itself."""
    code = as_column(code)
    return first_match(
        *[(code == name, label) for name, label in labels.items()], otherwise=code
    )


def in_range(value: ColumnOrName, start: object = None, end: object = None) -> Column:
    """Check whether a value is within an inclusive range. Both bounds are optional."""
    value = as_column(value)
    lower = [] if start is None else [value >= lit(start)]
    upper = [] if end is None else [value <= lit(end)]
    return all_of(lower + upper)


def matches_filters(**filters: object) -> Column:
    """Check that each named column equals its filter value, ignoring filters set to None."""
    return all_of(
        col(name) == value for name, value in filters.items() if value is not None
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not recompute it."""
    return explode(array(expr))
