"""Arithmetic helpers for floating-point market data and exact decimal amounts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tickerloom.functions.columns import ColumnOrName, as_column
from tickerloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

CENT = Decimal("0.01")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Cast a monetary total to `MONEY_TOTAL_TYPE` for reporting, replacing null with 0."""
    return zero_if_null(value).cast(MONEY_TOTAL_TYPE)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning null if none match."""
    return F.sum(when(condition, as_column(value)))


def to_money(value: ColumnOrName) -> Column:
    """Cast to `MONEY_TYPE`, rounding half-up to cents. Return null if the value does not fit."""
    return as_column(value).try_cast(MONEY_TYPE)


def to_whole(value: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint, returning null if it does not fit."""
    value = as_column(value)
    return when(value < 2.0**63, value.try_cast("bigint"))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a stored price or amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def cents_to_stored_money(cents: ColumnOrName) -> Column:
    """Convert integer cents to `MONEY_TYPE`. Inverse of `to_cents`."""
    return (as_column(cents).cast("decimal(15,0)") * lit(CENT)).cast(MONEY_TYPE)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to `MONEY_TOTAL_TYPE`."""
    return (as_column(cents).cast("decimal(35,0)") * lit(CENT)).cast(MONEY_TOTAL_TYPE)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a bigint, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def percent(
    part: ColumnOrName, whole: ColumnOrName, *, negative_whole: bool = False
) -> Column:
    """Compute `100 * part / whole` without rounding.

    Return 0 unless `whole` is positive, or non-zero when `negative_whole` is set.
    """
    part, whole = as_column(part), as_column(whole)
    is_valid_divisor = whole != 0 if negative_whole else whole > 0
    percentage = (part * 100).cast("double") / whole.cast("double")
    return when(is_valid_divisor & (part != 0), percentage).otherwise(0.0)


def unit_price(spent: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Compute `spent / quantity` rounded half-up to cents; 0 unless the quantity is positive.

    Decimal division rounds to six places first, so a value just under half a cent could be
    rounded up. Truncating the quotient to half cents avoids this double rounding.
    """
    spent = as_column(spent)
    quantity = as_column(quantity)
    half_cents = spent * 200
    # Bigint division is much faster than decimal division, and nearly all values fit in a bigint.
    unit_half_cents = coalesce(
        div(half_cents.try_cast("bigint"), quantity), div(half_cents, quantity)
    )
    return to_money(when(quantity > 0, unit_half_cents * lit(CENT / 2)).otherwise(0))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide decimals exactly and round half-even to an integer. Requires `divisor` > 0."""
    abs_dividend = F.abs(dividend)
    remainder = abs_dividend % (divisor * 2)
    even_quotient = ((abs_dividend - remainder) / divisor).cast("decimal(32,0)")
    increment = (
        when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return (even_quotient + increment) * when(dividend < 0, -1).otherwise(1).cast(
        "decimal(1,0)"
    )
