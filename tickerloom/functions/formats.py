"""Number formatting for reports. Rounding is half-even, and zero is always unsigned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    lit,
    rint,
    translate,
    when,
)

from tickerloom.functions.columns import ColumnOrName, as_column
from tickerloom.functions.numbers import divide_half_even, from_cents, zero_if_null


def price_text(price: ColumnOrName) -> Column:
    """Round a double to whole units and format it with commas: `1,234,568`."""
    return format_number(rint(zero_if_null(price)) + 0.0, 0)


def volume_text(volume: ColumnOrName) -> Column:
    """Truncate a double to whole shares and format it with commas: `1,234,567`."""
    volume = zero_if_null(volume)
    return format_number(volume - volume % 1, 0)


def money_text(money: ColumnOrName) -> Column:
    """Format an amount in whole units with dots as thousands separators: `1.234.568`."""
    return translate(format_number(bround(zero_if_null(money), 0), 0), ",", ".")


def signed_money_text(money: ColumnOrName) -> Column:
    """Format an amount like `money_text`, prefixing positive values with a plus sign."""
    sign_prefix = when(bround(money, 0) > 0, "+").otherwise("")
    return concat(sign_prefix, money_text(money))


def format_exact_money(money: ColumnOrName) -> Column:
    """Format an amount with two decimal places and the currency code: `1,234,567.89 VND`."""
    return concat(format_number(zero_if_null(money), 2), lit(" VND"))


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format the exact ratio of two amounts, e.g. `-3.50%`; zero unless `whole` is positive."""
    part, whole = as_column(part), as_column(whole)
    basis_points = when(whole > 0, divide_half_even(part * 10_000, whole)).otherwise(0)
    return concat(from_cents(basis_points).cast("string"), lit("%"))
