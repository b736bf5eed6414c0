"""Pagination of ordered rows within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from tickerloom.functions.numbers import div
from tickerloom.operators.common.running import (
    group_size,
    rank_in_group,
    with_running_aggregates,
)

PAGE_SIZE = 10


def paginate(
    df: DataFrame,
    group_key: str,
    order: Sequence[str],
    page: int | str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add 1-based `rank`, `page` and `row_on_page` by descending `order`, plus `page_count`.

    If `page` is given, return only that page of each group. It is handled like a URL query
    parameter: a non-integer value selects the first page, and an out-of-range number the last.
    """
    ranked = with_running_aggregates(
        df,
        group_key,
        order,
        descending=True,
        rank=rank_in_group(),
        row_count=group_size(),
    )

    def get_page_number(rank_column: str) -> Column:
        return div(col(rank_column) - 1, page_size) + 1

    paginated = ranked.withColumns(
        {
            "page": get_page_number("rank"),
            "row_on_page": ((col("rank") - 1) % page_size + 1).cast("int"),
            "page_count": get_page_number("row_count"),
        }
    ).drop("row_count")
    return (
        paginated
        if page is None
        else paginated.filter(col("page") == _resolve_page(page))
    )


def _resolve_page(requested_page: int | str) -> Column:
    try:
        page_number = int(requested_page)
    except ValueError:
        return lit(1)
    last_page = col("page_count")
    return least(lit(page_number), last_page) if 1 <= page_number < 2**63 else last_page
