"""Normalise vendor price boards, select live quotes and build the quote page datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, rint, when
from pyspark.sql.types import StructType

from tickerloom.functions.formats import volume_text
from tickerloom.functions.numbers import finite, to_whole
from tickerloom.operators.common.keyed import last_per_key
from tickerloom.operators.market.listings import first_listings

# Vendor column names for each field of a flattened board, in priority order.
SYMBOL_COLUMNS = ("listing_symbol", "symbol", "ticker")
PRICE_COLUMNS = (
    "match_match_price",
    "match_price",
    "price",
    "trading_match_price",
    "listing_reference_price",
)
OPTIONAL_COLUMNS = {
    "ceiling": ("listing_ceiling", "ceiling"),
    "floor": ("listing_floor", "floor"),
    "ref_price": ("listing_ref_price", "ref_price"),
    "match_vol": ("match_match_vol", "match_vol"),
    "change_pct": ("match_change_percent", "change_percent"),
}

# Suggested order prices, as multiples of the current price.
BUY_FACTOR = 0.995
SELL_FACTOR = 1.005


def flatten_board(board: DataFrame) -> DataFrame:
    """Flatten each struct column into top-level columns named `<struct>_<field>`."""
    columns = []
    for field in board.schema:
        if isinstance(field.dataType, StructType):
            nested = field.dataType.names
            columns += [
                board[field.name][name].alias(f"{field.name}_{name}") for name in nested
            ]
        else:
            columns.append(board[field.name])
    return board.select(*columns)


def resolve_quote_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map canonical field names to the columns of a flattened board.

    The mapping depends on which columns exist, not on their values. The price falls back to any
    column with "price" in its name. Missing optional fields are omitted.
    """
    price_fallbacks = [name for name in columns if "price" in name.lower()]
    required = {
        "symbol": SYMBOL_COLUMNS,
        "match_price": (*PRICE_COLUMNS, *price_fallbacks),
    }
    candidates = {
        field: [name for name in names if name in columns]
        for field, names in {**required, **OPTIONAL_COLUMNS}.items()
    }
    for field in required:
        if not candidates[field]:
            raise ValueError(
                f"The price board has no column for {field}: {', '.join(columns)}"
            )
    return {field: names[0] for field, names in candidates.items() if names}


def normalise_boards(*boards: DataFrame) -> DataFrame:
    """Union boards of any vendor schema under canonical names; non-finite numbers become null."""

    def normalise(board: DataFrame) -> DataFrame:
        flat = flatten_board(board)
        mapping = resolve_quote_columns(flat.columns)
        symbol = col(mapping.pop("symbol")).alias("symbol")
        numeric = [
            finite(flat[src].try_cast("double")).alias(dst)
            for dst, src in mapping.items()
        ]
        return flat.select("polled_at", "row_seq", symbol, *numeric)

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(normalise, boards)
    )


def recency_sort_keys() -> tuple[Column, Column]:
    """Return sort keys whose maximum is the first row of the latest poll."""
    return col("polled_at"), bitwise_not("row_seq").alias("earliness")


def live_quotes(boards: DataFrame) -> DataFrame:
    """Return each symbol's first row in its latest poll.

    Expects the output of `normalise_boards`. `polled_at` is never null.
    """
    return last_per_key(
        boards.filter(col("symbol").isNotNull()), "symbol", *recency_sort_keys()
    )


def is_quoted() -> Column:
    """Check whether the symbol matched a board row in a left join to `live_quotes`."""
    return col("polled_at").isNotNull()


def attach_quotes(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join the quote fields for history messages; unmatched symbols get zeros and a null price."""

    def zero_if_unquoted(name: str) -> Column:
        return when(is_quoted(), _column_or_null(quotes, name)).otherwise(0.0)

    return symbols.join(quotes, "symbol", "left").select(
        "symbol",
        col("match_price").alias("current_price"),
        zero_if_unquoted("ceiling").alias("ceiling"),
        zero_if_unquoted("floor").alias("floor"),
        zero_if_unquoted("match_vol").alias("vol"),
    )


def price_board(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build the market page's board for `symbols` that have a quote, omitting missing columns."""
    fields = ("symbol", "ceiling", "floor", "ref_price", "match_price")
    output_cols = [col(name) for name in fields if name in quotes.columns]
    if "match_vol" in quotes.columns:
        output_cols.append(volume_text("match_vol").alias("volume_text"))
    return quotes.join(symbols, "symbol", "left_semi").select(*output_cols)


def listing_quotes(
    listings: DataFrame, quotes: DataFrame, preview_size: int = 5
) -> DataFrame:
    """Left join tickers to quotes; `in_preview` flags quoted ones in the first `preview_size`."""
    tickers = first_listings(listings)
    preview_end = (
        tickers.orderBy("listing_pos").limit(preview_size).agg(F.max("listing_pos"))
    )
    return tickers.join(quotes, "symbol", "left").select(
        col("symbol").alias("ticker"),
        "listing_pos",
        "organ_name",
        is_quoted().alias("quoted"),
        to_whole(_column_or_null(quotes, "ref_price")).alias("ref_price"),
        col("match_price").alias("price"),
        _column_or_null(quotes, "match_vol").alias("volume"),
        *(["change_pct"] if "change_pct" in quotes.columns else []),
        (is_quoted() & (col("listing_pos") <= preview_end.scalar())).alias(
            "in_preview"
        ),
    )


def with_suggested_prices(quotes: DataFrame) -> DataFrame:
    """Add suggested buy and sell prices around `price`, rounded half-even to whole units."""
    price = col("price")
    return quotes.withColumns(
        {"buy_price": rint(price * BUY_FACTOR), "sell_price": rint(price * SELL_FACTOR)}
    )


def _column_or_null(quotes: DataFrame, name: str) -> Column:
    """Return the named column, or a null double if the vendor does not provide it."""
    return col(name) if name in quotes.columns else lit(None).cast("double")
