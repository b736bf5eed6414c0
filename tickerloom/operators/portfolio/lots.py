"""Match sells to buys in first-in, first-out (FIFO) order.

Within a position, each trade covers an interval of the cumulative quantity bought or sold. With
both sides on the same axis, a lot is the range between two adjacent interval boundaries. This needs
only running sums and maxima, avoiding a self-join on trades or iteration over a queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, least, struct, when

from tickerloom.functions.columns import first_match
from tickerloom.functions.dates import LOCAL_ZONE, local_date
from tickerloom.operators.common.hot_groups import max_group_size, may_have_hot_groups
from tickerloom.operators.common.running import (
    SMALL_GROUP_ROWS,
    running_max,
    rank_in_group,
    running_sum,
    with_running_aggregates,
)
from tickerloom.operators.portfolio.positions import POSITION_KEY, TRADE_ORDER, is_buy
from tickerloom.schemas import MONEY_TOTAL_TYPE
from tickerloom.session import checkpoint


def match_fifo_lots(trades: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each position's lots in FIFO order, with status `closed`, `open` or `short`.

    The n-th share sold closes the n-th share bought, even if the buy comes later, which makes the
    holding period negative. Trades without a positive quantity are excluded.
    """
    trades = trades.filter(col("quantity") > 0).select(
        *POSITION_KEY, *TRADE_ORDER, "quantity", "price", is_buy().alias("buys")
    )
    is_buy_side = col("buys")
    quantity = col("quantity")
    boundary = col("mark")
    max_rows = max_group_size(trades, "portfolio_id") + 1
    sides = {"bought": is_buy_side, "sold": ~is_buy_side}
    sums = {name: running_sum(when(side, quantity)) for name, side in sides.items()}
    running = with_running_aggregates(
        trades, POSITION_KEY, TRADE_ORDER, largest=max_rows, **sums
    )

    end = when(is_buy_side, col("bought")).otherwise(col("sold"))
    day = local_date("transaction_date", zone).alias("day")
    new_trade = when(boundary < end, struct(end.alias("end"), "trade_id", "price", day))
    boundaries = (
        running.withColumn("mark", explode(array(end - quantity, end)))
        .groupBy(*POSITION_KEY, "mark")
        .agg(F.max(when(is_buy_side, new_trade)), F.max(when(~is_buy_side, new_trade)))
        .toDF(*POSITION_KEY, "mark", "new_buy", "new_sell")
    )
    if may_have_hot_groups(trades.sparkSession, max_rows, SMALL_GROUP_ROWS):
        boundaries = checkpoint(boundaries)
    aggs = {side: running_max(f"new_{side}") for side in ("buy", "sell")}
    aggs["lot_no"] = rank_in_group()
    lots = with_running_aggregates(
        boundaries, POSITION_KEY, ["mark"], largest=max_rows, **aggs
    )

    buy, sell = (
        when(boundary < col(side)["end"], col(side)) for side in ("buy", "sell")
    )
    shares = least(buy["end"], sell["end"]) - boundary
    status = first_match(
        (sell.isNull(), "open"), (buy.isNull(), "short"), otherwise="closed"
    )
    return lots.filter(shares.isNotNull()).select(
        *POSITION_KEY,
        "lot_no",
        status.alias("status"),
        buy["trade_id"].alias("buy_trade_id"),
        sell["trade_id"].alias("sell_trade_id"),
        shares.alias("quantity"),
        (shares * (sell["price"] - buy["price"]))
        .cast(MONEY_TOTAL_TYPE)
        .alias("profit"),
        datediff(sell["day"], buy["day"]).alias("holding_days"),
    )
