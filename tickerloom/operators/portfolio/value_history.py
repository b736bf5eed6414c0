"""Point-in-time portfolio valuations, using only data available as of each month end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
    year,
)

from tickerloom.functions.dates import LOCAL_ZONE, local_date, local_midnight
from tickerloom.functions.numbers import total
from tickerloom.operators.common.keyed import lookup, last_per_key
from tickerloom.operators.portfolio.blocks import BLOCK, BlockLayout
from tickerloom.operators.portfolio.positions import (
    POSITION_KEY,
    average_price,
    position_deltas,
    position_sums,
)
from tickerloom.schemas import MONEY_TOTAL_TYPE


def month_end_values(
    trades: DataFrame,
    portfolios: DataFrame,
    assets: DataFrame,
    closes: DataFrame,
    last_month: date,
    num_months: int = 12,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute month-end cost and value per portfolio for `num_months` months through `last_month`.

    Positions use the latest close as of month end, falling back to their average price. Trades
    and closes are first reduced to one row per month, capping each window at `num_months` rows.
    Priced positions are partitioned by `BlockLayout` to limit the portfolios aggregated per task.
    """

    def to_month_offset(day: Column) -> Column:
        """Return the signed offset from `last_month`, clamping earlier dates to the first month."""
        offset = (year(day) - last_month.year) * 12 + month(day) - last_month.month
        return greatest(offset, lit(1 - num_months))

    end_exclusive = date_add(last_day(lit(last_month)), 1)
    trades = trades.filter(
        col("transaction_date") < local_midnight(end_exclusive, zone)
    )
    trades = trades.withColumn(
        "month", to_month_offset(local_date("transaction_date", zone))
    )
    closes = closes.filter(col("bar_date") < end_exclusive)
    closes = closes.withColumn("month", to_month_offset(col("bar_date")))
    prices = assets.join(_monthly_prices(closes), "symbol", "left").select(
        "asset_id", "prices"
    )
    positions = _monthly_positions(trades).join(
        portfolios.select("portfolio_id"), "portfolio_id"
    )
    layout = BlockLayout.sized_for(trades)
    priced_positions = (
        layout.assign(lookup(positions, prices, "asset_id", "inner"), "asset_id")
        .withColumn("month", explode("valid_in"))
        .withColumn("price", try_element_at("prices", "month"))
        .select(
            BLOCK, "portfolio_id", "month", "net_quantity", "average_price", "price"
        )
        .repartition(layout.whole + layout.shared, BLOCK)
    )

    quantity = col("net_quantity")
    price = col("price")
    totals = priced_positions.groupBy("portfolio_id", "month").agg(
        total(F.sum(quantity * coalesce(price, "average_price"))).alias("total_value"),
        total(F.sum(quantity * col("average_price"))).alias("total_cost"),
        count_if((quantity != 0) & price.isNull()).alias("unpriced_positions"),
    )
    return totals.select(
        "portfolio_id",
        last_day(add_months(lit(last_month), "month")).alias("month_end"),
        "total_value",
        "total_cost",
        (col("total_value") - col("total_cost")).alias("profit"),
        "unpriced_positions",
    )


def _monthly_positions(trades: DataFrame) -> DataFrame:
    """Snapshot each position after every month with trades; `valid_in` lists the months covered."""
    window = Window.partitionBy(*POSITION_KEY).orderBy("month")
    running_sums = {name: F.sum(name).over(window) for name in position_deltas()}
    return (
        trades.groupBy(*POSITION_KEY, "month")
        .agg(*position_sums())
        .withColumns({**running_sums, "valid_in": _months_until_next(window)})
        .withColumn("average_price", average_price())
    )


def _monthly_prices(closes: DataFrame) -> DataFrame:
    """Build a per-symbol map from month to the latest close as of that month's end."""
    latest_closes = last_per_key(
        closes.dropna(subset="close"), ["symbol", "month"], "bar_date"
    )
    valid_in = _months_until_next(Window.partitionBy("symbol").orderBy("month"))
    entry = struct("month", col("close").cast(MONEY_TOTAL_TYPE))
    return (
        latest_closes.withColumn("valid_in", valid_in)
        .withColumn("month", explode("valid_in"))
        .groupBy("symbol")
        .agg(map_from_entries(collect_list(entry)).alias("prices"))
    )


def _months_until_next(window: WindowSpec) -> Column:
    """Return this row's month and the missing months after it, for forward-filling."""
    return sequence("month", lead("month", 1, 1).over(window) - 1)
