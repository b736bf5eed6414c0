"""Backtesting of trading signals against a buy-and-hold benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    max_by,
    min_by,
    product,
    when,
)

from tickerloom.functions.columns import first_match, is_true
from tickerloom.operators.market.indicators import BUY_ADVICE, SELL_ADVICE, by_day


def backtest(signals: DataFrame) -> DataFrame:
    """Backtest each symbol from an initial equity of 1, executing each signal at the next close.

    Only bars with a positive close are used. The position is either fully invested or all cash,
    with no fees, so it depends only on the latest buy or sell signal and can be computed with
    window functions instead of a sequential simulation.
    """
    window = by_day()
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    close = col("close")
    signal = col("suggestion")
    equity = col("equity")
    is_buy = first_match(
        (signal.isin(*BUY_ADVICE), True), (signal.isin(*SELL_ADVICE), False)
    )
    invested = col("invested")
    was_invested = lag("invested", 1, False).over(window)

    growth = close / col("paid")
    realised_equity = product(when(col("sold"), growth).otherwise(1.0)).over(
        running_window
    )
    equity_curve = (
        signals.filter(close > 0)
        .withColumn(
            "invested", is_true(last(is_buy, ignorenulls=True).over(prior_window))
        )
        .withColumns(
            {"bought": invested & ~was_invested, "sold": was_invested & ~invested}
        )
        .withColumn(
            "paid",
            last(when(col("bought"), close), ignorenulls=True).over(running_window),
        )
        .withColumn("equity", realised_equity * when(invested, growth).otherwise(1.0))
        .withColumn("peak_ratio", equity / F.max(equity).over(running_window))
    )
    return equity_curve.groupBy("symbol").agg(
        count("*").alias("bar_count"),
        count_if("bought").alias("buys"),
        count_if("sold").alias("sells"),
        count_if(col("sold") & (close > col("paid"))).alias("wins"),
        max_by(equity, "bar_date").alias("final_equity"),
        (max_by(close, "bar_date") / min_by(close, "bar_date")).alias("hold_equity"),
        F.min("peak_ratio").alias("worst_peak_ratio"),
    )
