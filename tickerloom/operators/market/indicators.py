"""Technical indicators and the trading signal derived from them.

Input bars must have one row per `symbol` and `bar_date`, so a symbol's row count is bounded by
the number of calendar days, regardless of skew in the raw feed. Window frames count bars, not
days. The window functions and MACD share one sorted partitioning by symbol, so applying them in
that order requires only a single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    nanvl,
    row_number,
    substring_index,
    when,
)

from tickerloom.functions.columns import first_match
from tickerloom.operators.market.smoothing import with_exponential_averages

INDICATORS = ("ma5", "ma20", "rsi", "macd_line", "macd_signal", "macd_histogram")
ADVICE = ("suggestion", "reason")

# The periods and thresholds of the service's trading rules.
AVERAGE_LENGTHS = (5, 20)
RSI_PERIOD = 14
MACD_SPANS = (12, 26, 9)
OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30
TREND_BARS = 5

# The explanation displayed with each suggestion.
REASONS = {
    "BUY": "MA5 > MA20, RSI < 70, MACD positive: BUY",
    "HOLD/SELL": "MA5 > MA20, RSI >= 70: HOLD/SELL",
    "WATCH/BUY": "MA5 < MA20, RSI <= 30, MACD positive: WATCH/BUY",
    "SELL/AVOID": "MA5 < MA20, MACD negative: SELL/AVOID",
    "HOLD": "Neutral: HOLD",
}
BUY_ADVICE = ("BUY", "WATCH/BUY")
SELL_ADVICE = ("SELL/AVOID", "HOLD/SELL")

# Adding and subtracting this rounds a price to a multiple of 2**-16.
_SPLIT_FACTOR = 2.0**36


def by_day() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by bar date."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def split_price(close: Column) -> dict[str, Column]:
    """Split a close into a rounded `coarse` part and a `fine` remainder for exact summation.

    A null close gives a NaN remainder, which propagates only to the sums that include it.
    """
    coarse = close + _SPLIT_FACTOR - _SPLIT_FACTOR
    return {"coarse": coarse, "fine": coalesce(close - coarse, lit(math.nan))}


def with_moving_averages(
    bars: DataFrame, periods: Sequence[int] = AVERAGE_LENGTHS
) -> DataFrame:
    """Add `ma<n>`, the simple moving average of the last n closes, or null if any is missing.

    The coarse and fine parts of the closes are summed separately to keep both sums exact. Equal
    averages, such as during a trading halt, therefore compare equal even at fractional prices.
    """
    parts = split_price(col("close"))
    window = by_day()

    def sma(period: int) -> Column:
        frame = window.rowsBetween(1 - period, 0)
        exact_sum = F.sum("coarse").over(frame) + F.sum("fine").over(frame)
        return when(
            row_number().over(window) >= period, nanvl(exact_sum / period, lit(None))
        )

    return (
        bars.withColumns(parts)
        .withColumns({f"ma{n}": sma(n) for n in periods})
        .drop(*parts)
    )


def with_price_changes(bars: DataFrame) -> DataFrame:
    """Add the `change` from the previous close, plus `gain` and `loss` (both 0 if it is null)."""
    change, zero = col("change"), lit(0.0)
    return bars.withColumn(
        "change", col("close") - lag("close").over(by_day())
    ).withColumns(
        {"gain": greatest(zero, change), "loss": greatest(zero, zero - change)}
    )


def relative_strength(
    gains: Column, losses: Column, zero_loss_rsi: float = 0.0
) -> Column:
    """Compute the RSI: a period's gains as a percentage of its gains plus losses."""
    rsi = least(100 * gains / (gains + losses), lit(100.0))
    return when(losses == 0, zero_loss_rsi).otherwise(rsi)


def with_rsi(
    bars: DataFrame, period: int = RSI_PERIOD, zero_loss_rsi: float = 0.0
) -> DataFrame:
    """Add price changes and the unsmoothed relative strength index (null before bar `period`).

    The service has always shown 0 for a period with no losses; set `zero_loss_rsi` to 100 for
    the standard definition.
    """
    frame = by_day().rowsBetween(1 - period, 0)
    sums = {
        "gains": F.sum("gain").over(frame),
        "losses": F.sum("loss").over(frame),
        "bars_so_far": row_number().over(by_day()),
    }
    raw_rsi = relative_strength(col("gains"), col("losses"), zero_loss_rsi)
    rsi = when(col("bars_so_far") >= period, raw_rsi)
    return with_price_changes(bars).withColumns(sums).withColumn("rsi", rsi).drop(*sums)


def with_macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    known: str | None = None,
) -> DataFrame:
    """Add `ema<fast>`, `ema<slow>` and the MACD line, signal and histogram.

    Every column of `bars` is serialised to Python workers, so select only those you need first.
    See `with_exponential_averages` for `known`.
    """
    ema_columns = (f"ema{fast}", f"ema{slow}")
    macd_line = col(ema_columns[0]) - col(ema_columns[1])
    return with_exponential_averages(bars, fast, slow, signal, known).select(
        *bars.columns,
        *ema_columns,
        macd_line.alias("macd_line"),
        "macd_signal",
        (macd_line - col("macd_signal")).alias("macd_histogram"),
    )


def with_signal(indicators: DataFrame) -> DataFrame:
    """Add the `suggestion` and its `reason`. Comparisons with a null indicator do not match."""
    is_uptrend = col("ma5") > col("ma20")
    is_downtrend = col("ma5") < col("ma20")
    is_macd_bullish = col("macd_line") > col("macd_signal")
    rsi = col("rsi")
    reason = first_match(
        (is_uptrend & (rsi < OVERBOUGHT_RSI) & is_macd_bullish, REASONS["BUY"]),
        (is_uptrend & (rsi >= OVERBOUGHT_RSI), REASONS["HOLD/SELL"]),
        (is_downtrend & (rsi <= OVERSOLD_RSI) & is_macd_bullish, REASONS["WATCH/BUY"]),
        (is_downtrend & ~is_macd_bullish, REASONS["SELL/AVOID"]),
        otherwise=REASONS["HOLD"],
    )
    suggestion = substring_index(reason, " ", -1)
    return indicators.withColumns({"suggestion": suggestion, "reason": reason})


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the daily `change` and all `INDICATORS` and `ADVICE` columns.

    Filter by date afterwards: dropping early bars first would change the averages.
    """
    windowed = with_rsi(with_moving_averages(bars)).drop("gain", "loss")
    return with_signal(with_macd(windowed)).select(
        *bars.columns, "change", *INDICATORS, *ADVICE
    )


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its indicators, trading signal and trend.

    Only MACD needs the full history, so the other indicators use just the most recent bars.
    """
    is_recent = lead("bar_date", max(AVERAGE_LENGTHS)).over(by_day()).isNull()
    recent_bars = (
        with_macd(bars.withColumn("recent", is_recent)).filter("recent").drop("recent")
    )
    return with_signal(latest_with_trend(with_rsi(with_moving_averages(recent_bars))))


def latest_with_trend(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its five-bar `trend` (null for shorter histories)."""
    window = by_day()
    close = col("close")
    lagged_close = lag("close", TREND_BARS - 1).over(window)
    trend = first_match(
        (row_number().over(window) < TREND_BARS, None),
        (close > lagged_close, "UPTREND"),
        (close < lagged_close, "DOWNTREND"),
        otherwise="SIDEWAYS",
    )
    flagged = bars.withColumns(
        {"trend": trend, "latest": lead("bar_date").over(window).isNull()}
    )
    return flagged.filter("latest").drop("latest")
