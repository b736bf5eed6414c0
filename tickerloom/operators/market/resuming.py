"""Compute indicators incrementally from stored state instead of a symbol's full history.

Rolling windows need only the last few closes. Exponential moving averages (EMAs) need their last
values and the number of null closes since, which determines how much their weight has decayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    nanvl,
    row_number,
    struct,
    when,
)

from tickerloom.functions.numbers import zero_if_null
from tickerloom.operators.common.keyed import broadcast_if_small, lookup
from tickerloom.operators.market.indicators import (
    ADVICE,
    AVERAGE_LENGTHS,
    INDICATORS,
    MACD_SPANS,
    RSI_PERIOD,
    by_day,
    split_price,
    relative_strength,
    with_macd,
    with_moving_averages,
    with_rsi,
    with_signal,
)
from tickerloom.session import checkpoint

_AVERAGES = ("ema12", "ema26", "macd_signal")
_LOOKBACK_BARS = max(*AVERAGE_LENGTHS, RSI_PERIOD + 1) - 1


def with_resumable_indicators(
    bars: DataFrame, lookback: DataFrame | None = None
) -> DataFrame:
    """Add the `with_indicators` columns plus resume state: EMAs, `bar_number` and `resume_from`.

    An incremental run needs the rows whose `bar_number` is at least the last row's `resume_from`.
    Pass those rows as `lookback` to resume each symbol's indicators over the new `bars`.
    """
    bar_number = col("bar_number")
    is_new = col("stored").isNull()
    state = struct("bar_number", *_AVERAGES).alias("stored")
    if lookback is None:
        state_type = (
            "struct<bar_number: int, ema12: double, ema26: double, macd_signal: double>"
        )
        df = bars.withColumn("stored", lit(None).cast(state_type))
    else:
        df = bars.unionByName(
            lookback.select(*bars.columns, state), allowMissingColumns=True
        )

    window = by_day()
    first_number = coalesce(first("stored.bar_number").over(window), lit(1))
    df = df.withColumn("bar_number", first_number + row_number().over(window) - 1)
    last_priced_bar = F.max(when(col("close").isNotNull(), bar_number)).over(window)
    df = df.withColumn(
        "resume_from", least(bar_number + 1 - _LOOKBACK_BARS, last_priced_bar)
    )
    windowed = with_rsi(with_moving_averages(df)).drop("gain", "loss")
    signals = with_signal(with_macd(windowed, known="stored")).filter(is_new)
    added_cols = (
        "change",
        *INDICATORS,
        *ADVICE,
        *_AVERAGES[:2],
        "bar_number",
        "resume_from",
    )
    return signals.select(*bars.columns, *added_cols)


def get_earliest_revisions(revised: DataFrame) -> DataFrame:
    """Return the earliest revised `bar_date` per symbol, checkpointed to avoid recomputation."""
    return checkpoint(
        revised.groupBy("symbol").agg(F.min("bar_date").alias("bar_date"))
    )


def filter_unrevised(stored: DataFrame, earliest_revisions: DataFrame) -> DataFrame:
    """Return the rows of `stored` that `recompute_indicators` does not replace.

    `earliest_revisions` is the output of `get_earliest_revisions`.
    """
    starts = broadcast_if_small(
        earliest_revisions.withColumnRenamed("bar_date", "start")
    )
    is_unrevised = col("start").isNull() | (col("bar_date") < col("start"))
    return lookup(stored, starts, "symbol").filter(is_unrevised).select(*stored.columns)


def recompute_indicators(
    bars: DataFrame, revised: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the rows to upsert into `stored` for new or `revised` bars, given all current `bars`.

    Each symbol is recomputed from its earliest revised day. Older rows are scanned, not shuffled.
    """
    starts = get_earliest_revisions(revised).withColumnRenamed("bar_date", "start")
    min_start = starts.agg(F.min("start")).first()[0]
    starts = broadcast_if_small(starts)
    day = col("bar_date")
    recent = bars.filter(day >= lit(min_start))
    affected = (
        lookup(recent, starts, "symbol", "inner")
        .filter(day >= col("start"))
        .drop("start")
    )

    unrevised = lookup(stored, starts, "symbol", "inner").filter(day < col("start"))
    cutoffs = unrevised.groupBy("symbol").agg(
        max_by("resume_from", day).alias("needed_from")
    )
    lookback = lookup(
        unrevised, broadcast_if_small(checkpoint(cutoffs)), "symbol", "inner"
    )
    return with_resumable_indicators(
        affected, lookback.filter("bar_number >= needed_from")
    )


def get_prior_indicator_state(days: DataFrame, closes: DataFrame) -> DataFrame:
    """As-of join each `symbol` and `bar_date` in `days` to the prior state `with_next_bar` needs.

    The state columns are null if there is no earlier bar.
    """
    window = by_day()

    def rolling_sum(value: Column | str, count: int) -> Column:
        return F.sum(value).over(window.rowsBetween(1 - count, 0))

    bar_number = col("bar_number")
    state_cols = {
        "next_date": lead("bar_date").over(window),
        "gap": bar_number
        - F.max(when(col("close").isNotNull(), bar_number)).over(window),
        "gains": rolling_sum("gain", RSI_PERIOD - 1),
        "losses": rolling_sum("loss", RSI_PERIOD - 1),
    }
    for length in AVERAGE_LENGTHS:
        for name, part in split_price(col("close")).items():
            state_cols[f"{name}{length}"] = rolling_sum(part, length - 1)

    bars = closes.join(days.select("symbol").distinct(), "symbol", "left_semi")
    bars = with_rsi(with_moving_averages(bars))
    bars = bars.withColumn("bar_number", row_number().over(window))
    bars = with_signal(with_macd(bars.withColumns(state_cols))).select(
        col("symbol").alias("of_symbol"),
        col("bar_date").alias("last_date"),
        col("close").alias("last_close"),
        col("suggestion").alias("previous_suggestion"),
        "bar_number",
        *_AVERAGES,
        *state_cols,
    )
    day = col("bar_date")
    next_date = col("next_date")
    bars = bars.filter(
        next_date.isNull() | (next_date >= days.agg(F.min(day)).scalar())
    )
    is_prior_bar = (col("last_date") < day) & (next_date.isNull() | (day <= next_date))
    joined = days.join(bars, (col("symbol") == col("of_symbol")) & is_prior_bar, "left")
    return joined.drop("of_symbol", "last_date", "next_date")


def with_next_bar(prior_state: DataFrame, close: Column) -> DataFrame:
    """Add indicators and advice for the next `close` to rows from `get_prior_indicator_state`."""
    bar_number = zero_if_null("bar_number") + 1
    parts = split_price(close)

    def moving_average(length: int) -> Column:
        coarse, fine = (col(f"{name}{length}") + part for name, part in parts.items())
        return when(bar_number >= length, nanvl((coarse + fine) / length, lit(None)))

    change = close - col("last_close")
    gains = col("gains") + greatest(lit(0.0), change)
    losses = col("losses") + greatest(lit(0.0), -change)
    fast, slow, signal = MACD_SPANS
    gap, macd = col("gap"), col("macd_line")
    indicators = {
        **{f"ma{length}": moving_average(length) for length in AVERAGE_LENGTHS},
        "rsi": when(bar_number >= RSI_PERIOD, relative_strength(gains, losses)),
        "macd_line": _update_ema("ema12", close, fast, gap)
        - _update_ema("ema26", close, slow, gap),
    }
    updated = prior_state.withColumns(indicators)
    return with_signal(
        updated.withColumn("macd_signal", _update_ema("macd_signal", macd, signal))
    )


def _update_ema(
    ema_col: str, value: Column, span: int, gap: Column | int = 0
) -> Column:
    """Update an EMA with one new value that follows `gap` missing values."""
    alpha = 2 / (span + 1)
    previous = coalesce(ema_col, value)
    decay = F.pow(lit(1 - alpha), gap + 1)
    updated = (decay * previous + alpha * value) / (decay + alpha)
    return when(previous == value, value).otherwise(updated)
