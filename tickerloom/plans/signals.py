"""Daily bar jobs: technical indicators, trading signals and signal analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.market import direction, indicators, studies
from tickerloom.operators.market.backtest import backtest
from tickerloom.operators.market.bars import BAR_KEY
from tickerloom.plans.inputs import vendor_closes
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lengths: Sequence[int] = indicators.AVERAGE_LENGTHS,
) -> DataFrame:
    """Compute moving averages of the closing price for each symbol and day."""
    closes = vendor_closes(Warehouse(spark, data_dir, out_dir))
    return indicators.with_moving_averages(closes, lengths)


def rsi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: int = 14,
    without_loss: float = 0.0,
) -> DataFrame:
    """Compute the daily change, gain, loss and relative strength index for each symbol."""
    closes = vendor_closes(Warehouse(spark, data_dir, out_dir))
    return indicators.with_rsi(closes, period, without_loss).drop("close")


def macd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute EMAs and the MACD line, signal and histogram over each symbol's full history."""
    closes = vendor_closes(Warehouse(spark, data_dir, out_dir))
    return indicators.with_macd(closes, fast, slow, signal).drop("close")


def trading_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the trading signal and its reason for each symbol and day."""
    return _compute_signals(Warehouse(spark, data_dir, out_dir)).select(
        *BAR_KEY, "ma5", "ma20", "rsi", "macd_line", "macd_signal", *indicators.ADVICE
    )


def compute_signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Evaluate the trading rules using the forward returns after each signal."""
    closes = vendor_closes(Warehouse(spark, data_dir, out_dir))
    return studies.forward_returns(closes, horizons)


def backtest_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the signals over each symbol's history against a buy-and-hold baseline."""
    return backtest(_compute_signals(Warehouse(spark, data_dir, out_dir)))


def compute_industry_signal_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count advancers, decliners, and buy and sell signals per industry and day."""
    tables = Warehouse(spark, data_dir, out_dir)
    return studies.industry_breadth(_compute_signals(tables), tables["listings"])


def compare_trades_to_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each trade to the latest signal before its date and flag whether it was followed."""
    tables = Warehouse(spark, data_dir, out_dir)
    return studies.judge_trades(
        tables["trades"], tables["assets"], _compute_signals(tables)
    )


def train_and_score_direction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: date,
    horizon: int = 5,
) -> DataFrame:
    """Train on the indicators to predict the probability of a higher close `horizon` bars later.

    The model is saved, then reloaded for scoring. Its path and log losses are
    reported as `direction_model` and `direction_log_loss`.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    examples = checkpoint(
        direction.build_training_examples(_compute_signals(tables), test_from, horizon)
    )
    model_dir = tables.new_folder("direction", "models")
    direction.fit_model(examples).save(model_dir)
    predictions = direction.score(examples, LogisticRegressionModel.load(model_dir))
    losses = direction.log_losses(predictions)
    tables.commit(
        {}, {"direction_model": {"path": model_dir}, "direction_log_loss": losses}
    )
    return predictions


def _compute_signals(tables: Warehouse) -> DataFrame:
    return indicators.with_indicators(vendor_closes(tables))
