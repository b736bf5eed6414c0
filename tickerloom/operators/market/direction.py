"""Price direction classifier, a trained counterpart to the rule-based trading signals."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    greatest,
    lead,
    least,
    lit,
    log,
    signum,
    tanh,
    try_divide,
    when,
)

from tickerloom.functions.columns import first_match
from tickerloom.functions.numbers import finite, zero_if_null
from tickerloom.operators.market.bars import BAR_KEY
from tickerloom.operators.market.indicators import by_day

RETURN_LAGS = (1, 2, 5, 10)
# Scale for tanh normalisation: a move of about this fraction of the close counts as large.
LARGE_MOVE = 0.05
MIN_PROBABILITY = 1e-6


def build_training_examples(
    signals: DataFrame, test_start: date, horizon: int = 5
) -> DataFrame:
    """Build point-in-time features per bar, labelled 1 if the close `horizon` bars later is higher.

    The `split` is chronological. Bars before `test_start` whose outcome falls on or after it are
    marked `gap`, so the test period cannot leak into the training labels.
    """
    future_close = lead("close", horizon).over(by_day())
    split = first_match(
        (col("bar_date") >= lit(test_start), "test"),
        (lead("bar_date", horizon).over(by_day()) < lit(test_start), "train"),
        otherwise="gap",
    )
    examples = signals.select(
        *BAR_KEY,
        "ma20",
        split.alias("split"),
        (future_close > col("close")).cast("int").alias("label"),
        array_to_vector(array(*_features())).alias("features"),
    )
    return examples.dropna(subset=["ma20", "label"]).drop("ma20")


def _features() -> list[Column]:
    """Return feature columns scaled to [-1, 1] and independent of the price level."""
    close, change = col("close"), col("change")
    rolling_window = by_day().rowsBetween(-4, 0)

    def normalise(price_diff: Column) -> Column:
        return tanh(try_divide(price_diff, F.abs(close) * LARGE_MOVE))

    features = [
        *[normalise(close - F.lag(close, lag).over(by_day())) for lag in RETURN_LAGS],
        normalise(close - col("ma5")),
        normalise(col("ma5") - col("ma20")),
        normalise(col("macd_line")),
        normalise(col("macd_histogram")),
        normalise(avg(F.abs(change)).over(rolling_window)),
        col("rsi") / 50 - 1,
        (col("rsi") == 0).cast("double"),
        avg(signum(change)).over(rolling_window),
        avg((change == 0).cast("double")).over(rolling_window),
    ]
    return [zero_if_null(finite(feature)) for feature in features]


def fit_model(
    examples: DataFrame, regularisation: float = 0.02
) -> LogisticRegressionModel:
    """Fit a single logistic regression across all symbols on the `train` split.

    One all-zero example per label is added, as in Laplace smoothing, so that a model can be fitted
    even when the training set is empty or contains only one class.
    """
    train = examples.filter(col("split") == "train").select("label", "features")
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label"),
        array_to_vector(array_repeat(lit(0.0), len(_features()))).alias("features"),
    )
    estimator = LogisticRegression(regParam=regularisation, tol=1e-4, family="binomial")
    return estimator.fit(train.unionByName(pseudo_examples))


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict `p_up`, the probability of a price increase, clipped to exclude 0 and 1."""
    p_up = vector_to_array("probability")[1]
    clipped = least(greatest(p_up, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
    return model.transform(examples).select(
        *BAR_KEY, "split", "label", clipped.alias("p_up")
    )


def log_losses(predictions: DataFrame) -> DataFrame:
    """Return a single row with the train and test log loss of the model and a baseline.

    The baseline always predicts the positive class rate of the training set.
    """
    label, p_up = col("label"), col("p_up")

    def log_loss(actual: Column, predicted: Column) -> Column:
        return -(actual * log(predicted) + (1 - actual) * log(1 - predicted))

    def mean(split: str, value: Column) -> Column:
        return avg(when(col("split") == split, value))

    return predictions.agg(
        mean("train", log_loss(label, p_up)).alias("train_log_loss"),
        log_loss(mean("train", label), mean("train", label)).alias("train_baseline"),
        mean("test", log_loss(label, p_up)).alias("test_log_loss"),
        log_loss(mean("test", label), mean("train", label)).alias("test_baseline"),
    )
