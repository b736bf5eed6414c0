"""Tests for indicators against hand-calculated values and the direction model on held-out data."""

import json
import math
import random
from datetime import date

import pytest

from tests.compare import assert_same_rows, query
from tests.tables import bars, column, write_landing_tables, collect_rows
from tickerloom import half_year
from tickerloom.operators.market.messages import QUOTE_FIELDS
from tickerloom.plans import signals
from tickerloom.plans.feed_sql import BARS
from tickerloom.plans.signals_sql import ROLLING_INDICATORS
from tickerloom.sources.warehouse import Warehouse


def by_day(df, column_name):
    return column(df, column_name, "bar_date")


def test_moving_averages_require_full_window_of_closes(spark, tmp_path):
    result_df = signals.moving_averages(
        spark, write_landing_tables(tmp_path, daily_bars=bars([*range(1, 21), None]))
    )
    assert by_day(result_df, "ma5") == [None] * 4 + list(range(3, 19)) + [None]
    assert by_day(result_df, "ma20") == [None] * 19 + [10.5, None]


def test_uptrend_without_losses_has_zero_rsi_and_buy_signal(spark, tmp_path):
    landing_dir = write_landing_tables(tmp_path, daily_bars=bars(list(range(1, 31))))
    result_df = signals.trading_signals(spark, landing_dir)
    assert by_day(result_df, "rsi") == [None] * 13 + [0] * 17
    assert by_day(result_df, "suggestion") == ["HOLD"] * 19 + ["BUY"] * 11
    assert by_day(signals.rsi(spark, landing_dir, without_loss=100.0), "rsi")[-1] == 100


def test_rsi_treats_first_bar_as_zero_change(spark, tmp_path):
    result_df = signals.rsi(
        spark, write_landing_tables(tmp_path, daily_bars=bars([10, 11] * 7 + [10]))
    )
    assert by_day(result_df, "rsi")[13:] == pytest.approx([700 / 13, 50])


def test_constant_fractional_price_has_zero_macd_and_hold_signal(spark, tmp_path):
    rows = collect_rows(
        signals.trading_signals(
            spark, write_landing_tables(tmp_path, daily_bars=bars([0.1] * 130))
        )
    )
    assert {
        (row["macd_line"], row["macd_signal"], row["suggestion"]) for row in rows
    } == {(0, 0, "HOLD")}


def test_macd_is_seeded_with_first_close_and_decays_across_gaps(spark, tmp_path):
    result_df = signals.macd(
        spark,
        write_landing_tables(tmp_path, daily_bars=bars([None, 10, 23, math.nan, 25])),
    )
    decay, alpha = (11 / 13) ** 2, 2 / 13
    ema_after_gap = (decay * 12 + alpha * 25) / (decay + alpha)
    assert by_day(result_df, "ema12") == pytest.approx(
        [None, 10, 12, 12, ema_after_gap]
    )
    assert by_day(result_df, "macd_line")[:3] == pytest.approx([None, 0, 28 / 27])
    assert by_day(result_df, "macd_signal")[:3] == pytest.approx([None, 0, 28 / 135])


def log_loss(rows, base_rate=None):
    predictions = [
        (row["p_up"] if base_rate is None else base_rate, row["label"]) for row in rows
    ]
    return -sum(math.log(p if label else 1 - p) for p, label in predictions) / len(rows)


def test_direction_model_holdout_loss_is_within_tolerance_of_baseline(
    spark, medium_dir, out_dir
):
    scored_df = signals.train_and_score_direction_model(
        spark, medium_dir, out_dir, test_from=date(2024, 6, 1)
    )
    labels_sql = f"""
        WITH {BARS}, {ROLLING_INDICATORS}
        SELECT a.symbol, a.bar_date, (b.close > a.close)::INT AS label,
               CASE WHEN a.bar_date >= DATE '2024-06-01' THEN 'test'
                    WHEN b.bar_date < DATE '2024-06-01' THEN 'train' ELSE 'gap' END AS split
        FROM windowed a JOIN windowed b ON b.symbol = a.symbol AND b.n = a.n + 5
        WHERE a.ma20 IS NOT NULL AND b.close IS NOT NULL"""
    assert_same_rows(
        collect_rows(scored_df.drop("p_up")), query(medium_dir, labels_sql).to_pylist()
    )

    train, test = (
        collect_rows(scored_df.filter(scored_df["split"] == split))
        for split in ("train", "test")
    )
    base_rate = sum(row["label"] for row in train) / len(train)
    assert log_loss(train) < log_loss(train, base_rate)
    assert log_loss(test) <= 1.05 * log_loss(test, base_rate)
    assert Warehouse(spark, medium_dir, out_dir).reports[
        "direction_log_loss"
    ] == pytest.approx(
        {
            "train_log_loss": log_loss(train),
            "train_baseline": log_loss(train, base_rate),
            "test_log_loss": log_loss(test),
            "test_baseline": log_loss(test, base_rate),
        }
    )


def test_direction_model_has_no_lookahead_bias(spark, tmp_path):
    rng = random.Random(5)
    closes = [rng.randint(90, 110) for _ in range(180)]
    original_scores, perturbed_scores = (
        by_day(
            half_year.learned_direction_signal(
                spark, write_landing_tables(path, daily_bars=bars(c))
            ),
            "p_up",
        )
        for path, c in (
            (tmp_path / "a", closes),
            (tmp_path / "b", closes[:-5] + [1] * 5),
        )
    )
    assert original_scores == pytest.approx(perturbed_scores)


def test_direction_model_predicts_half_probability_without_training_data(
    spark, tmp_path
):
    landing_dir = write_landing_tables(tmp_path, daily_bars=bars(list(range(1, 40))))
    scored_df = signals.train_and_score_direction_model(
        spark, landing_dir, test_from=date(2020, 1, 1)
    )
    assert by_day(scored_df, "p_up") == pytest.approx([0.5] * 15)
