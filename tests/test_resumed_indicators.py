"""Verify that indicators computed incrementally from stored state match a full recompute."""

import random
from datetime import UTC, datetime, time, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.tables import FIRST_DAY, bars, column, write_landing_tables, collect_rows
from tickerloom.operators.market import resuming
from tickerloom.operators.market.indicators import with_indicators
from tickerloom.plans import streams
from tickerloom.session import checkpoint

INDICATOR_COLUMNS = (
    "symbol",
    "bar_date",
    "ma5",
    "ma20",
    "rsi",
    "macd_line",
    "macd_signal",
    "suggestion",
)
LENGTH = 70


@pytest.fixture(scope="module")
def histories(spark):
    """Build four price history scenarios, each repeated for every cutoff date in `cut`."""
    rng = random.Random(8)
    random_closes = [round(rng.uniform(90, 110), 2) for _ in range(LENGTH)]
    scenarios = {
        "walk": random_closes,
        "halt": [12.3] * LENGTH,
        "holes": [
            None,
            None,
            *[close if rng.random() < 0.9 else None for close in random_closes[2:]],
        ],
        "long gap": [*random_closes[:9], *[None] * 30, *random_closes[39:]],
    }
    rows = [
        (
            f"{scenario} {cutoff}",
            FIRST_DAY + timedelta(day),
            close,
            FIRST_DAY + timedelta(cutoff),
        )
        for scenario, closes in scenarios.items()
        for cutoff in (
            0,
            1,
            2,
            3,
            4,
            5,
            12,
            13,
            14,
            18,
            19,
            20,
            21,
            35,
            39,
            40,
            58,
            LENGTH - 1,
        )
        for day, close in enumerate(closes)
    ]
    schema = "symbol string, bar_date date, close double, cut date"
    return checkpoint(spark.createDataFrame(rows, schema))


def test_resuming_from_any_cutoff_matches_full_recompute(histories):
    since_cutoff = col("bar_date") >= col("cut")
    stale_df = histories.withColumn(
        "close", when(since_cutoff, 1.0).otherwise(col("close"))
    )
    stored_df = checkpoint(resuming.with_resumable_indicators(stale_df))
    resumed_rows = collect_rows(
        resuming.recompute_indicators(
            histories, histories.filter(since_cutoff), stored_df
        )
    )
    assert_same_rows(
        resumed_rows,
        collect_rows(
            resuming.with_resumable_indicators(histories).filter(since_cutoff)
        ),
    )
    expected_df = (
        with_indicators(histories).filter(since_cutoff).select(*INDICATOR_COLUMNS)
    )
    assert_same_rows(
        [{name: row[name] for name in INDICATOR_COLUMNS} for row in resumed_rows],
        collect_rows(expected_df),
    )


def test_single_bar_update_matches_full_recompute(histories):
    is_new_bar = (col("bar_date") == col("cut")) & col("close").isNotNull()
    prior_state_df = resuming.get_prior_indicator_state(
        histories.filter(is_new_bar), histories
    )
    actual_df = resuming.with_next_bar(prior_state_df, col("close")).select(
        *INDICATOR_COLUMNS
    )
    expected_df = (
        with_indicators(histories).filter(is_new_bar).select(*INDICATOR_COLUMNS)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_signals_use_first_quote_per_poll_and_alert_on_suggestion_change(
    spark, tmp_path, out_dir
):
    def make_quote(row_seq, price, hour):
        # Times from 17:00 UTC onward fall on the next day in Vietnam.
        polled_at = datetime.combine(FIRST_DAY + timedelta(20), time(hour), UTC)
        quote = {"listing": {"symbol": "AAA"}, "match": {"match_price": price}}
        return {"row_seq": row_seq, "polled_at": polled_at, **quote}

    def run_signal_stream(*quotes):
        signals_df = streams.stream_intraday_signals(
            spark, write_landing_tables(tmp_path, quote_board=quotes), out_dir
        )
        return (
            signals_df.orderBy("polled_at")
            .select("price", "ma5", "suggestion", "alert")
            .collect()
        )

    write_landing_tables(
        tmp_path, daily_bars=bars([float(close) for close in range(101, 131)])
    )
    buy_signal = (122, 120, "BUY", False)
    assert (
        run_signal_stream(
            make_quote(5, 122.0, 17), make_quote(6, 122.0, 18), make_quote(7, 0.0, 19)
        )
        == [buy_signal] * 2
    )
    late_quotes = [
        make_quote(1, 2.0, 17),
        make_quote(2, None, 18),
        make_quote(8, 122.0, 19),
        make_quote(9, 121.0, 16),
    ]
    assert run_signal_stream(*late_quotes) == [
        (121, 119, "BUY", False),
        (2, 96, "SELL/AVOID", True),
    ]
