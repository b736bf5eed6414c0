"""DuckDB SQL reference queries for the jobs in `signals`."""

from tickerloom.plans.common_sql import FIRST_LISTINGS, local_time
from tickerloom.plans.feed_sql import BARS


def _next_ema(prev_ema: str, value: str, span: int, gap: str) -> str:
    alpha = f"(2::DOUBLE / {span + 1})"
    decay = f"pow(1 - {alpha}, {gap} + 1)"
    return f"""CASE WHEN {prev_ema} IS NULL THEN {value}
                    WHEN {value} IS NULL OR {value} = {prev_ema} THEN {prev_ema}
                    ELSE ({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha}) END"""


# ROLLING_INDICATORS and SIGNALS require a `bars` table with symbol, bar_date and close columns.
ROLLING_INDICATORS = """
changes AS (
    SELECT *, row_number() OVER days AS n, close - lag(close) OVER days AS change,
           if(change > 0, change, 0) AS gain, if(change < 0, -change, 0) AS loss
    FROM bars WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
),
windowed AS MATERIALIZED (
    SELECT *,
           CASE WHEN count(close) OVER last5 = 5 THEN sum(close) OVER last5 / 5 END AS ma5,
           CASE WHEN count(close) OVER last20 = 20 THEN sum(close) OVER last20 / 20 END AS ma20,
           CASE WHEN n < 14 THEN NULL WHEN sum(loss) OVER last14 = 0 THEN 0
                ELSE 100 * sum(gain) OVER last14 / sum(gain + loss) OVER last14 END AS rsi
    FROM changes
    WINDOW last5 AS (PARTITION BY symbol ORDER BY n ROWS 4 PRECEDING),
           last14 AS (PARTITION BY symbol ORDER BY n ROWS 13 PRECEDING),
           last20 AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
)"""

SIGNALS = f"""{ROLLING_INDICATORS},
averages(symbol, n, gap, ema12, ema26, macd_signal) AS (
    SELECT DISTINCT symbol, 0::BIGINT, 0, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM windowed
    UNION ALL
    SELECT symbol, n, gap, fast, slow, {_next_ema("macd_signal", "(fast - slow)", 9, "0")}
    FROM (SELECT b.symbol, b.n, if(b.close IS NULL, a.gap + 1, 0) AS gap, a.macd_signal,
                 {_next_ema("a.ema12", "b.close", 12, "a.gap")} AS fast,
                 {_next_ema("a.ema26", "b.close", 26, "a.gap")} AS slow
          FROM averages a JOIN windowed b ON b.symbol = a.symbol AND b.n = a.n + 1)
),
signals AS (
    SELECT *, ema12 - ema26 AS macd_line, macd_line - macd_signal AS macd_histogram,
           CASE WHEN ma5 > ma20 AND rsi < 70 AND macd_line > macd_signal
                     THEN 'MA5 > MA20, RSI < 70, MACD positive: BUY'
                WHEN ma5 > ma20 AND rsi >= 70 THEN 'MA5 > MA20, RSI >= 70: HOLD/SELL'
                WHEN ma5 < ma20 AND rsi <= 30 AND macd_line > macd_signal
                     THEN 'MA5 < MA20, RSI <= 30, MACD positive: WATCH/BUY'
                WHEN ma5 < ma20 AND macd_line <= macd_signal
                     THEN 'MA5 < MA20, MACD negative: SELL/AVOID'
                ELSE 'Neutral: HOLD' END AS reason,
           split_part(reason, ': ', 2) AS suggestion
    FROM windowed JOIN averages USING (symbol, n)
)"""

MOVING_AVERAGES = f"WITH {BARS}, {ROLLING_INDICATORS} SELECT symbol, bar_date, close, ma5, ma20 FROM windowed"

RSI = f"WITH {BARS}, {ROLLING_INDICATORS} SELECT symbol, bar_date, change, gain, loss, rsi FROM windowed"

MACD = f"""
WITH RECURSIVE {BARS}, {SIGNALS}
SELECT symbol, bar_date, ema12, ema26, macd_line, macd_signal, macd_histogram FROM signals
"""

TRADING_SIGNALS = f"""
WITH RECURSIVE {BARS}, {SIGNALS}
SELECT symbol, bar_date, ma5, ma20, rsi, macd_line, macd_signal, suggestion, reason FROM signals
"""

COMPUTE_SIGNAL_FORWARD_RETURNS = f"""
WITH RECURSIVE {BARS}, {SIGNALS},
starts AS (SELECT *, unnest([1, 5, 20]) AS horizon FROM signals WHERE close > 0)
SELECT s.suggestion, horizon, count(*) AS bar_count, avg(e.close / s.close - 1) AS mean_return,
       avg((e.close > s.close)::INT) AS up_share
FROM starts s JOIN windowed e ON e.symbol = s.symbol AND e.n = s.n + horizon
WHERE e.close > 0 GROUP BY ALL
"""

COMPUTE_INDUSTRY_SIGNAL_BREADTH = f"""
WITH RECURSIVE {BARS}, {SIGNALS}, {FIRST_LISTINGS}
SELECT coalesce(industry_name, 'Unknown') AS industry, bar_date, count(*) AS symbol_count,
       count(*) FILTER (change > 0) AS advancers, count(*) FILTER (change < 0) AS decliners,
       count(*) FILTER (suggestion = 'BUY') AS buy_signals,
       count(*) FILTER (suggestion = 'SELL/AVOID') AS sell_signals,
       count(*) FILTER (suggestion <> previous) AS changed_signals
FROM (SELECT *, lag(suggestion) OVER (PARTITION BY symbol ORDER BY n) AS previous FROM signals)
LEFT JOIN first_listings USING (symbol) GROUP BY ALL
"""

COMPARE_TRADES_TO_SIGNALS = f"""
WITH RECURSIVE {BARS}, {SIGNALS},
traded AS (
    SELECT trade_id, symbol, transaction_type, {local_time("transaction_date")}::DATE AS day
    FROM trades LEFT JOIN assets USING (asset_id)
)
SELECT trade_id, t.symbol, bar_date AS signal_date, suggestion,
       CASE WHEN suggestion IS NULL THEN 'no_signal' WHEN suggestion = 'HOLD' THEN 'neutral'
            WHEN (suggestion LIKE '%BUY') = (transaction_type = 'buy') THEN 'followed'
            ELSE 'against' END AS verdict
FROM traded t ASOF LEFT JOIN signals s ON t.symbol = s.symbol AND t.day > s.bar_date
"""

BACKTEST_SIGNALS = f"""
WITH RECURSIVE {BARS}, {SIGNALS},
days AS MATERIALIZED (
    SELECT symbol, close, row_number() OVER by_day AS day,
           lag(suggestion, 1, '') OVER by_day AS advice
    FROM signals WHERE close > 0 WINDOW by_day AS (PARTITION BY symbol ORDER BY bar_date)
),
replay(symbol, day, close, bought, sold, paid, cash, shares) AS (
    SELECT symbol, day, close, false, false, close, 1::DOUBLE, 0::DOUBLE FROM days WHERE day = 1
    UNION ALL
    SELECT d.symbol, d.day, d.close, shares = 0 AND advice IN ('BUY', 'WATCH/BUY') AS buys,
           shares > 0 AND advice IN ('SELL/AVOID', 'HOLD/SELL') AS sells, if(buys, d.close, paid),
           if(buys, 0, if(sells, shares * d.close, cash)),
           if(sells, 0, if(buys, cash / d.close, shares))
    FROM replay r JOIN days d ON d.symbol = r.symbol AND d.day = r.day + 1
),
valued AS (
    SELECT *, cash + shares * close AS equity,
           equity / max(equity) OVER (PARTITION BY symbol ORDER BY day) AS peak_ratio
    FROM replay
)
SELECT symbol, count(*) AS bar_count, count(*) FILTER (bought) AS buys,
       count(*) FILTER (sold) AS sells, count(*) FILTER (sold AND close > paid) AS wins,
       arg_max(equity, day) AS final_equity,
       arg_max(close, day) / arg_min(close, day) AS hold_equity,
       min(peak_ratio) AS worst_peak_ratio
FROM valued GROUP BY symbol
"""
