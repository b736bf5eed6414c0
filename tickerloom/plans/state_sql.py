"""DuckDB SQL reference queries for the jobs in `state`."""

from tickerloom.plans.common_sql import FIRST_LISTINGS
from tickerloom.plans.feed_sql import BARS, LIVE_QUOTES, MESSAGE_BARS, MESSAGES
from tickerloom.plans.signals_sql import SIGNALS

_FILLED_QUOTE = """coalesce(current_price, 0) AS current_price, coalesce(ceiling, 0) AS ceiling,
                   coalesce(floor, 0) AS floor, coalesce(vol, 0) AS vol"""

STATE = f"""{MESSAGE_BARS}, {SIGNALS},
state AS (SELECT * REPLACE ({_FILLED_QUOTE}) FROM signals),
last_bars AS (
    SELECT *, n AS bar_count, min(bar_date) OVER days AS first_date,
           CASE WHEN n < 5 THEN NULL WHEN close > lag(close, 4) OVER days THEN 'UPTREND'
                WHEN close < lag(close, 4) OVER days THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
    FROM state WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
    QUALIFY n = max(n) OVER (PARTITION BY symbol)
)"""

STREAM_INDICATORS = f"""
WITH RECURSIVE {STATE}
SELECT symbol, bar_date, current_price, ceiling, floor, vol, open, high, low, close, volume,
       ma5, ma20, rsi, macd_line, macd_signal, macd_histogram, suggestion, reason
FROM state
"""

MARKET_SIGNALS_END_TO_END = f"""
WITH RECURSIVE {LIVE_QUOTES}, {FIRST_LISTINGS},
landed AS (WITH {BARS} SELECT * FROM bars),
bars AS (
    SELECT * FROM landed SEMI JOIN first_listings USING (symbol)
    WHERE bar_date BETWEEN DATE '2020-01-01' AND DATE '2024-07-01'
), {SIGNALS}
SELECT symbol, coalesce(match_price, 0) AS current_price, n AS bar_count, bar_date, close,
       ma5, ma20, rsi, macd_line, macd_signal, suggestion, reason
FROM signals LEFT JOIN live USING (symbol) QUALIFY n = max(n) OVER (PARTITION BY symbol)
"""

UPSERT_LATEST_STATE = f"""
WITH {MESSAGES},
usable AS (
    SELECT symbol, msg_offset, {_FILLED_QUOTE}, published_at AS updated_at,
           published_at >= TIMESTAMPTZ '2024-06-28 00:00:00+00' AS in_load,
           count(DISTINCT bar_date) AS bar_count
    FROM dated GROUP BY ALL
)
SELECT symbol,
       CASE WHEN NOT in_load THEN 'kept'
            WHEN bool_and(in_load) OVER (PARTITION BY symbol) THEN 'inserted'
            ELSE 'updated' END AS action,
       msg_offset, current_price, ceiling, floor, vol, bar_count, updated_at
FROM usable
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY in_load DESC, msg_offset DESC) = 1
"""

STOCK_CHARTS = f"""
WITH stored AS (WITH {MESSAGE_BARS} SELECT * FROM bars), raw AS (WITH {BARS} SELECT * FROM bars)
SELECT symbol, bar_date, 'state' AS source, coalesce(open, 0) AS open, coalesce(high, 0) AS high,
       coalesce(low, 0) AS low, coalesce(close, 0) AS close, coalesce(volume, 0) AS volume
FROM stored
UNION ALL
SELECT symbol, bar_date, 'raw', open, high, low, close, NULL
FROM raw ANTI JOIN stored USING (symbol)
WHERE bar_date BETWEEN DATE '2000-01-01' AND DATE '2024-07-01'
"""

CHART_SERIES = f"""
WITH RECURSIVE {STATE}
SELECT symbol, series, bar_date, value
FROM state UNPIVOT (value FOR series IN (ma5, ma20, rsi, macd_line, macd_signal, macd_histogram))
"""

STORED_PRICE_BOARD = f"""
WITH RECURSIVE {STATE}
SELECT symbol, ceiling, floor, (ceiling + floor) / 2 AS ref_price, current_price, vol,
       suggestion, reason
FROM last_bars
"""

STOCK_SUMMARIES = f"""
WITH RECURSIVE {STATE}
SELECT symbol, current_price, ceiling, floor, vol, bar_date, close,
       ma5, ma20, rsi, macd_line, macd_signal, macd_histogram, suggestion, reason, trend
FROM last_bars
"""

MARKET_OVERVIEW = f"""
WITH RECURSIVE {STATE}
SELECT symbol, (row_number() OVER (ORDER BY symbol))::INT AS rank, current_price,
       coalesce(trend, 'SIDEWAYS') AS trend, count(*) OVER () AS symbol_count
FROM last_bars QUALIFY rank <= 5
"""
