"""DuckDB SQL equivalents of the final tables produced by the jobs in `streams`."""

from tickerloom.plans.common_sql import (
    REQUESTS,
    finite,
    local_time,
    money,
    total,
    unit_price,
)
from tickerloom.plans.deposits_sql import CLAIMS
from tickerloom.plans.feed_sql import BARS
from tickerloom.plans.ledger_sql import MOVEMENTS
from tickerloom.plans.portfolios_sql import POSITIONS
from tickerloom.plans.signals_sql import SIGNALS
from tickerloom.plans.withdrawals_sql import DEDUPLICATED_REQUESTS

STREAM_POSITIONS = f"""
WITH {POSITIONS}
SELECT portfolio_id, asset_id, trade_count, quantity,
       {unit_price("spent", "bought")} AS average_price
FROM sums
"""

STREAM_WALLET_BALANCES = f"""
WITH {MOVEMENTS}
SELECT user_id, count(*) AS movement_count, sum(change) AS balance FROM movements GROUP BY user_id
"""

STREAM_DUPLICATE_GUARD = f"""
WITH RECURSIVE {REQUESTS},
candidates AS (
    SELECT *, min(request_id) OVER (
                  PARTITION BY user_id, action, cash.amount,
                               if(action = 'deposit', cash.payment_method, NULL)) AS alike
    FROM requests
    WHERE action IN ('deposit', 'withdraw') AND user_id IS NOT NULL AND cash.amount IS NOT NULL
), {DEDUPLICATED_REQUESTS}
SELECT request_id, user_id, accepted_id = request_id AS accepted,
       nullif(accepted_id, request_id) AS duplicate_of
FROM candidates JOIN guarded USING (request_id)
"""

LIVE_PRICES = f"""
prices AS (
    SELECT listing.symbol AS symbol, {money("match.match_price")} AS price
    FROM quote_board WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing.symbol ORDER BY polled_at DESC, row_seq) = 1
)"""

STREAM_PORTFOLIO_VALUES = f"""
WITH {POSITIONS}, {LIVE_PRICES}
SELECT portfolio_id, {total("sum(quantity * coalesce(price, current_price))")} AS total_value,
       count(price) FILTER (quantity <> 0) AS live_positions
FROM portfolios LEFT JOIN positions USING (portfolio_id) LEFT JOIN prices USING (symbol)
GROUP BY portfolio_id
"""

STREAM_VALUATIONS = f"""
WITH held AS ({STREAM_POSITIONS}), {LIVE_PRICES}
SELECT portfolio_id, count(*) AS position_count,
       count(price) FILTER (quantity <> 0) AS live_positions,
       {total("sum(quantity * coalesce(price, current_price))")} AS total_value,
       {total("sum(quantity * average_price)")} AS total_cost,
       total_value - total_cost AS profit
FROM held JOIN assets USING (asset_id) LEFT JOIN prices USING (symbol)
GROUP BY portfolio_id
"""

STREAM_DEPOSIT_MATCHES = f"""
WITH {CLAIMS}
SELECT request_id, code,
       CASE WHEN paid IS NULL THEN 'waiting' WHEN agrees THEN 'matched' ELSE 'mismatch' END
           AS status,
       page_id, position, paid
FROM claims WHERE code <> ''
"""

# Build a separate price history for each poll, using its `row_seq` as the symbol.
STREAM_INTRADAY_SIGNALS = f"""
WITH {BARS},
firsts AS (
    SELECT DISTINCT ON (listing.symbol, polled_at) row_seq, listing.symbol AS symbol, polled_at,
           {local_time("polled_at")}::DATE AS day, {finite("match.match_price")} AS price
    FROM quote_board WHERE listing.symbol IS NOT NULL ORDER BY listing.symbol, polled_at, row_seq
),
polls AS (FROM firsts WHERE price > 0),
extended AS (
    SELECT row_seq AS symbol, bar_date, close FROM polls JOIN bars USING (symbol)
    WHERE bar_date < day
    UNION ALL SELECT row_seq, day, price FROM polls
),
judged AS (
    WITH RECURSIVE bars AS (FROM extended), {SIGNALS}
    SELECT *, lag(suggestion) OVER (PARTITION BY symbol ORDER BY n) AS previous_suggestion
    FROM signals
)
SELECT polls.symbol, polled_at, bar_date, price, ma5, ma20, rsi, macd_line, macd_signal,
       suggestion, previous_suggestion, coalesce(suggestion <> previous_suggestion, false) AS alert
FROM polls JOIN judged ON judged.symbol = row_seq AND bar_date = day
"""
