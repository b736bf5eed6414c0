"""DuckDB SQL equivalents of the jobs in `orders`. Settlement is tested by replay instead."""

from tickerloom.plans.common_sql import REQUESTS, strict_date, total, unit_price
from tickerloom.plans.portfolios_sql import TRADE_SUMS

ORDERS = f"""{REQUESTS},
filled AS (
    SELECT request_id, sent_at, r.user_id, r.portfolio_id, asset_id, action AS side,
           trade.symbol AS symbol, trade.quantity AS quantity, p.user_id = r.user_id AS owned,
           if(action = 'buy' AND coalesce(trade.price, 0) = 0 AND current_price > 0,
              current_price, coalesce(trade.price, 0)) AS price,
           coalesce({strict_date("trade.transaction_date")}, timezone('UTC', sent_at)::DATE)
               AS trade_date
    FROM requests r LEFT JOIN portfolios p ON p.portfolio_id = r.portfolio_id
    LEFT JOIN assets a ON a.symbol = trade.symbol
    WHERE action IN ('buy', 'sell')
),
checked AS (
    SELECT *, CASE WHEN owned IS NOT TRUE THEN 'portfolio'
                   WHEN coalesce(length(symbol), 0) NOT BETWEEN 1 AND 10 THEN 'symbol'
                   WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
                   WHEN price <= 0 THEN 'price' END AS reject_reason,
           if(reject_reason IS NULL, {total("quantity::BIGINT * price")}, NULL) AS total_amount
    FROM filled
)"""

VALIDATE_ORDERS = f"""
WITH {ORDERS}
SELECT request_id, side, symbol, quantity, price, trade_date, total_amount, reject_reason
FROM checked
"""

PRECHECK_ORDERS = f"""
WITH {ORDERS},
sums AS (SELECT portfolio_id, asset_id, {TRADE_SUMS} FROM trades GROUP BY ALL)
SELECT request_id, side, o.quantity, price, coalesce(u.balance, 0) AS balance,
       coalesce(s.quantity, 0) AS held,
       CASE WHEN side = 'buy' AND coalesce(u.balance, 0) < total_amount THEN 'no_cash'
            WHEN side = 'sell' AND held < o.quantity THEN 'no_shares' ELSE 'ok' END AS outcome
FROM checked o LEFT JOIN app_users u USING (user_id) LEFT JOIN sums s USING (portfolio_id, asset_id)
WHERE reject_reason IS NULL
"""

BOOK_MANUAL_TRADES = f"""
WITH entered AS (
    SELECT *, TRY_CAST(quantity * price::DECIMAL(28,2) AS DECIMAL(15,2)) AS total_amount,
           CASE WHEN regexp_full_match(transaction_date, '.{{10}}T([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN {strict_date("transaction_date[:10]")} + transaction_date[12:]::TIME
           END AS clock
    FROM (SELECT * EXCLUDE (trade), unnest(trade) FROM trade_forms)
),
judged AS (
    SELECT *, CASE
        WHEN (user_id IN (SELECT user_id FROM app_users)) IS NOT TRUE THEN 'user'
        WHEN (portfolio_id IN (SELECT portfolio_id FROM portfolios)) IS NOT TRUE THEN 'portfolio'
        WHEN (asset_id IN (SELECT asset_id FROM assets)) IS NOT TRUE THEN 'asset'
        WHEN (transaction_type IN ('buy', 'sell')) IS NOT TRUE THEN 'type'
        WHEN (quantity >= 0) IS NOT TRUE THEN 'quantity'
        WHEN (price >= 0) IS NOT TRUE THEN 'price'
        WHEN clock IS NULL THEN 'date'
        WHEN total_amount IS NULL THEN 'total'
        ELSE 'booked' END AS outcome
    FROM entered
),
running AS (
    SELECT form_id, timezone('Asia/Ho_Chi_Minh', clock) AS traded_at, total_amount AS total,
           sum(if(transaction_type = 'buy', 1, -1) * quantity::BIGINT) OVER so_far AS net,
           sum(quantity) FILTER (transaction_type = 'buy') OVER so_far AS bought,
           sum(quantity * price::DECIMAL(28,2)) FILTER (transaction_type = 'buy') OVER so_far
               AS spent, {unit_price("spent", "bought")} AS average_price_after
    FROM (SELECT * EXCLUDE (transaction_date) FROM trades
          UNION ALL BY NAME FROM judged WHERE outcome = 'booked')
    WINDOW so_far AS (PARTITION BY portfolio_id, asset_id ORDER BY sent_at NULLS FIRST, form_id)
)
SELECT form_id, portfolio_id, asset_id, outcome, traded_at AS transaction_date,
       total AS total_amount, net::BIGINT AS quantity_after, average_price_after
FROM judged LEFT JOIN running USING (form_id)
"""
