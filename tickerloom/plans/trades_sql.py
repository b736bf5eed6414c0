"""DuckDB SQL equivalents of the jobs in `trades`."""

from tickerloom.operators.common.changes import GENERATED_ID_START
from tickerloom.plans.common_sql import local_time, total, unit_price
from tickerloom.plans.portfolios_sql import TRADE_SUMS

_ENRICHED_TRADES = (
    "trades JOIN portfolios USING (portfolio_id) JOIN assets USING (asset_id)"
)
_NEWEST_FIRST = "ORDER BY transaction_date DESC, trade_id DESC"

POSITION_HISTORY = f"""
SELECT trade_id, portfolio_id, asset_id, transaction_date, net::BIGINT AS quantity_after,
       {unit_price("spent", "bought")} AS average_price_after
FROM (SELECT *, sum(if(transaction_type = 'buy', 1, -1) * quantity::BIGINT) OVER so_far AS net,
             sum(quantity) FILTER (transaction_type = 'buy') OVER so_far AS bought,
             sum(quantity * price::DECIMAL(28,2)) FILTER (transaction_type = 'buy') OVER so_far
                 AS spent
      FROM trades
      WINDOW so_far AS (PARTITION BY portfolio_id, asset_id ORDER BY transaction_date, trade_id))
"""

RECENT_TRADES = f"""
SELECT trade_id, portfolio_id, user_id, in_portfolio::INT AS portfolio_rank,
       if(of_user <= 5, of_user, NULL)::INT AS user_rank,
       symbol, transaction_type, quantity, price, transaction_date
FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id {_NEWEST_FIRST}) AS in_portfolio,
             row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}) AS of_user
      FROM {_ENRICHED_TRADES})
WHERE in_portfolio <= 5
"""

TRADE_HISTORY_PAGES = f"""
SELECT trade_id, user_id, (row_number() OVER newest - 1) // 10 + 1 AS page,
       ((row_number() OVER newest - 1) % 10 + 1)::INT AS row_on_page,
       (count(*) OVER (PARTITION BY user_id) + 9) // 10 AS page_count, symbol, total_amount,
       CASE WHEN notes = '' THEN '-' WHEN length(notes) > 20 THEN left(notes, 19) || '…'
            ELSE notes END AS notes_short
FROM {_ENRICHED_TRADES}
WHERE transaction_type = 'buy'
  AND {local_time("transaction_date")} BETWEEN TIMESTAMP '2024-01-02' AND TIMESTAMP '2024-06-28'
WINDOW newest AS (PARTITION BY user_id {_NEWEST_FIRST})
"""

COMPUTE_TRADE_CALENDAR_FACETS = f"""
SELECT level, left({local_time("transaction_date")}::VARCHAR, width) AS period, transaction_type,
       type AS asset_type, count(*) AS trade_count, {total("sum(total_amount)")} AS total_amount
FROM (SELECT *, unnest(['year', 'month', 'day']) AS level, unnest([4, 7, 10]) AS width
      FROM trades JOIN assets USING (asset_id))
GROUP BY ALL
"""

FACET_TRADES = """
SELECT trades.*, symbol, type AS asset_type FROM trades JOIN assets USING (asset_id)
"""

FIND_DUPLICATE_TRADES = """
SELECT trade_id, portfolio_id, asset_id, transaction_type, quantity, price, transaction_date,
       count(*) OVER alike - 1 AS copies,
       copies * if(transaction_type = 'buy', 1, -1) * quantity AS excess_quantity
FROM trades
WINDOW alike AS (
    PARTITION BY portfolio_id, asset_id, transaction_type, quantity, price, transaction_date
)
QUALIFY copies > 0 AND trade_id = min(trade_id) OVER alike
"""

VOID_DOUBLE_SUBMITS = f"""
WITH judged AS (
    SELECT *, trade_id < {GENERATED_ID_START} AND trade_id > min(trade_id) OVER (
                  PARTITION BY portfolio_id, asset_id, transaction_type, quantity, price,
                               transaction_date) AS is_copy
    FROM trades
),
refunds AS (
    SELECT portfolio_id, asset_id, count(*) AS voided_trades,
           sum(if(transaction_type = 'buy', 1, -1) * quantity::BIGINT * {total("price")}) AS refund
    FROM judged WHERE is_copy GROUP BY ALL
),
sums AS (
    SELECT portfolio_id, asset_id, count(*) AS trade_count, {TRADE_SUMS}
    FROM judged WHERE NOT is_copy GROUP BY ALL
)
SELECT portfolio_id, asset_id, voided_trades, refund, trade_count, quantity,
       {unit_price("spent", "bought")} AS average_price
FROM refunds JOIN sums USING (portfolio_id, asset_id)
"""

FACET_TRADES = f"""
SELECT period, trade_id, transaction_type, symbol, type AS asset_type,
       portfolios.name AS portfolio_name, quantity, price, total_amount, transaction_date
FROM trades JOIN assets USING (asset_id) LEFT JOIN portfolios USING (portfolio_id)
JOIN (VALUES ('2023', 'sell', NULL), ('2024-05', NULL, 'bond'), ('2024-06-28', 'buy', 'stock'))
    AS selections(period, side, kind)
    ON starts_with(strftime({local_time("transaction_date")}, '%Y-%m-%d'), period)
    AND coalesce(side = transaction_type, true) AND coalesce(kind = type, true)
"""

REALIZED_GAINS = f"""
WITH spans AS (
    SELECT portfolio_id, asset_id, transaction_type = 'buy' AS buys, trade_id,
           price::DECIMAL(18,2) AS price, {local_time("transaction_date")}::DATE AS day,
           sum(quantity) OVER (PARTITION BY portfolio_id, asset_id, buys
                               ORDER BY transaction_date, trade_id)::BIGINT AS high,
           high - quantity AS low
    FROM trades WHERE quantity > 0
),
totals AS (
    SELECT portfolio_id, asset_id, least(max(if(buys, high, 0)), max(if(buys, 0, high))) AS matched
    FROM spans GROUP BY ALL
),
lots AS (
    SELECT portfolio_id, asset_id, 'closed' AS status, b.trade_id AS buy_trade_id,
           s.trade_id AS sell_trade_id, greatest(b.low, s.low) AS first_share,
           least(b.high, s.high) - first_share AS quantity, s.price - b.price AS gain,
           s.day - b.day AS days
    FROM spans b JOIN spans s USING (portfolio_id, asset_id)
    WHERE b.buys AND NOT s.buys AND b.low < s.high AND s.low < b.high
    UNION ALL
    SELECT portfolio_id, asset_id, if(buys, 'open', 'short'), if(buys, trade_id, NULL),
           if(buys, NULL, trade_id), greatest(low, matched), high - greatest(low, matched),
           NULL, NULL
    FROM spans JOIN totals USING (portfolio_id, asset_id) WHERE high > matched
)
SELECT portfolio_id, asset_id,
       row_number() OVER (PARTITION BY portfolio_id, asset_id ORDER BY first_share) AS lot_no,
       status, buy_trade_id, sell_trade_id, quantity, (quantity * gain)::DECIMAL(38,2) AS profit,
       days::INT AS holding_days
FROM lots
"""
