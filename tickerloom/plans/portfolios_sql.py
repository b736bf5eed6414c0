"""DuckDB SQL reference queries for the jobs in `portfolios`."""

from tickerloom.plans.common_sql import (
    REQUESTS,
    cents,
    format_thousands,
    divide_half_even,
    local_time,
    percent,
    stripped,
    total,
    unit_price,
)
from tickerloom.plans.feed_sql import BARS
from tickerloom.plans.state_sql import STATE

TRADE_SUMS = """
    sum(if(transaction_type = 'buy', quantity::BIGINT, -quantity::BIGINT))::BIGINT AS quantity,
    sum(quantity) FILTER (transaction_type = 'buy') AS bought,
    sum(quantity * price::DECIMAL(28,2)) FILTER (transaction_type = 'buy') AS spent"""

POSITIONS = f"""
sums AS (
    SELECT portfolio_id, asset_id, count(*) AS trade_count, {TRADE_SUMS} FROM trades GROUP BY ALL
),
positions AS (
    SELECT portfolio_id, asset_id, user_id, symbol, assets.name, type, sector, current_price,
           quantity, {unit_price("spent", "bought")} AS average_price,
           {total("quantity * average_price")} AS cost, {total("quantity * current_price")} AS value
    FROM sums JOIN portfolios USING (portfolio_id) JOIN assets USING (asset_id)
),
held AS (SELECT * FROM positions WHERE quantity > 0)"""

_VALUATIONS = f"""{POSITIONS},
valuations AS (
    SELECT portfolio_id, p.user_id, target_value, {total("sum(value)")} AS total_value,
           {total("sum(cost)")} AS total_cost, {total("sum(value - cost)")} AS profit,
           count(*) FILTER (quantity > 0) AS open_count
    FROM portfolios p LEFT JOIN positions USING (portfolio_id) GROUP BY ALL
)"""

_VALIDATED_CHANGES = f"""{REQUESTS},
changes AS (
    SELECT r.request_id, r.sent_at, r.action, r.portfolio_id, r.user_id,
           {stripped("r.portfolio.name")} AS new_name, r.portfolio.target_value AS new_target,
           coalesce(r.portfolio.risk_tolerance, 'medium') AS new_risk,
           CASE WHEN r.portfolio_id IS NULL THEN 'portfolio' WHEN u.user_id IS NULL THEN 'user'
                WHEN p.user_id <> r.user_id THEN 'owner' WHEN action = 'portfolio_delete' THEN NULL
                WHEN coalesce(length(new_name), 0) NOT BETWEEN 3 AND 100 THEN 'name'
                WHEN coalesce(new_target, -1) < 0 THEN 'target' END AS reject_reason
    FROM requests r LEFT JOIN app_users u ON u.user_id = r.user_id
    LEFT JOIN portfolios p ON p.portfolio_id = r.portfolio_id
    WHERE action IN ('portfolio_save', 'portfolio_delete')
)"""

REBUILD_POSITIONS = f"""
WITH {POSITIONS}
SELECT portfolio_id, asset_id, quantity, average_price, cost, value, value - cost AS profit,
       {percent("value - cost", "cost")} AS profit_pct
FROM positions
"""

PORTFOLIO_VALUATION = f"""
WITH {_VALUATIONS}
SELECT portfolio_id, user_id, total_value, total_cost, profit,
       {percent("profit", "total_cost", "<> 0")} AS profit_pct,
       {percent("total_value", "target_value", "<> 0")} AS target_progress
FROM valuations
"""

SUMMARIZE_OPEN_POSITIONS = f"""
WITH {POSITIONS}
SELECT portfolio_id, count(asset_id) AS open_positions, {total("sum(cost)")} AS invested,
       {total("sum(value)")} AS current_value, current_value - invested AS profit,
       {percent("profit", "invested")} AS profit_pct
FROM portfolios LEFT JOIN held USING (portfolio_id) GROUP BY portfolio_id
"""

VALUATION_REPORT = f"""
WITH {_VALUATIONS},
exact AS (
    SELECT *, {cents("total_value")} AS value_cents, {cents("total_cost")} AS cost_cents,
           {cents("profit")} * 10000 AS scaled_profit
    FROM valuations
)
SELECT portfolio_id, {format_thousands("total_value")} AS value_text,
       format('{{}}{{:,}}.{{:02d}} VND', if(value_cents < 0, '-', ''),
              (abs(value_cents) // 100)::BIGINT, (abs(value_cents) % 100)::INT) AS value_exact_text,
       if(profit > 0.5, '+', '') || {format_thousands("profit")} AS profit_text,
       (if(cost_cents > 0, {divide_half_even("scaled_profit", "cost_cents")}, 0)::DECIMAL(30,0) * 0.01)
           || '%' AS percent_text,
       greatest(0, least(100, {percent("total_value", "target_value")})) AS progress_pct,
       CASE WHEN progress_pct < 50 THEN 'low' WHEN progress_pct < 80 THEN 'medium'
            ELSE 'high' END AS band,
       CASE sign(profit) WHEN 1 THEN 'gain' WHEN -1 THEN 'loss' ELSE 'flat' END AS direction
FROM exact
"""

OPEN_POSITIONS = f"""
WITH {POSITIONS}
SELECT portfolio_id, asset_id, symbol, name, quantity, average_price, current_price, value,
       {percent("value", "sum(value) OVER (PARTITION BY portfolio_id)")} AS weight_pct
FROM held
"""

ASSET_ALLOCATION = f"""
WITH {POSITIONS}
SELECT *, {percent("value", "sum(value) OVER (PARTITION BY portfolio_id)")} AS share_pct
FROM (SELECT portfolio_id, type AS asset_type, count(*) AS position_count, sum(value) AS value
      FROM held GROUP BY ALL)
"""

COMPUTE_USER_HOLDINGS = f"""
WITH {POSITIONS}
SELECT user_id, asset_id, quantity, cost::DOUBLE / quantity AS average_price, cost, value,
       value - cost AS profit, {percent("value - cost", "cost")} AS profit_pct,
       sum(cost) OVER (PARTITION BY user_id) AS user_cost,
       sum(value) OVER (PARTITION BY user_id) AS user_value,
       {percent("user_value - user_cost", "user_cost")} AS user_profit_pct
FROM (SELECT user_id, asset_id, sum(quantity)::BIGINT AS quantity, sum(cost) AS cost,
             sum(value) AS value
      FROM held GROUP BY ALL)
"""

OWNED_ASSETS = f"""
WITH {POSITIONS}
SELECT asset_id, symbol, name, type, sector, count(*) AS portfolio_count,
       sum(quantity)::BIGINT AS quantity, sum(value) AS value
FROM held GROUP BY ALL
"""

COMPUTE_USER_GOAL_PROGRESS = f"""
WITH {_VALUATIONS}
SELECT *, least(100, {percent("total_value", "total_target")}) AS progress_pct
FROM (SELECT user_id, count(portfolio_id) AS portfolio_count,
             {total("sum(target_value)")} AS total_target,
             {total("sum(total_value)")} AS total_value, {total("sum(profit)")} AS profit
      FROM app_users LEFT JOIN valuations USING (user_id) GROUP BY user_id)
"""

USER_DASHBOARD = f"""
WITH {_VALUATIONS},
recent AS (
    SELECT portfolio_id, count(*) AS traded FROM trades
    WHERE transaction_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY ALL
)
SELECT user_id, {total("sum(v.total_value)")} AS total_value,
       {total("sum(v.total_cost)")} AS total_cost,
       {percent("sum(profit)", "sum(v.total_cost)")} AS return_pct,
       coalesce(sum(open_count), 0)::BIGINT AS open_positions,
       coalesce(sum(traded), 0)::BIGINT AS recent_trades, coalesce(max(u.balance), 0) AS balance
FROM app_users u LEFT JOIN valuations v USING (user_id) LEFT JOIN recent USING (portfolio_id)
GROUP BY user_id
"""

COMPUTE_PORTFOLIO_VALUE_HISTORY = f"""
WITH {BARS},
dated AS (
    SELECT t.*, symbol, {local_time("transaction_date")}::DATE AS day,
           last_day(unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH)))
               AS month_end
    FROM trades t JOIN assets USING (asset_id) SEMI JOIN portfolios USING (portfolio_id)
),
sums AS (
    SELECT portfolio_id, asset_id, symbol, month_end, {TRADE_SUMS}
    FROM dated WHERE day <= month_end GROUP BY ALL
),
priced AS (
    SELECT s.*, {unit_price("spent", "bought")} AS average_price,
           CAST(close::VARCHAR AS DECIMAL(19,2)) AS price
    FROM sums s ASOF LEFT JOIN (SELECT * FROM bars WHERE close IS NOT NULL) b
      ON s.symbol = b.symbol AND s.month_end >= b.bar_date
)
SELECT portfolio_id, month_end,
       {total("sum(quantity * coalesce(price, average_price))")} AS total_value,
       {total("sum(quantity * average_price)")} AS total_cost, total_value - total_cost AS profit,
       count(*) FILTER (quantity <> 0 AND price IS NULL) AS unpriced_positions
FROM priced GROUP BY portfolio_id, month_end
"""

BUILD_SELL_SIGNAL_ALERTS = f"""
WITH RECURSIVE {POSITIONS}, {STATE}
SELECT user_id, symbol, sum(quantity)::BIGINT AS quantity, sum(value) AS value,
       bar_date AS signal_date, suggestion, reason
FROM held JOIN last_bars USING (symbol)
WHERE suggestion IN ('SELL/AVOID', 'HOLD/SELL') GROUP BY ALL
"""

VALIDATE_PORTFOLIOS = f"""
WITH {_VALIDATED_CHANGES} SELECT request_id, action, portfolio_id, user_id, reject_reason FROM changes
"""

APPLY_PORTFOLIO_CHANGES = f"""
WITH {_VALIDATED_CHANGES},
applied AS (
    SELECT DISTINCT ON (portfolio_id) *, action = 'portfolio_save' AS saved FROM changes
    WHERE reject_reason IS NULL ORDER BY portfolio_id, sent_at DESC, request_id DESC
),
traded AS (SELECT portfolio_id, count(*) AS trade_count FROM trades GROUP BY ALL)
SELECT portfolio_id,
       CASE WHEN saved IS NULL THEN 'kept' WHEN NOT saved THEN 'deleted'
            WHEN p.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       if(saved, a.user_id, p.user_id) AS user_id, if(saved, new_name, name) AS name,
       if(saved, new_target, target_value) AS target_value,
       if(saved, new_risk, risk_tolerance) AS risk_tolerance,
       if(NOT saved, coalesce(trade_count, 0), 0) AS trades_removed
FROM portfolios p FULL JOIN applied a USING (portfolio_id) LEFT JOIN traded USING (portfolio_id)
WHERE saved OR p.user_id IS NOT NULL
"""

COMPUTE_PORTFOLIO_RISK = f"""
WITH {BARS}, {POSITIONS},
moves AS (
    SELECT symbol, bar_date,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS move
    FROM bars WHERE close > 0
    QUALIFY move IS NOT NULL AND bar_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
),
risks AS (
    SELECT portfolio_id, count(*) AS days, stddev_samp(profit) AS volatility,
           -min(profit) AS worst_loss,
           -list_sort(list(profit))[(count(*) + 19) // 20] AS value_at_risk
    FROM (SELECT portfolio_id, sum(value::DOUBLE * move) AS profit
          FROM held JOIN moves USING (symbol) GROUP BY portfolio_id, bar_date)
    GROUP BY portfolio_id
),
worth AS (
    SELECT portfolio_id, {total("sum(value)")} AS value,
           {total("sum(value) FILTER (symbol IN (SELECT symbol FROM moves))")} AS covered_value
    FROM held GROUP BY portfolio_id
)
SELECT portfolio_id, risk_tolerance, value, covered_value, coalesce(days, 0) AS day_count,
       volatility, worst_loss, value_at_risk
FROM worth JOIN portfolios USING (portfolio_id) LEFT JOIN risks USING (portfolio_id)
"""

PORTFOLIO_RETURNS = f"""
WITH {BARS},
priced AS (
    SELECT symbol, bar_date, close,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS ratio
    FROM bars WHERE close > 0
),
market AS (SELECT bar_date AS day, avg(ratio) AS market_factor FROM priced GROUP BY ALL),
mornings AS (
    SELECT portfolio_id, asset_id, symbol, day, day - 1 AS eve, {TRADE_SUMS}
    FROM trades JOIN assets USING (asset_id)
    JOIN (SELECT DATE '2023-07-01' + range::INT AS day FROM range(366))
      ON {local_time("transaction_date")}::DATE < day
    GROUP BY ALL
),
chained AS (
    SELECT portfolio_id, day,
           product(sum(quantity * today.close) / sum(quantity * before.close))
               OVER (PARTITION BY portfolio_id ORDER BY day) AS grown
    FROM mornings m
    ASOF JOIN priced today ON m.symbol = today.symbol AND day >= today.bar_date
    ASOF JOIN priced before ON m.symbol = before.symbol AND eve >= before.bar_date
    WHERE quantity > 0 GROUP BY portfolio_id, day
),
peaks AS (
    SELECT *, greatest(1, max(grown) OVER (PARTITION BY portfolio_id ORDER BY day)) AS peak
    FROM chained
)
SELECT portfolio_id, count(day) AS invested_days, coalesce(arg_max(grown, day), 1) AS growth,
       coalesce(min(grown / peak), 1) AS worst_peak_ratio,
       coalesce(product(market_factor), 1) AS market_growth
FROM portfolios LEFT JOIN peaks USING (portfolio_id) LEFT JOIN market USING (day)
GROUP BY portfolio_id
"""
