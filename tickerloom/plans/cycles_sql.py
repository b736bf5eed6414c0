"""DuckDB reference queries for the first-day results of the pipelines in `cycles`."""

from tickerloom.plans.common_sql import total
from tickerloom.plans.portfolios_sql import APPLY_PORTFOLIO_CHANGES
from tickerloom.plans.streams_sql import STREAM_POSITIONS, STREAM_WALLET_BALANCES

PORTFOLIO_LIFECYCLE_END_TO_END = f"""
WITH live AS (
    SELECT changed.portfolio_id, action, user_id, asset_id, trade_count, quantity, average_price,
           balance, action <> 'deleted' AS stays
    FROM ({APPLY_PORTFOLIO_CHANGES}) changed
    LEFT JOIN ({STREAM_POSITIONS}) USING (portfolio_id)
    LEFT JOIN ({STREAM_WALLET_BALANCES}) USING (user_id)
)
SELECT portfolio_id, action, user_id, count(asset_id) AS positions_before,
       count(asset_id) FILTER (stays) AS position_count,
       coalesce(sum(trade_count) FILTER (stays), 0)::BIGINT AS trade_count,
       coalesce(sum(quantity) FILTER (stays), 0)::BIGINT AS net_quantity,
       {total("sum(quantity * average_price) FILTER (stays)")} AS total_cost,
       {total("any_value(balance)")} AS owner_balance
FROM live GROUP BY ALL
"""
