"""DuckDB SQL reference queries for the jobs in `search`."""

from tickerloom.plans.common_sql import FIRST_LISTINGS
from tickerloom.plans.feed_sql import MESSAGES

_TERMS = """
terms AS (SELECT DISTINCT coalesce(message, '') AS term FROM web_requests WHERE action = 'search')
"""

SEARCH_SYMBOLS = f"""
WITH {_TERMS}, {FIRST_LISTINGS},
matches AS (
    SELECT *, if(contains(upper(symbol), upper(term)), 'ticker', 'name') AS matched_on
    FROM terms JOIN first_listings
      ON contains(upper(symbol), upper(term)) OR contains(upper(organ_name), upper(term))
)
SELECT term,
       (row_number() OVER (PARTITION BY term ORDER BY matched_on DESC, listing_pos))::INT AS rank,
       symbol AS ticker, matched_on
FROM matches QUALIFY rank <= 10
"""

SEARCH_SYMBOL_PREFIX = f"""
WITH {_TERMS}
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY symbol))::INT AS rank, asset_id, symbol
FROM terms JOIN assets ON starts_with(upper(symbol), upper(term)) QUALIFY rank <= 10
"""

SEARCH_TRADES = """
SELECT * FROM (
    SELECT unnest(['DÀI qua', 'growth 7']) AS search_text, trade_id, symbol,
           portfolios.name AS portfolio_name, username
    FROM trades JOIN portfolios USING (portfolio_id) JOIN assets USING (asset_id)
    JOIN app_users USING (user_id)
)
WHERE list_bool_and([contains(lower(concat_ws(' ', symbol, portfolio_name, username)), word)
                     FOR word IN string_split(lower(search_text), ' ')])
"""

FILTER_CHOICES = f"""
WITH {MESSAGES}
SELECT *, row_number() OVER (PARTITION BY field ORDER BY value) AS position
FROM (SELECT 'sector' AS field, sector AS value FROM assets
      UNION SELECT 'symbol', symbol FROM dated)
"""
