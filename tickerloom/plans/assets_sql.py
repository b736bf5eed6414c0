"""DuckDB reference queries for the jobs in `assets`."""

from tickerloom.plans.common_sql import FIRST_LISTINGS, REQUESTS, money, stripped
from tickerloom.plans.feed_sql import LIVE_QUOTES

_REQUESTED_SYMBOLS = f"""{REQUESTS},
asked AS (
    SELECT sent_at, if(action = 'quote', message, trade.symbol) AS symbol FROM requests
    WHERE action IN ('buy', 'sell', 'quote') AND symbol <> ''
)"""

SYNC_ASSETS = f"""
WITH {LIVE_QUOTES}, {FIRST_LISTINGS},
offers AS (
    SELECT symbol, organ_name AS name, coalesce(industry_name, 'Unknown') AS sector,
           {money("if(live.symbol IS NULL, 10000, match_price)")} AS price,
           coalesce(price IS NOT NULL AND length(symbol) <= 10 AND length(name) <= 100
                    AND length(sector) <= 50, false) AS fits
    FROM first_listings LEFT JOIN live USING (symbol)
)
SELECT symbol,
       CASE WHEN fits IS NULL THEN 'kept' WHEN NOT fits THEN 'error'
            WHEN asset_id IS NULL THEN 'created' ELSE 'updated' END AS action,
       if(fits, o.name, a.name) AS name, if(fits, 'stock', a.type) AS type,
       if(fits, o.sector, a.sector) AS sector, if(fits, price, a.current_price) AS current_price
FROM offers o FULL JOIN assets a USING (symbol)
"""

REFRESH_ASSET_PRICES = f"""
WITH {LIVE_QUOTES},
prices AS (
    SELECT symbol, {money("match_price")} AS price FROM live
    WHERE symbol IN (SELECT ticker FROM listings)
)
SELECT asset_id, symbol, current_price AS old_price, coalesce(price, current_price) AS new_price,
       price IS NOT NULL AS updated, last_updated
FROM assets LEFT JOIN prices USING (symbol)
"""

QUOTE_SYMBOLS = f"""
WITH {REQUESTS}, {LIVE_QUOTES}, {FIRST_LISTINGS}
SELECT request_id, symbol,
       CASE WHEN match_price IS NOT NULL THEN 'live' WHEN asset_id IS NOT NULL THEN 'stored'
            ELSE 'not_found' END AS source,
       coalesce(match_price, current_price::DOUBLE) AS price,
       round_even(price * 0.995::DOUBLE, 0) AS buy_price,
       round_even(price * 1.005::DOUBLE, 0) AS sell_price,
       source = 'live' AND asset_id IS NULL AS new_asset,
       if(new_asset, coalesce(organ_name, 'Cổ phiếu ' || symbol), name) AS asset_name
FROM (SELECT request_id, message AS symbol FROM requests WHERE action = 'quote')
LEFT JOIN live USING (symbol) LEFT JOIN assets USING (symbol)
LEFT JOIN first_listings USING (symbol)
"""

ENSURE_ORDERED_ASSETS = f"""
WITH {REQUESTS}, {LIVE_QUOTES}, {FIRST_LISTINGS},
earliest AS (
    SELECT trade.symbol AS symbol, request_id, trade.price AS price
    FROM requests SEMI JOIN portfolios USING (portfolio_id, user_id)
    WHERE action = 'buy' AND length(trade.symbol) BETWEEN 1 AND 10
      AND trade.symbol NOT IN (SELECT symbol FROM assets)
    QUALIFY row_number() OVER (PARTITION BY trade.symbol ORDER BY sent_at, request_id) = 1
)
SELECT symbol, request_id, coalesce(organ_name, 'Cổ phiếu ' || symbol) AS name,
       'stock' AS type, 'Unknown' AS sector,
       coalesce({money("match_price")}, price, 10000) AS current_price,
       CASE WHEN {money("match_price")} IS NOT NULL THEN 'live'
            WHEN price IS NOT NULL THEN 'order' ELSE 'default' END AS price_source
FROM earliest LEFT JOIN live USING (symbol) LEFT JOIN first_listings USING (symbol)
"""

RESOLVE_COMPANY_NAMES = f"""
WITH {_REQUESTED_SYMBOLS},
listed AS (SELECT DISTINCT ON (ticker) * FROM listings ORDER BY ticker, listing_pos DESC)
SELECT DISTINCT symbol,
       CASE WHEN ticker IS NOT NULL THEN 'listing' WHEN asset_id IS NOT NULL THEN 'assets'
            ELSE 'unknown' END AS source,
       if(ticker IS NOT NULL, organ_name, name) AS company_name
FROM asked LEFT JOIN assets USING (symbol) LEFT JOIN listed ON ticker = symbol
"""

MISSING_SYMBOLS = f"""
WITH {_REQUESTED_SYMBOLS}
SELECT symbol, count(*) AS request_count, min(sent_at) AS first_asked, max(sent_at) AS last_asked
FROM asked ANTI JOIN listings ON ticker = symbol GROUP BY symbol
"""

_FORM_TEXTS = ", ".join(
    f"{stripped(f"coalesce(asset.{name}, '')")} AS {name}"
    for name in ("symbol", "name", "sector", "description")
)

APPLY_ASSET_CHANGES = f"""
WITH forms AS (
    SELECT form_id, sent_at, user_id, asset_id, {_FORM_TEXTS}, asset.type, asset.current_price
    FROM asset_forms
),
sound AS (
    SELECT *, first(asset_id) OVER (PARTITION BY symbol ORDER BY sent_at, form_id) AS first_id
    FROM forms SEMI JOIN app_users USING (user_id)
    WHERE length(symbol) BETWEEN 1 AND 10 AND length(name) BETWEEN 1 AND 100
      AND length(sector) BETWEEN 1 AND 50 AND type IN ('stock', 'bond', 'fund')
      AND current_price IS NOT NULL
),
accepted AS (
    SELECT s.* FROM sound s LEFT JOIN assets a USING (symbol)
    WHERE s.asset_id = coalesce(a.asset_id, first_id)
),
merged AS (
    (SELECT DISTINCT ON (asset_id) asset_id,
            if(asset_id IN (SELECT asset_id FROM assets), 'updated', 'inserted') AS action,
            symbol, name, type, sector, description, current_price, sent_at AS last_updated
     FROM accepted ORDER BY sent_at DESC, form_id DESC)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM assets ANTI JOIN accepted USING (asset_id)
)
SELECT *, (SELECT count(*) FROM forms f ANTI JOIN accepted USING (form_id)
           WHERE f.asset_id = merged.asset_id) AS refused_forms
FROM merged
"""
