"""DuckDB SQL equivalents of the jobs in `feed`."""

from tickerloom.plans.common_sql import FIRST_LISTINGS, finite, strict_date

_OHLCV = ("open", "high", "low", "close", "volume")
_QUOTE_FIELDS = ("current_price", "ceiling", "floor", "vol")
_JSON_STRING_PATTERN = r"""'"(?:[^"\\]|\\.)*"'"""


def _extract_json_numbers(json_column: str, field_names: tuple[str, ...]) -> str:
    def extract_number(name: str) -> str:
        is_number = (
            f"json_type({json_column}, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        )
        value = finite(f"TRY_CAST({json_column} ->> '$.{name}' AS DOUBLE)")
        return f"CASE WHEN {is_number} THEN {value} END AS {name}"

    return ", ".join(map(extract_number, field_names))


BARS = f"""
bars AS (
    SELECT DISTINCT ON (symbol, time) symbol, time AS bar_date, load_seq,
           {", ".join(f"{finite(name)} AS {name}" for name in _OHLCV)}
    FROM daily_bars WHERE symbol IS NOT NULL AND time IS NOT NULL
    ORDER BY symbol, time, load_seq DESC
)"""

LIVE_QUOTES = f"""
live AS (
    SELECT listing.symbol AS symbol, {finite("listing.ceiling")} AS ceiling,
           {finite("listing.floor")} AS floor, {finite("listing.ref_price")} AS ref_price,
           {finite("match.match_price")} AS match_price, {finite("match.match_vol")} AS match_vol
    FROM quote_board WHERE listing.symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing.symbol ORDER BY polled_at DESC, row_seq) = 1
)"""

MESSAGES = f"""
objects AS (
    SELECT msg_offset, published_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                     AND NOT regexp_matches(regexp_replace(payload, {_JSON_STRING_PATTERN}, '', 'g'),
                                            'INF|[+]Infinity')
                THEN TRY_CAST(payload AS JSON) END AS body
    FROM history_messages
),
messages AS (
    SELECT *, body ->> '$.symbol' AS symbol, {_extract_json_numbers("body", _QUOTE_FIELDS)},
           CASE WHEN json_type(body, '$.historical_data') = 'ARRAY'
                THEN json_extract(body, '$.historical_data[*]') END AS history
    FROM objects
),
entries AS (
    SELECT * EXCLUDE (entry), entry ->> '$.time' AS time, {_extract_json_numbers("entry", _OHLCV)}
    FROM (SELECT * EXCLUDE (body, history), unnest(history) AS entry,
                 generate_subscripts(history, 1)::INT AS position
          FROM messages)
),
dated AS (
    SELECT *, {strict_date("time")} AS bar_date FROM entries
    WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
)"""

MESSAGE_BARS = f"""{MESSAGES},
bars AS (
    SELECT * FROM dated
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY symbol)
        AND position = max(position) OVER (PARTITION BY msg_offset, bar_date)
)"""

_SNAPSHOTS = f"""{FIRST_LISTINGS},
polled AS (
    SELECT polled_at, listing.symbol AS symbol, {finite("match.match_price")} AS price
    FROM quote_board
    QUALIFY row_number() OVER (PARTITION BY polled_at, listing.symbol ORDER BY row_seq) = 1
),
grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT polled_at) FROM quote_board)) AS polled_at
    FROM first_listings
),
snapshots AS (SELECT polled_at, symbol, price FROM grid LEFT JOIN polled USING (polled_at, symbol))
"""

PUBLISH_MARKET_HISTORY = f"""
WITH {BARS}, {LIVE_QUOTES}, {FIRST_LISTINGS}
SELECT symbol, bar_date,
       (row_number() OVER (PARTITION BY symbol ORDER BY bar_date))::INT AS position,
       open, high, low, close, volume, match_price AS current_price,
       if(live.symbol IS NULL, 0, ceiling) AS ceiling, if(live.symbol IS NULL, 0, floor) AS floor,
       if(live.symbol IS NULL, 0, match_vol) AS vol
FROM bars JOIN first_listings USING (symbol) LEFT JOIN live USING (symbol)
WHERE bar_date BETWEEN DATE '2020-01-01' AND DATE '2024-07-01'
"""

DECODE_HISTORY_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_offset, body IS NULL AS malformed, symbol, current_price, ceiling, floor, vol,
       len(history)::INT AS entry_count
FROM messages
"""

EXPLODE_HISTORY_BARS = f"""
WITH {MESSAGES}
SELECT msg_offset, position, symbol, current_price,
       CASE WHEN regexp_full_match(time, '[0-9]{{9,10}}')
            THEN DATE '1970-01-01' + (time::BIGINT // 86400)::INT
            ELSE {strict_date("time")} END AS bar_date,
       open, high, low, close, volume
FROM entries
"""

GET_LATEST_HISTORY_BARS = f"""
WITH {MESSAGE_BARS}
SELECT symbol, bar_date, msg_offset, open, high, low, close, volume FROM bars
"""

EXPORT_LIVE_PRICE_BOARD = f"""
WITH {LIVE_QUOTES}
SELECT symbol, ceiling, floor, ref_price, match_price,
       format('{{:,}}', trunc(coalesce(match_vol, 0))::BIGINT) AS volume_text
FROM live WHERE symbol IN (SELECT ticker FROM listings)
"""

LISTING_QUOTES = f"""
WITH {LIVE_QUOTES}, {FIRST_LISTINGS}
SELECT symbol AS ticker, listing_pos, organ_name, live.symbol IS NOT NULL AS quoted,
       TRY_CAST(trunc(ref_price) AS BIGINT) AS ref_price, match_price AS price, match_vol AS volume,
       quoted AND row_number() OVER (ORDER BY listing_pos) <= 5 AS in_preview
FROM first_listings LEFT JOIN live USING (symbol)
"""

PRICE_SNAPSHOTS = f"WITH {_SNAPSHOTS} SELECT * FROM snapshots"

COMPUTE_SNAPSHOT_COVERAGE = f"""
WITH {_SNAPSHOTS}
SELECT polled_at, (SELECT count(*) FROM first_listings) AS listed_count,
       (SELECT count(*) FROM assets) AS asset_count, count(price) AS priced_count,
       count(price) FILTER (symbol IN (SELECT symbol FROM assets)) AS priced_assets
FROM (SELECT DISTINCT polled_at FROM quote_board) LEFT JOIN snapshots USING (polled_at)
GROUP BY polled_at
"""

CHECK_BAR_FEED_QUALITY = f"""
WITH {BARS},
landings AS (
    SELECT symbol, time AS bar_date, count(*) AS sent,
           count(DISTINCT close) FILTER (isfinite(close)) AS closes,
           time - lag(time) OVER (PARTITION BY symbol ORDER BY time) AS gap
    FROM daily_bars GROUP BY symbol, time
)
SELECT symbol, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
       max(gap)::INT AS longest_gap_days, count(*) FILTER (sent > 1) AS resent_days,
       count(*) FILTER (closes > 1) AS revised_closes, count(*) - count(close) AS missing_closes,
       count(*) FILTER (high < low OR open NOT BETWEEN low AND high
                        OR close NOT BETWEEN low AND high) AS impossible_bars
FROM bars JOIN landings USING (symbol, bar_date) GROUP BY symbol
"""

FIND_STALE_HISTORIES = f"""
WITH ours AS (WITH {MESSAGE_BARS} SELECT * FROM bars), theirs AS (WITH {BARS} SELECT * FROM bars)
SELECT symbol, max(ours.bar_date) AS published_until, max(theirs.bar_date) AS vendor_until,
       count(*) - count(msg_offset) AS missing_days, count(*) - count(load_seq) AS extra_days,
       count(msg_offset) FILTER (load_seq IS NOT NULL AND ours.close IS DISTINCT FROM theirs.close)
           AS changed_closes
FROM ours FULL JOIN theirs USING (symbol, bar_date) WHERE bar_date >= DATE '2020-01-01'
GROUP BY symbol HAVING missing_days + extra_days + changed_closes > 0
"""
