"""DuckDB reference queries for the jobs in `chat`."""

from tickerloom.plans.common_sql import REQUESTS, stripped
from tickerloom.plans.state_sql import STATE

_CHATS = rf"""{REQUESTS},
chats AS (
    SELECT request_id,
           [word FOR word IN regexp_extract_all(upper(message), '[\p{{L}}\p{{N}}_]+')
                 IF regexp_full_match(word, '[A-Z]{{3,4}}')] AS found,
           regexp_matches(lower(message),
                          'cổ phiếu|chứng khoán|vn-index|thị trường|giá|rsi|ma|macd') AS has_keyword
    FROM requests WHERE action = 'chat' AND message <> ''
)"""

TICKER_MENTIONS = f"""
WITH {_CHATS}
SELECT request_id, coalesce(array_to_string(found, ','), '') AS candidates,
       len(found)::INT AS candidate_count, has_keyword,
       has_keyword OR len(found) > 0 AS market_related
FROM chats
"""

# All columns returned by `chat_market_context` except the formatted `context`.
MENTIONED_FIGURES = f"""
WITH RECURSIVE {_CHATS}, {STATE},
mentions AS (
    SELECT request_id, generate_subscripts(found, 1)::INT AS place, unnest(found) AS symbol
    FROM chats
)
SELECT request_id, place AS position, symbol,
       format('{{:,}}', round_even(current_price, 0)::BIGINT) AS price_text,
       rsi, ma5, ma20, macd_line, macd_signal, macd_histogram,
       coalesce(trend, 'SIDEWAYS') AS trend, suggestion, reason
FROM mentions JOIN last_bars USING (symbol)
"""

CLEAN_REPLIES = f"""
WITH {REQUESTS}
SELECT request_id, replace({stripped("reply")}, '*', '') AS clean_reply,
       coalesce(length(reply) - length(clean_reply), 0)::INT AS removed_chars
FROM requests WHERE action = 'chat'
"""
