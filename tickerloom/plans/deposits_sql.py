"""DuckDB SQL equivalents of the jobs in `deposits`."""

from tickerloom.plans.common_sql import REQUESTS, WHITE_SPACE, stripped

_STATEMENT_LINES = f"""
lines AS (
    SELECT page_id, position, coalesce(line.description, '') AS description,
           regexp_extract(description, '[^{WHITE_SPACE}]+') AS code,
           coalesce(line.amount, 0) AS amount
    FROM (SELECT page_id, unnest(data) AS line, generate_subscripts(data, 1)::INT AS position
          FROM bank_statement)
)"""

CLAIMS = f"""{REQUESTS}, {_STATEMENT_LINES},
first_lines AS (
    SELECT DISTINCT ON (code) code, page_id, position, amount AS paid FROM lines
    WHERE code <> '' ORDER BY code, page_id, position
),
last_line AS (SELECT * FROM lines ORDER BY page_id DESC, position DESC LIMIT 1),
claims AS (
    SELECT request_id, sent_at, user_id, cash.transaction_id AS code, cash.amount AS claimed,
           page_id, position, paid, coalesce(abs(paid - cash.amount) < 1000, true) AS agrees
    FROM requests LEFT JOIN first_lines ON first_lines.code = cash.transaction_id
    WHERE action = 'verify_deposit'
)"""

_HAS_BANK_DETAILS = " AND ".join(
    f"{stripped(f'account.{name}')} <> ''"
    for name in ("bank_name", "account_name", "account_number")
)

PROCESS_DEPOSIT_REQUESTS = f"""
WITH {REQUESTS},
judged AS (
    SELECT r.*,
           CASE WHEN NOT EXISTS (FROM app_users u WHERE u.user_id = r.user_id) THEN 'user'
                WHEN coalesce(cash.amount, 0) < 50000 OR cash.amount % 1 <> 0 THEN 'amount'
                WHEN coalesce(cash.payment_method, '')
                     NOT IN ('bank_transfer', 'momo', 'vnpay', 'other') THEN 'method'
                WHEN cash.agree_terms IS NOT TRUE THEN 'terms'
                WHEN r.bank_account_id IS NOT NULL AND NOT EXISTS (
                     FROM bank_accounts b
                     WHERE b.bank_account_id = r.bank_account_id AND b.user_id = r.user_id)
                     THEN 'account'
                WHEN r.bank_account_id IS NULL AND cash.payment_method = 'bank_transfer'
                     AND ({_HAS_BANK_DETAILS}) IS NOT TRUE THEN 'account'
                WHEN EXISTS (
                     FROM cash_txns t
                     WHERE t.type = 'deposit' AND t.user_id = r.user_id
                       AND t.amount = r.cash.amount AND t.payment_method = r.cash.payment_method
                       AND epoch_us(r.sent_at) - epoch_us(t.created_at) BETWEEN 0 AND 300000000)
                     THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM requests r WHERE action = 'deposit'
)
SELECT request_id, user_id, cash.amount AS amount, outcome,
       outcome = 'accepted' AND cash.payment_method = 'bank_transfer' AND bank_account_id IS NULL
           AS new_account
FROM judged
"""

PARSE_BANK_STATEMENT = f"WITH {_STATEMENT_LINES} SELECT * FROM lines"

RECONCILE_DEPOSITS = f"""
WITH {CLAIMS}
SELECT *, paid::DECIMAL(38,2) - claimed AS difference
FROM (SELECT request_id, code,
             CASE WHEN paid IS NULL THEN 'not_found' WHEN agrees THEN 'matched'
                  ELSE 'mismatch' END AS status,
             claimed, page_id, position, paid
      FROM claims WHERE code <> ''
      UNION ALL
      SELECT request_id, code, 'no_code', claimed, (SELECT page_id FROM last_line),
             (SELECT position FROM last_line), (SELECT amount FROM last_line)
      FROM claims WHERE coalesce(code, '') = '')
"""

SUGGEST_DEPOSIT_MATCHES = f"""
WITH {CLAIMS},
unmatched AS (SELECT DISTINCT code FROM claims WHERE code <> '' AND paid IS NULL)
SELECT u.code, page_id, position, description, (SELECT code FROM last_line) AS latest_code
FROM unmatched u LEFT JOIN lines ON contains(description, u.code)
QUALIFY row_number() OVER (PARTITION BY u.code ORDER BY page_id, position) = 1
"""

FIND_UNCLAIMED_BANK_LINES = f"""
WITH {CLAIMS},
expected AS (
    SELECT code, bool_or(agrees) AS agrees
    FROM (SELECT code, agrees FROM claims
          UNION ALL
          SELECT transaction_id, true FROM cash_txns
          WHERE status = 'completed' AND type = 'deposit')
    WHERE code <> '' GROUP BY code
)
SELECT page_id, position, code, amount,
       CASE WHEN agrees IS NULL THEN 'unknown_code' WHEN nth > 1 THEN 'repeat'
            ELSE 'mismatch' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY page_id, position) AS nth FROM lines)
LEFT JOIN expected USING (code)
WHERE amount > 0 AND (nth = 1 AND agrees) IS NOT TRUE
"""

POST_DEPOSITS = f"""
WITH {CLAIMS},
checked AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM app_users u WHERE u.user_id = c.user_id)
                     OR coalesce(code, '') = '' OR claimed IS NULL THEN 'incomplete'
                WHEN paid IS NULL THEN 'not_found' WHEN NOT agrees THEN 'mismatch'
                WHEN EXISTS (FROM cash_txns t WHERE transaction_id = code
                             AND t.user_id = c.user_id AND status = 'completed')
                     THEN 'already_posted'
                WHEN code IN (SELECT transaction_id FROM cash_txns) THEN 'code_taken' END AS fault
    FROM claims c
)
SELECT request_id, user_id, code,
       CASE WHEN fault IS NOT NULL THEN fault WHEN row_number() OVER rivals = 1 THEN 'posted'
            WHEN user_id = first_value(user_id) OVER rivals THEN 'already_posted'
            ELSE 'code_taken' END AS outcome,
       if(outcome = 'posted', claimed, 0) AS credited
FROM checked WINDOW rivals AS (PARTITION BY code, fault ORDER BY sent_at, request_id)
"""

AUDIT_DEPOSIT_PAYERS = f"""
WITH {CLAIMS},
credits AS (
    SELECT 'claim' AS source, request_id AS credit_id, user_id, code, credited AS amount
    FROM ({POST_DEPOSITS}) WHERE outcome = 'posted'
    UNION ALL
    SELECT 'ledger', cash_txn_id, user_id, transaction_id, amount FROM cash_txns
    WHERE type = 'deposit' AND status = 'completed'
),
payers AS (
    SELECT code, page_id, position, min(user_id) AS payer_id
    FROM first_lines JOIN lines USING (code, page_id, position)
    LEFT JOIN app_users ON username = regexp_extract_all(description, '[^{WHITE_SPACE}]+')[3]
    GROUP BY ALL
)
SELECT *, CASE WHEN payer_id IS NULL THEN 'unnamed' WHEN payer_id = user_id THEN 'own'
               ELSE 'other_user' END AS verdict,
       EXISTS (FROM claims WHERE claims.user_id = payer_id AND claims.code = credits.code)
           AS payer_claimed
FROM credits JOIN payers USING (code)
"""
