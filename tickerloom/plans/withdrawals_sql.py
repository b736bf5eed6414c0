"""DuckDB SQL equivalents of the jobs in `withdrawals`."""

from tickerloom.plans.common_sql import REQUESTS

# Expects a `candidates` CTE with request_id, sent_at and `alike`, the duplicate group id.
DEDUPLICATED_REQUESTS = """
queue AS MATERIALIZED (
    SELECT request_id, alike, epoch_us(sent_at) AS sent,
           row_number() OVER (PARTITION BY alike ORDER BY sent_at, request_id) AS n
    FROM candidates
),
guarded(request_id, alike, n, accepted_id, accepted_at) AS (
    SELECT request_id, alike, n, request_id, sent FROM queue WHERE n = 1
    UNION ALL
    SELECT q.request_id, q.alike, q.n,
           if(sent - accepted_at <= 300000000, accepted_id, q.request_id),
           if(sent - accepted_at <= 300000000, accepted_at, sent)
    FROM guarded g JOIN queue q ON q.alike = g.alike AND q.n = g.n + 1
)"""

WITHDRAWAL_FEES = f"""
WITH {REQUESTS}
SELECT request_id, cash.amount AS amount, 10000::DECIMAL(15,2) AS charged_fee,
       least(50000, greatest(10000, round(amount::DECIMAL(25,2) * 0.005, 2)))::DECIMAL(15,2)
           AS quoted_fee,
       amount::DECIMAL(38,2) - charged_fee AS charged_net,
       amount::DECIMAL(38,2) - quoted_fee AS quoted_net,
       (quoted_fee - charged_fee)::DECIMAL(15,2) AS fee_gap
FROM requests WHERE action = 'withdraw' AND cash.amount IS NOT NULL
"""

POST_WITHDRAWALS = f"""
WITH RECURSIVE {REQUESTS},
checked AS (
    SELECT request_id, sent_at, r.user_id, r.cash.amount AS amount,
           CASE WHEN u.user_id IS NULL THEN 'user'
                WHEN coalesce(r.cash.amount, 0) < 100000 OR r.cash.amount % 1 <> 0 THEN 'amount'
                WHEN b.user_id IS DISTINCT FROM r.user_id THEN 'account'
                WHEN r.cash.agree_terms IS NOT TRUE THEN 'terms'
                WHEN r.cash.amount > coalesce(balance, 0) THEN 'balance'
                WHEN balance - r.cash.amount < 50000 THEN 'minimum'
                WHEN EXISTS (
                     FROM cash_txns t
                     WHERE t.type = 'withdraw' AND t.user_id = r.user_id
                       AND t.amount = r.cash.amount
                       AND epoch_us(r.sent_at) - epoch_us(t.created_at) BETWEEN 0 AND 300000000)
                     THEN 'duplicate' END AS refusal
    FROM requests r LEFT JOIN app_users u ON u.user_id = r.user_id
    LEFT JOIN bank_accounts b ON b.bank_account_id = r.bank_account_id
    WHERE action = 'withdraw'
),
candidates AS (
    SELECT *, min(request_id) OVER (PARTITION BY user_id, amount) AS alike
    FROM checked WHERE refusal IS NULL
), {DEDUPLICATED_REQUESTS}
SELECT request_id, user_id, amount,
       coalesce(refusal, if(accepted_id = request_id, 'queued', 'duplicate')) AS outcome,
       if(outcome = 'queued', 10000, NULL)::DECIMAL(15,2) AS fee,
       (amount - fee)::DECIMAL(15,2) AS net_amount
FROM checked LEFT JOIN guarded USING (request_id)
"""

GET_PENDING_WITHDRAWAL_QUEUE = """
SELECT cash_txn_id, t.user_id, username, transaction_id, amount, net_amount, t.created_at,
       account_number
FROM cash_txns t LEFT JOIN app_users u ON u.user_id = t.user_id
LEFT JOIN bank_accounts USING (bank_account_id)
WHERE type = 'withdraw' AND status = 'pending'
"""

APPROVE_PENDING = """
WITH RECURSIVE due AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, cash_txn_id) AS n
    FROM cash_txns
    WHERE status = 'pending'
      AND cash_txn_id IN (SELECT cash_txn_id FROM web_requests WHERE action = 'approve')
),
settled(user_id, n, failed, balance_after) AS (
    SELECT DISTINCT user_id, 0::BIGINT, false, coalesce(balance, 0)::DECIMAL(38,2)
    FROM due LEFT JOIN app_users USING (user_id)
    UNION ALL
    SELECT d.user_id, d.n, type = 'withdraw' AND balance_after < amount,
           CASE WHEN type = 'deposit' THEN balance_after + net_amount
                WHEN type = 'withdraw' AND balance_after >= amount THEN balance_after - amount
                ELSE balance_after END
    FROM settled s JOIN due d ON d.user_id = s.user_id AND d.n = s.n + 1
)
SELECT cash_txn_id, user_id, if(failed, 'failed', 'completed') AS status,
       if(failed, concat(notes, ' | Từ chối tự động: Số dư không đủ.'), notes) AS notes,
       balance_after, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS completed_at
FROM due JOIN settled USING (user_id, n)
"""

REJECT_PENDING = """
SELECT cash_txn_id, rejected, if(rejected, 'failed', status) AS status,
       if(rejected, concat(notes, ' | Từ chối bởi quản trị viên.'), notes) AS notes
FROM (SELECT *, status = 'pending' AND EXISTS (
                    FROM web_requests r WHERE action = 'reject' AND r.cash_txn_id = t.cash_txn_id
                ) AS rejected
      FROM cash_txns t)
"""

SEND_WITHDRAWAL_NOTICES = """
SELECT cash_txn_id, user_id, status,
       (row_number() OVER (PARTITION BY user_id, status
                           ORDER BY handled_at DESC, cash_txn_id DESC))::INT AS rank,
       handled_at, amount,
       CASE WHEN status = 'completed' THEN NULL WHEN contains(notes, 'Từ chối') THEN notes
            ELSE 'Không đáp ứng điều kiện rút tiền' END AS reason,
       concat(notes, ' | đã thông báo') AS new_notes
FROM (SELECT *, CASE status WHEN 'completed' THEN completed_at WHEN 'failed' THEN updated_at END
                    AS handled_at
      FROM cash_txns)
WHERE type = 'withdraw' AND handled_at IS NOT NULL
  AND NOT contains(lower(coalesce(notes, '')), 'đã thông báo')
QUALIFY rank <= 5
"""
