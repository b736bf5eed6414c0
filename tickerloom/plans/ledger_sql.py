"""DuckDB SQL equivalents of the jobs in `ledger`."""

from tickerloom.plans.common_sql import format_thousands, local_time, total

MOVEMENTS = """
movements AS (
    SELECT 'cash' AS source, cash_txn_id AS source_id, user_id, type AS kind,
           coalesce(completed_at, created_at) AS moved_at,
           if(type = 'deposit', amount, -amount)::DECIMAL(38,2) AS change
    FROM cash_txns WHERE status = 'completed' AND type IN ('deposit', 'withdraw')
    UNION ALL
    SELECT 'trade', trade_id, user_id, if(transaction_type = 'buy', 'buy', 'sell'),
           transaction_date, if(transaction_type = 'buy', -1, 1) * quantity::BIGINT * price
    FROM trades JOIN portfolios USING (portfolio_id)
)"""

_IS_RECENT = "created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'"

WALLET_FLOWS = f"""
SELECT user_id, {total("sum(amount) FILTER (type = 'deposit')")} AS total_deposit,
       {total("sum(amount) FILTER (type = 'withdraw')")} AS total_withdraw,
       {total(f"sum(amount) FILTER (type = 'deposit' AND {_IS_RECENT})")} AS recent_deposit,
       {total(f"sum(amount) FILTER (type = 'withdraw' AND {_IS_RECENT})")} AS recent_withdraw
FROM app_users LEFT JOIN (FROM cash_txns WHERE status = 'completed') USING (user_id)
GROUP BY user_id
"""

WALLET_BALANCES = f"""
WITH {MOVEMENTS}
SELECT user_id, {total("sum(change) FILTER (kind = 'deposit')")} AS deposited,
       {total("-sum(change) FILTER (kind = 'withdraw')")} AS withdrawn,
       {total("-sum(change) FILTER (kind = 'buy')")} AS bought,
       {total("sum(change) FILTER (kind = 'sell')")} AS sold,
       {total("sum(change)")} AS ledger_balance, {total("max(balance)")} - ledger_balance AS drift
FROM app_users LEFT JOIN movements USING (user_id) GROUP BY user_id
"""

WALLET_BALANCE_HISTORY = f"""
WITH {MOVEMENTS}
SELECT * EXCLUDE (kind),
       sum(change) OVER (PARTITION BY user_id ORDER BY moved_at, source, source_id) AS balance_after
FROM movements
"""

WALLET_STATEMENT = f"""
SELECT cash_txn_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, cash_txn_id DESC) AS rank,
       (rank + 9) // 10 AS page, rank <= 5 AS recent,
       strftime({local_time("created_at")}, '%d/%m/%Y %H:%M') AS time_text,
       if(type = 'deposit', '+', '-') || {format_thousands("abs(amount)")} || ' VNĐ' AS amount_text,
       if(fee > 0, {format_thousands("fee")} || ' VNĐ', 'Miễn phí') AS fee_text,
       CASE type WHEN 'deposit' THEN 'Nạp tiền' WHEN 'withdraw' THEN 'Rút tiền' ELSE type END
           AS type_label,
       CASE status WHEN 'pending' THEN 'Đang xử lý' WHEN 'completed' THEN 'Hoàn thành'
                   WHEN 'failed' THEN 'Thất bại' WHEN 'cancelled' THEN 'Đã hủy' ELSE status END
           AS status_label
FROM cash_txns
"""

CASH_CONTROL_TOTALS = f"""
SELECT {total("sum(amount) FILTER (status = 'completed' AND type = 'deposit')")} AS deposit_sum,
       {total("sum(amount) FILTER (status = 'completed' AND type = 'withdraw')")} AS withdraw_sum,
       count(*) FILTER (status = 'pending' AND type = 'withdraw') AS pending_withdraw_count,
       {total("sum(amount) FILTER (status = 'pending' AND type = 'withdraw')")}
           AS pending_withdraw_sum
FROM cash_txns
"""


def _foreign_key_rule(column: str, parent_table: str) -> tuple[str, str, str]:
    is_orphan = f"NOT EXISTS (FROM {parent_table} p WHERE p.{column} = t.{column})"
    return column, "reference", f"{column} IS NOT NULL AND {is_orphan}"


def _shared(column: str) -> tuple[str, str, str]:
    return (
        column,
        "unique",
        f"(SELECT count(*) FROM app_users o WHERE o.{column} = t.{column}) > 1",
    )


_AUDIT_RULES = {
    ("app_users", "user_id"): [_shared("external_id"), _shared("wallet_id")],
    ("assets", "asset_id"): [
        ("type", "choice", "type NOT IN ('stock', 'bond', 'fund')"),
        ("symbol", "length", "length(symbol) NOT BETWEEN 1 AND 10"),
        ("name", "length", "length(name) NOT BETWEEN 1 AND 100"),
        ("sector", "length", "length(sector) NOT BETWEEN 1 AND 50"),
    ],
    ("portfolios", "portfolio_id"): [
        _foreign_key_rule("user_id", "app_users"),
        ("risk_tolerance", "choice", "risk_tolerance NOT IN ('low', 'medium', 'high')"),
        ("name", "length", "length(name) NOT BETWEEN 3 AND 100"),
        ("target_value", "range", "target_value < 0"),
    ],
    ("trades", "trade_id"): [
        _foreign_key_rule("portfolio_id", "portfolios"),
        _foreign_key_rule("asset_id", "assets"),
        ("transaction_type", "choice", "transaction_type NOT IN ('buy', 'sell')"),
        ("quantity", "range", "quantity <= 0"),
        ("price", "range", "price <= 0"),
    ],
    ("bank_accounts", "bank_account_id"): [
        _foreign_key_rule("user_id", "app_users"),
        (
            "is_default",
            "unique",
            """is_default AND (SELECT count(*) FROM bank_accounts o
                               WHERE o.user_id = t.user_id AND o.is_default) > 1""",
        ),
    ],
    ("cash_txns", "cash_txn_id"): [
        _foreign_key_rule("user_id", "app_users"),
        _foreign_key_rule("bank_account_id", "bank_accounts"),
        ("type", "choice", "type NOT IN ('deposit', 'withdraw')"),
        (
            "status",
            "choice",
            "status NOT IN ('pending', 'completed', 'failed', 'cancelled')",
        ),
        (
            "payment_method",
            "choice",
            "payment_method NOT IN ('bank_transfer', 'momo', 'vnpay', 'other')",
        ),
    ],
}

AUDIT_LEDGER = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, '{rule}' AS rule
        FROM {table} t WHERE {is_violation}"""
    for (table, key), rules in _AUDIT_RULES.items()
    for column, rule, is_violation in rules
)
