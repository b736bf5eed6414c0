"""Schemas of the landing tables and allowed values for their categorical columns."""

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Categorical values supported by the application.
ASSET_TYPES = ("stock", "bond", "fund")
RISK_LEVELS = ("low", "medium", "high")
TRADE_SIDES = ("buy", "sell")
CASH_TYPES = ("deposit", "withdraw")
CASH_STATUSES = ("pending", "completed", "failed", "cancelled")
PAYMENT_METHODS = ("bank_transfer", "momo", "vnpay", "other")

# String length limits enforced by the application, in code points.
MAX_SYMBOL_LENGTH = 10
MAX_ASSET_NAME_LENGTH = 100
MAX_SECTOR_LENGTH = 50
MIN_PORTFOLIO_NAME_LENGTH = 3
MAX_PORTFOLIO_NAME_LENGTH = 100

TABLES = {
    "listings": "listing_pos bigint, ticker string, organ_name string, industry_name string",
    "daily_bars": """
        load_seq bigint, symbol string, time date,
        open double, high double, low double, close double, volume double""",
    "quote_board": """
        row_seq bigint, polled_at timestamp,
        listing struct<symbol string, ceiling double, floor double, ref_price double>,
        match struct<match_price double, match_vol double>""",
    "history_messages": "msg_offset bigint, published_at timestamp, payload string",
    "assets": f"""
        asset_id bigint, symbol string, name string, type string, sector string,
        description string, current_price {MONEY_TYPE}, last_updated timestamp""",
    "app_users": f"""
        user_id bigint, username string, email string, first_name string, last_name string,
        phone string, address string, gender string, profile_picture string,
        profile_picture_url string, external_id string, is_staff boolean, is_active boolean,
        date_joined timestamp, last_login timestamp, wallet_id bigint, balance {MONEY_TYPE}""",
    "portfolios": f"""
        portfolio_id bigint, user_id bigint, name string, description string,
        investment_goal string, risk_tolerance string, target_value {MONEY_TYPE},
        created_at timestamp, updated_at timestamp""",
    "trades": f"""
        trade_id bigint, portfolio_id bigint, asset_id bigint, transaction_type string,
        quantity int, price {MONEY_TYPE}, total_amount {MONEY_TYPE}, transaction_date timestamp,
        notes string""",
    "bank_accounts": """
        bank_account_id bigint, user_id bigint, bank_name string, other_bank_name string,
        account_name string, account_number string, branch string, is_default boolean,
        created_at timestamp, updated_at timestamp""",
    "cash_txns": f"""
        cash_txn_id bigint, user_id bigint, wallet_id bigint, bank_account_id bigint,
        type string, status string, payment_method string, transaction_id string,
        reference_id string, notes string, amount {MONEY_TYPE}, fee {MONEY_TYPE}, net_amount {MONEY_TYPE},
        created_at timestamp, updated_at timestamp, completed_at timestamp""",
    "bank_statement": f"""
        page_id bigint, fetched_at timestamp,
        data array<struct<description string, amount {MONEY_TYPE}>>""",
    "web_requests": f"""
        request_id bigint, sent_at timestamp, action string, user_id bigint,
        portfolio_id bigint, bank_account_id bigint, cash_txn_id bigint,
        trade struct<symbol string, quantity int, price {MONEY_TYPE}, transaction_date string>,
        cash struct<amount {MONEY_TYPE}, payment_method string, transaction_id string,
                    agree_terms boolean>,
        account struct<bank_name string, other_bank_name string, account_name string,
                       account_number string, branch string, is_default boolean>,
        portfolio struct<name string, target_value {MONEY_TYPE}, risk_tolerance string>,
        profile struct<sub string, email string, given_name string, family_name string,
                       picture string>,
        message string, reply string""",
    "asset_forms": f"""
        form_id bigint, sent_at timestamp, user_id bigint, asset_id bigint,
        asset struct<symbol string, name string, type string, sector string, description string,
                     current_price {MONEY_TYPE}>""",
    "trade_forms": f"""
        form_id bigint, sent_at timestamp, user_id bigint, portfolio_id bigint, asset_id bigint,
        trade struct<transaction_type string, quantity int, price {MONEY_TYPE}, transaction_date string,
                     notes string>""",
}


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string, as in `TABLES`, with every field nullable."""
    return df.schema.toNullable().toDDL()
