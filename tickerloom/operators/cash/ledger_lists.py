"""Cash transaction listings for users and staff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tickerloom.functions.columns import code_to_label, matches_filters, in_range
from tickerloom.functions.dates import LOCAL_ZONE, local_time_text
from tickerloom.functions.formats import money_text
from tickerloom.operators.common.pages import paginate
from tickerloom.schemas import CASH_STATUSES, CASH_TYPES

RECENT_ROWS = 5

# Display labels for wallet statements.
TYPE_LABELS = {"deposit": "Nạp tiền", "withdraw": "Rút tiền"}
STATUS_LABELS = {
    "pending": "Đang xử lý",
    "completed": "Hoàn thành",
    "failed": "Thất bại",
    "cancelled": "Đã hủy",
}
NO_FEE_LABEL = "Miễn phí"
CURRENCY_LABEL = " VNĐ"


def filter_cash_txns(
    cash_txns: DataFrame,
    cash_type: str | None = None,
    status: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Apply the given filters, with inclusive time bounds. An unknown type or status is ignored."""
    predicate = matches_filters(
        type=cash_type if cash_type in CASH_TYPES else None,
        status=status if status in CASH_STATUSES else None,
    )
    return cash_txns.filter(predicate & in_range("created_at", start, end))


def statement_pages(
    cash_txns: DataFrame, page: int | str | None = None, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Paginate each user's cash transactions, newest first, and format them for display."""
    projected = cash_txns.select(
        "cash_txn_id", "user_id", "created_at", "type", "status", "amount", "fee"
    )
    sign = when(col("type") == "deposit", "+").otherwise("-")
    fee = col("fee")
    return paginate(projected, "user_id", ["created_at", "cash_txn_id"], page).select(
        "cash_txn_id",
        "user_id",
        "rank",
        "page",
        (col("rank") <= RECENT_ROWS).alias("recent"),
        local_time_text("created_at", time_zone).alias("time_text"),
        concat(sign, _format_currency(F.abs("amount"))).alias("amount_text"),
        when(fee > 0, _format_currency(fee)).otherwise(NO_FEE_LABEL).alias("fee_text"),
        code_to_label("type", TYPE_LABELS).alias("type_label"),
        code_to_label("status", STATUS_LABELS).alias("status_label"),
    )


def staff_queue(
    cash_txns: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join cash transactions to their username and payout account, keeping unmatched rows."""
    return (
        cash_txns.join(users.select("user_id", "username"), "user_id", "left")
        .join(
            accounts.select("bank_account_id", "account_number"),
            "bank_account_id",
            "left",
        )
        .select(
            "cash_txn_id",
            "user_id",
            "username",
            "transaction_id",
            "amount",
            "net_amount",
            "created_at",
            "account_number",
        )
    )


def _format_currency(amount: Column) -> Column:
    return concat(money_text(amount), lit(CURRENCY_LABEL))
