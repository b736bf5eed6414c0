"""Test helpers for building small landing tables from dictionaries."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import TABLES
from tickerloom.sources.warehouse import Warehouse

START = datetime(2024, 6, 10, tzinfo=UTC)
FIRST_DAY = date(2024, 1, 1)

# Defaults for non-nullable columns that a test does not set.
DEFAULTS = {
    "quote_board": {"polled_at": START},
    "history_messages": {"published_at": START},
    "assets": {
        **dict.fromkeys(("name", "sector", "description"), "text"),
        **{"type": "stock", "current_price": 100, "last_updated": START},
    },
    "app_users": {
        **dict.fromkeys(
            ("email", "first_name", "last_name", "phone", "address", "gender"), ""
        ),
        **{
            "username": "someone",
            "is_staff": False,
            "is_active": True,
            "date_joined": START,
        },
    },
    "portfolios": {
        **dict.fromkeys(("name", "description", "investment_goal"), "text"),
        **{"user_id": 1, "risk_tolerance": "low", "target_value": 0},
        **{"created_at": START, "updated_at": START},
    },
    "trades": {
        **{"portfolio_id": 1, "asset_id": 1, "transaction_type": "buy", "quantity": 1},
        **{"price": 100, "total_amount": 0, "transaction_date": START, "notes": ""},
    },
    "bank_accounts": {
        **{
            "user_id": 1,
            "bank_name": "bank",
            "account_name": "holder",
            "account_number": "1",
        },
        **{"is_default": False, "created_at": START, "updated_at": START},
    },
    "cash_txns": {
        **{"user_id": 1, "wallet_id": 1, "type": "withdraw", "status": "pending"},
        **{"payment_method": "bank_transfer", "transaction_id": "OLD"},
        **{
            "amount": 0,
            "fee": 0,
            "net_amount": 0,
            "created_at": START,
            "updated_at": START,
        },
    },
    "bank_statement": {"fetched_at": START},
    "web_requests": {"sent_at": START, "user_id": 1},
    "asset_forms": {"sent_at": START, "user_id": 1, "asset_id": 1},
    "trade_forms": {"sent_at": START, "user_id": 1, "portfolio_id": 1, "asset_id": 1},
}


def write_landing_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append Parquet files to the given tables and create any other missing tables as empty.

    IDs default to 1, 2, ...
    """
    for name in TABLES:
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = _arrow_table(name, tables.get(name, []))
            for file_index in range(files):
                file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
                pq.write_table(table[file_index::files], file)
    return str(data_dir)


def read(data_dir: str, name: str) -> list[dict]:
    """Read a landing table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by `order_by` (default: the first column)."""
    return [row[name] for row in collect_rows(df.orderBy(*order_by or df.columns[:1]))]


def read_latest_commit(
    spark: SparkSession, landing_dir: str, out_dir: str, table: str
) -> DataFrame:
    """Read all rows that the latest commit wrote to a table."""
    version = Warehouse(spark, landing_dir, out_dir).version
    return spark.read.parquet(f"{out_dir}/commits/{version:08d}/tables/{table}")


def minutes_after_start(minutes: float) -> datetime:
    """Return `START` plus the given number of minutes."""
    return START + timedelta(minutes=minutes)


def bars(closes: list[float | None], symbol: str = "AAA") -> list[dict]:
    """Build daily bars for consecutive days starting at `FIRST_DAY`."""
    return [
        {"symbol": symbol, "time": FIRST_DAY + timedelta(days=day), "close": close}
        for day, close in enumerate(closes)
    ]


def message(closes: list[float | None], symbol: str = "AAA", **fields: object) -> dict:
    """Build a price history message with the given closing prices."""
    history = [
        {"time": str(bar["time"]), "close": bar["close"]} for bar in bars(closes)
    ]
    return {
        "payload": json.dumps({"symbol": symbol, "historical_data": history}),
        **fields,
    }


def order(
    action: str, quantity: int, price: object, symbol: str = "NEW", **fields: object
) -> dict:
    """Build a buy or sell request for portfolio 1."""
    trade = {"symbol": symbol, "quantity": quantity, "price": price}
    return {"action": action, "portfolio_id": 1, "trade": trade, **fields}


def withdrawal_request(
    amount: int, offset_minutes: float = 0, **fields: object
) -> dict:
    """Build a request to withdraw to bank account 1."""
    form = {"bank_account_id": 1, "cash": {"amount": amount, "agree_terms": True}}
    return {
        "action": "withdraw",
        "sent_at": minutes_after_start(offset_minutes),
        **form,
        **fields,
    }


def claim(code: str | None, amount: object, user: int = 1, **fields: object) -> dict:
    """Build a deposit verification request."""
    cash = {"transaction_id": code, "amount": amount}
    return {"action": "verify_deposit", "user_id": user, "cash": cash, **fields}


@cache
def _schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLES[name]))


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = _schema(name)
    typed_rows = [
        _coerce_value(
            {schema.names[0]: row_id, **DEFAULTS.get(name, {}), **row},
            pa.struct(schema),
        )
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            name: _coerce_value(item, dtype.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(dtype):
        return [_coerce_value(item, dtype.value_type) for item in value]
    return Decimal(str(value)) if pa.types.is_decimal(dtype) else value
