"""Random test tables sampled from small pools of edge-case values, so that ties are frequent.

All names, addresses, account numbers, chat messages and malformed payloads are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

SYMBOLS = [
    "AAA",
    "BBB",
    "CCCC",
    "aaa",
    "ĐỎ",
    " AAA",
    "",
    'A,"B\n',
    "NEW",
    "ELEVENCHARS",
    "𝐀B",
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.4,
    300.0,
    1.005,
    2.5,
    12345.678,
    25000.0,
    1e14,
]
MONEY = ["0", "0.50", "1.50", "-20.00", "10.01", "99.99", "1000", "2500.50"]
CASH_AMOUNTS = [
    "50000",
    "49999",
    "100000",
    "100999.99",
    "101000",
    "150000",
    "150001",
    "-5",
    "4000001",
]
CODES = [
    "DEP1",
    "DEP2",
    "DEP3",
    "DEP12",
    "dep1",
    "X",
    "P1",
    "DEP1 ",
    "đ𝐀",
    "A B",
    "DEP4",
    "DEP5",
]
NAMES = [
    "",
    " ",
    "ab",
    " abc\xa0",
    "Dài hạn Growth 7",
    "Qua",
    "x" * 101,
    "𝐀" * 100,
    "100%_",
]
EMAILS = [
    "",
    "a@x.test",
    " A@X.test",
    "b@x.test",
    "b@y.test",
    "user1@z.test",
    "@x.test",
    "plain",
]
NOTES = ["", "x" * 20, "𝐀" * 21, "ĐÃ THÔNG BÁO", "Từ chối: hết hạn", "từ chối"]
BANKS = ["alpha", "beta", "other", " other ", "", "\u3000"]
ACCOUNT_NUMBERS = ["001", "0-01", "1", " 77\t", "7 7", "٣", "", "5", "6", "7", "12\n3"]
DATES = ["2024-06-05", "2024-02-30", "2024-6-5", "2024-06-05\n", "0000-01-01", "", None]
CHAT_MESSAGES = [
    "giá aaa và BBB, AAA",
    "cccc_ 𝐀AAA AAÁ",
    "VN-Index?",
    "xin chào",
    "",
    None,
]
REPLIES = ["* a", "\xa0**b**\n c\u3000", "***", "\x85", "", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "busy",
    "[]",
    "{}",
    '[{"symbol": "AAA"}]',
    "{'symbol': 'AAA'}",
    '{"symbol": "AAA"} and more',
    '{"symbol": "AAA"},{"symbol": "BBB"}',
    '{"symbol": "AAA"}]}',
    '{"symbol": "AAA", "vol": 1, "historical_data": [{"time": "2024-01-01"}',
    '{"symbol": "AAA", "historical_data": [{"time": "2024-01-01", "open": 1 2}], "vol": 1}',
    '{"symbol": "AAA", "historical_data": {"time": "2024-01-01"}, "vol": 3}',
    '{"symbol": "AAA", "historical_data": [{"time": 1717718400}], "ceiling": "12", "floor": [1]}',
    '{"historical_data": [7, null, "x", [1], {"time": "2024-01-02", "open": "1", "close": 2}],'
    ' "symbol": "ODD", "vol": 5}',
]
# Tokens that only lenient parsers accept as numbers, and strings that look like bar objects.
MISLEADING_PAYLOADS = [
    *[
        f'{{"symbol": "J", "vol": {token}}}'
        for token in ("+INF", "-INF", "Infinity", '"Infinity"')
    ],
    json.dumps(
        {"symbol": 'IN"F\\', "historical_data": [json.dumps({"time": "2024-01-01"})]}
    ),
    json.dumps({"symbol": "INF", "historical_data": [str({"time": "2024-01-01"})]}),
]
# Timestamps around the local and UTC midnights used as report cutoffs.
TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC) + timedelta(microseconds=offset)
    for parts in [
        (2022, 5, 5),
        (2023, 12, 31, 17),
        (2024, 1, 1, 17),
        (2024, 3, 15, 4),
        (2024, 6, 1),
        (2024, 6, 27, 17),
        (2024, 6, 28),
        (2024, 6, 30, 17),
    ]
    for offset in (-1, 0, 1)
]
ACTION_WEIGHTS = {
    **dict.fromkeys(("buy", "sell", "deposit", "withdraw", "account_save"), 8),
    **dict.fromkeys(("verify_deposit", "approve", "account_delete"), 4),
    **dict.fromkeys(("account_default", "portfolio_save", "login"), 2),
    **dict.fromkeys(("reject", "chat", "search", "quote"), 1),
    "portfolio_delete": 0.2,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every landing table."""
    generator = _RowGenerator(seed)
    requests = [generator.request(request_id) for request_id in range(-5, 2500)]
    tables = {
        "listings": [generator.listing() for _ in range(12)],
        "daily_bars": [
            bar for symbol in [None, *SYMBOLS[:8]] for bar in generator.history(symbol)
        ],
        "quote_board": [generator.board_row() for _ in range(30)],
        "history_messages": [
            {"published_at": generator.choice(TIMESTAMPS[-9:]), "payload": payload}
            for payload in [
                *(generator.payload() for _ in range(14)),
                *MALFORMED_PAYLOADS,
            ]
        ],
        "assets": [generator.asset(symbol) for symbol in SYMBOLS[:7]],
        "app_users": [generator.user(user_id) for user_id in range(1, 21)],
        "portfolios": [
            generator.portfolio(portfolio_id) for portfolio_id in range(1, 31)
        ],
        "trades": [generator.trade() for _ in range(400)],
        "bank_accounts": [
            generator.stored_account(account_id)
            for account_id in range(1, 31)
            if account_id % 7
        ],
        "cash_txns": [generator.cash_txn(index) for index in range(150)],
        "bank_statement": [generator.page() for _ in range(12)],
        "web_requests": requests + generator.choices(requests, k=200),
    }
    generator.shuffle(tables["web_requests"])
    generator.shuffle(tables["daily_bars"])
    tables["history_messages"] += [
        {"payload": payload} for payload in MISLEADING_PAYLOADS
    ]
    tables["asset_forms"] = [generator.asset_form() for _ in range(150)]
    tables["trade_forms"] = [generator.trade_form() for _ in range(400)]
    return tables


class _RowGenerator(random.Random):
    """Random row generator. Portfolio and account n belong to user `owner(n)`; id 1 is the hot key."""

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def some_id(self, max_id: int) -> int:
        return 1 if self.random() < 0.33 else self.randint(1, max_id)

    def soon(self) -> datetime:
        offset = timedelta(
            minutes=self.randint(0, 40), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2024, 6, 9, 23, 45, tzinfo=UTC) + offset

    def owner(self, record_id: int) -> int:
        return (record_id - 1) % 22 + 1

    def listing(self) -> dict:
        return {
            "ticker": self.maybe(self.choice(SYMBOLS)),
            "organ_name": self.maybe(self.choice(NAMES)),
            "industry_name": self.choice([None, "", "Banks", "Banks", "y" * 51]),
        }

    def history(self, symbol: str | None) -> list[dict]:
        day = self.choice([date(2019, 12, 1), date(2024, 1, 1), date(2024, 5, 1)])
        close, rows = 100.0, []
        price_changes = self.choice(
            [[-2, -1, 0, 1, 2], [0, 1, 3], [0] * 12 + [-0.25], [-3, -1, 0.5]]
        )
        for _ in range(self.choice([1, 4, 5, 30, 90, 90])):
            day += timedelta(days=self.choice([0, 1, 1, 1, 3]))
            close += self.choice(price_changes)
            reported_close = (
                close if self.random() < 0.96 else self.choice([None, math.nan])
            )
            other_fields = {
                name: self.choice(NUMBERS) for name in ("open", "high", "low", "volume")
            }
            rows.append(
                {
                    "symbol": symbol,
                    "time": self.maybe(day, 0.98),
                    "close": reported_close,
                    **other_fields,
                }
            )
        return rows

    def payload(self) -> str:
        bars = self.history(None)
        for bar in bars:
            edge_case_time = self.choice([*DATES, 1717718400, "171771840", 17177184000])
            bar["time"] = str(bar["time"]) if self.random() < 0.95 else edge_case_time
        self.shuffle(bars)
        quote = {
            name: self.choice(NUMBERS) for name in ("current_price", "ceiling", "vol")
        }
        symbol = self.maybe(self.choice(SYMBOLS[:6]))
        message = json.dumps(
            {"symbol": symbol, **quote, "historical_data": self.maybe(bars)}
        )
        return message.replace("Infinity", "1e999", 1)

    def board_row(self) -> dict:
        limits = {
            name: self.choice(NUMBERS) for name in ("ceiling", "floor", "ref_price")
        }
        match = {name: self.choice(NUMBERS) for name in ("match_price", "match_vol")}
        return {
            "polled_at": self.choice(TIMESTAMPS[-4:]),
            "listing": self.maybe(
                {"symbol": self.maybe(self.choice(SYMBOLS)), **limits}
            ),
            "match": self.maybe(match),
        }

    def asset(self, symbol: str) -> dict:
        return {
            "symbol": symbol,
            "name": self.choice(NAMES),
            "type": self.choice(["stock", "bond", "Stock"]),
            "sector": self.choice(NAMES),
            "current_price": self.choice(MONEY),
        }

    def user(self, user_id: int) -> dict:
        return {
            "username": f"user{user_id}",
            "email": self.choice([*EMAILS[:4], *[f"u{user_id}@x.test"] * 6]),
            **{name: self.choice(NAMES[:5]) for name in ("first_name", "last_name")},
            "profile_picture": self.choice([None, "", "me.png"]),
            "profile_picture_url": self.choice([None, "", "https://x.test/me.png"]),
            "external_id": self.choice([None, None, "", "id1", "id2"]),
            "last_login": self.maybe(self.choice(TIMESTAMPS), 0.5),
            "wallet_id": self.maybe(self.randint(1, 60), 0.8),
            "balance": (
                "200000"
                if user_id == 1
                else self.maybe(self.choice([*MONEY, *CASH_AMOUNTS]))
            ),
        }

    def portfolio(self, portfolio_id: int) -> dict:
        return {
            "user_id": self.owner(portfolio_id),
            "name": self.choice([*NAMES, "DÀI qua"]),
            "risk_tolerance": self.choice(["low", "high", "wild"]),
            "target_value": self.choice(MONEY),
        }

    def trade(self) -> dict:
        return {
            "portfolio_id": self.choice([self.some_id(25)] * 20 + [99]),
            "asset_id": self.some_id(8),
            "transaction_type": self.choice(
                ["buy", "buy", "buy", "sell", "SELL", "Buy"]
            ),
            "quantity": self.choice([-1, 0, 1, 1, 2, 3, 10]),
            **{name: self.choice(MONEY) for name in ("price", "total_amount")},
            "transaction_date": self.choice(TIMESTAMPS),
            "notes": self.choice(NOTES),
        }

    def account(self) -> dict:
        return {
            "bank_name": self.choice([*BANKS, "alpha", "beta"]),
            "other_bank_name": self.choice([None, "", " ", "Gamma"]),
            "account_name": self.choice(["Holder"] * 9 + [" "]),
            "account_number": self.choice(ACCOUNT_NUMBERS),
            "is_default": self.random() < 0.3,
        }

    def stored_account(self, account_id: int) -> dict:
        timestamps = {
            name: self.choice(TIMESTAMPS[:2]) for name in ("created_at", "updated_at")
        }
        return {
            "bank_account_id": account_id,
            "user_id": self.owner(account_id),
            **self.account(),
            **timestamps,
        }

    def cash_txn(self, index: int) -> dict:
        return {
            "user_id": self.some_id(22),
            "bank_account_id": self.maybe(self.randint(2, 40), 0.2),
            "type": self.choice(["deposit", "withdraw", "withdraw", "refund"]),
            "status": self.choice(
                ["pending", "pending", "completed", "failed", "Pending"]
            ),
            "payment_method": self.choice(["bank_transfer", "momo", "cash"]),
            "transaction_id": CODES[index + 1] if index < 3 else f"OLD{index}",
            "notes": self.maybe(self.choice(NOTES)),
            **{
                name: self.choice([*CASH_AMOUNTS, *MONEY])
                for name in ("amount", "fee", "net_amount")
            },
            "created_at": self.choice([self.soon(), self.choice(TIMESTAMPS)]),
            "updated_at": self.choice(TIMESTAMPS[:3]),
            "completed_at": self.maybe(self.choice(TIMESTAMPS[:3])),
        }

    def page(self) -> dict:
        def make_statement_line() -> dict:
            prefix = self.choice(["", "", "", " \t", "\xa0", "from ", "𝐀"])
            description = (
                prefix + self.choice(CODES) + self.choice(["", " 5 x", "\u3000x", ","])
            )
            return {
                "description": self.maybe(description),
                "amount": self.maybe(self.choice(CASH_AMOUNTS[1:5])),
            }

        return {
            "data": self.maybe(
                [self.maybe(make_statement_line()) for _ in range(self.randint(0, 5))]
            )
        }

    def request(self, request_id: int) -> dict:
        [action] = self.choices(list(ACTION_WEIGHTS), list(ACTION_WEIGHTS.values()))
        record_id = self.some_id(44)
        return {
            "request_id": request_id,
            "sent_at": self.soon(),
            "action": action,
            "user_id": self.maybe(self.owner(record_id))
            or self.maybe(self.some_id(22), 0.7),
            "portfolio_id": self.maybe(record_id, 0.97),
            "bank_account_id": self.maybe(
                record_id, 0.6 if action == "deposit" else 0.97
            ),
            "cash_txn_id": self.maybe(self.randint(1, 160)),
            "trade": self.maybe(self.order(), 0.98),
            "cash": self.maybe(self.payment(), 0.98),
            "account": self.maybe(
                {**self.account(), "is_default": self.maybe(request_id % 9 == 0)}
            ),
            "portfolio": self.maybe(self.portfolio_form()),
            "profile": self.maybe(self.profile()),
            "message": self.choice(
                CHAT_MESSAGES if action == "chat" else [None, "a", "Ài h", *SYMBOLS]
            ),
            "reply": self.choice(REPLIES),
        }

    def order(self) -> dict:
        return {
            "symbol": self.maybe(self.choice(SYMBOLS), 0.98),
            "quantity": self.choice([None, 0, 1, 1, 2, 3, 10, 50, 2**31 - 1]),
            "price": self.maybe(self.choice(MONEY)),
            "transaction_date": self.choice(DATES),
        }

    def payment(self) -> dict:
        return {
            "amount": self.maybe(
                self.choice([*CASH_AMOUNTS, *["100000"] * 9, "0.99"]), 0.95
            ),
            "payment_method": self.choice(
                [None, "cash", "momo", *["bank_transfer"] * 4]
            ),
            "transaction_id": self.maybe(self.choice(["", *CODES])),
            "agree_terms": self.maybe(self.random() < 0.95, 0.95),
        }

    def portfolio_form(self) -> dict:
        return {
            "name": self.maybe(self.choice(NAMES)),
            "target_value": self.maybe(self.choice(MONEY)),
            "risk_tolerance": self.choice([None, "low", "wild"]),
        }

    def profile(self) -> dict:
        return {
            "sub": self.choice([None, "", *[f"id{i}" for i in range(12)]]),
            "email": self.maybe(self.choice([*EMAILS, f"u{self.some_id(20)}@x.test"])),
            **{
                name: self.choice([None, *NAMES[:5]])
                for name in ("given_name", "family_name", "picture")
            },
        }

    def form(self, **fields: object) -> dict:
        return {
            "sent_at": self.soon(),
            "user_id": self.maybe(self.some_id(22), 0.97),
            **fields,
        }

    def asset_form(self) -> dict:
        asset = self.asset(self.choice([*SYMBOLS, "N1", "N2", "N3\xa0", "N3"]))
        asset = {name: self.maybe(value, 0.97) for name, value in asset.items()}
        return self.form(asset_id=self.some_id(12), asset=self.maybe(asset, 0.97))

    def trade_form(self) -> dict:
        trade = self.trade()
        day = self.choice([*DATES[:-1], *["2024-03-10", "2023-12-31"] * 9])
        time = self.choice(
            ["T24:00", " 02:30", "T02:30:00", "T2:30", *["T02:30", "T23:59"] * 9]
        )
        large_trade_overrides = (
            {"quantity": 2**31 - 1, "price": "5000"} if self.random() < 0.03 else {}
        )
        fields = {
            name: trade[name]
            for name in ("transaction_type", "quantity", "price", "notes")
        }
        fields |= {"transaction_date": day + time, **large_trade_overrides}
        return self.form(
            **{
                name: self.maybe(trade[name], 0.97)
                for name in ("portfolio_id", "asset_id")
            },
            trade=self.maybe(
                {name: self.maybe(value, 0.97) for name, value in fields.items()}
            ),
        )
