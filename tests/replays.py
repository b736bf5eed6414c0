"""Reference implementations of the sequential business rules, processing one request at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import query
from tests.tables import read
from tickerloom.plans import assets_sql, deposits_sql, orders_sql, users_sql


def read_ordered_requests(data_dir: str) -> list[dict]:
    """Return requests deduplicated by ID and sorted by `sent_at`, then `request_id`."""
    requests_by_id = {row["request_id"]: row for row in read(data_dir, "web_requests")}
    return sorted(
        requests_by_id.values(), key=lambda row: (row["sent_at"], row["request_id"])
    )


class ReferenceLedger:
    """Tracks cash per user, plus shares held, shares bought and cost per portfolio and symbol."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.users = read(data_dir, "app_users")
        self.cash = Counter(
            {user["user_id"]: user["balance"] or 0 for user in self.users}
        )
        self.credited, self.booked = Counter(), Counter()
        self.held = Counter()
        self.bought = Counter()
        self.spent = Counter()
        symbols = {
            asset["asset_id"]: asset["symbol"] for asset in read(data_dir, "assets")
        }
        for trade in read(data_dir, "trades"):
            if trade["asset_id"] in symbols:
                position = trade["portfolio_id"], symbols[trade["asset_id"]]
                self._trade(
                    position,
                    trade["transaction_type"],
                    trade["quantity"],
                    trade["price"],
                )

    def post_deposits(self) -> None:
        for claim in self._rows(deposits_sql.POST_DEPOSITS):
            self.cash[claim["user_id"]] += claim["credited"]
            self.credited[claim["user_id"]] += claim["credited"]

    def settle_orders(self) -> list[dict]:
        orders = self._rows(
            f"WITH {orders_sql.ORDERS} FROM checked ORDER BY sent_at, request_id"
        )
        return [self._settle(order) for order in orders]

    def net_worth(self) -> list[dict]:
        assets = read(self.data_dir, "assets") + self._rows(
            assets_sql.ENSURE_ORDERED_ASSETS
        )
        prices = {asset["symbol"]: asset["current_price"] for asset in assets}
        owners = {
            row["portfolio_id"]: row["user_id"]
            for row in read(self.data_dir, "portfolios")
        }
        cost, market_value = Counter(), Counter()
        for position, quantity in self.held.items():
            shares_bought = self.bought[position]
            avg_cost = (
                _round_money(self.spent[position] / shares_bought)
                if shares_bought > 0
                else 0
            )
            cost[owners.get(position[0])] += quantity * avg_cost
            market_value[owners.get(position[0])] += quantity * prices[position[1]]
        return [
            {
                "user_id": user_id,
                "credited": _round_money(self.credited[user_id]),
                "booked_orders": self.booked[user_id],
                "cash": _round_money(self.cash[user_id]),
                "total_cost": _round_money(cost[user_id]),
                "total_value": _round_money(market_value[user_id]),
                "net_worth": _round_money(self.cash[user_id] + market_value[user_id]),
            }
            for user_id in (row["user_id"] for row in self.users)
        ]

    def _settle(self, order: dict) -> dict:
        user_id = order["user_id"]
        side = order["side"]
        amount = order["total_amount"]
        position = order["portfolio_id"], order["symbol"]
        result = {"request_id": order["request_id"], "user_id": user_id}
        if order["reject_reason"]:
            return {
                **result,
                "outcome": "invalid",
                "cash_after": None,
                "holding_after": None,
            }
        if side == "buy" and self.cash[user_id] < amount:
            outcome = "no_cash"
        elif side == "sell" and self.held[position] < order["quantity"]:
            outcome = "no_shares"
        else:
            outcome = "booked"
            self.booked[user_id] += 1
            self.cash[user_id] += -amount if side == "buy" else amount
            self._trade(position, side, order["quantity"], order["price"])
        balances = {
            "cash_after": _round_money(self.cash[user_id]),
            "holding_after": self.held[position],
        }
        return {**result, "outcome": outcome, **balances}

    def _trade(self, position: tuple, side: str, quantity: int, price: Decimal) -> None:
        self.held[position] += quantity if side == "buy" else -quantity
        if side == "buy":
            self.bought[position] += quantity
            self.spent[position] += quantity * price

    def _rows(self, sql: str) -> list[dict]:
        return query(self.data_dir, sql).to_pylist()


class ReferenceCashProcessor:
    """In-memory reference implementation of the cash processing pipeline."""

    COUNTS = ("queued", "rejected", "approved", "uncovered", "notices", "cash_rows")

    def __init__(self, data_dir: str) -> None:
        self.cash = {
            user["user_id"]: user["balance"] or 0
            for user in read(data_dir, "app_users")
        }
        accounts = read(data_dir, "bank_accounts")
        self.accounts = {(row["user_id"], row["bank_account_id"]) for row in accounts}
        claim_results = query(data_dir, deposits_sql.POST_DEPOSITS).to_pylist()
        failure_outcomes = ("incomplete", "not_found", "mismatch")
        self.paid_claims = {
            row["request_id"]: row["code"]
            for row in claim_results
            if row["outcome"] not in failure_outcomes
        }
        self.rows, self.done = [], defaultdict(Counter)

    def run(self, requests: list[dict], new_txns: list[dict]) -> None:
        self.rows += new_txns
        decisions = {}
        for request in requests:
            if request["request_id"] in self.paid_claims:
                self._credit(request)
            elif request["action"] in ("approve", "reject"):
                decisions.setdefault(request["cash_txn_id"], request["action"])
        for request in requests:
            if request["action"] == "withdraw" and request["cash"]:
                self._queue(request)
        reviewed_txns = [
            row for row in self.rows if row.get("cash_txn_id", "new") in decisions
        ]
        for row in sorted(
            reviewed_txns, key=lambda row: (row["created_at"], row["cash_txn_id"])
        ):
            if row["status"] == "pending" and row["user_id"] in self.cash:
                self._decide(row, decisions[row["cash_txn_id"]])
        self._notify()

    def summary(self) -> list[dict]:
        for row in self.rows:
            is_pending_withdrawal = (row["type"], row["status"]) == (
                "withdraw",
                "pending",
            )
            self.done[row["user_id"]].update(
                cash_rows=1, due=row["amount"] * is_pending_withdrawal
            )
        return [
            {
                "user_id": user_id,
                "credited": _round_money(self.done[user_id]["credited"]),
                **{name: self.done[user_id][name] for name in self.COUNTS},
                "pending_withdraw_sum": _round_money(self.done[user_id]["due"]),
                "balance": _round_money(balance),
            }
            for user_id, balance in self.cash.items()
        ]

    def _add(self, request: dict, **fields: object) -> None:
        base_fields = {
            "user_id": request["user_id"],
            "amount": request["cash"]["amount"],
            "notes": None,
        }
        self.rows.append({**base_fields, "created_at": request["sent_at"], **fields})

    def _credit(self, claim: dict) -> None:
        code = self.paid_claims[claim["request_id"]]
        if all(row.get("transaction_id") != code for row in self.rows):
            self._add(claim, type="deposit", status="completed", transaction_id=code)
            self.cash[claim["user_id"]] += claim["cash"]["amount"]
            self.done[claim["user_id"]]["credited"] += claim["cash"]["amount"]

    def _queue(self, request: dict) -> None:
        user_id = request["user_id"]
        amount = request["cash"]["amount"] or 0
        owns_account = (user_id, request["bank_account_id"]) in self.accounts
        is_valid_amount = (
            amount % 1 == 0 and 100_000 <= amount <= self.cash.get(user_id, 0) - 50_000
        )
        is_duplicate = any(
            (row["type"], row["user_id"], row["amount"])
            == ("withdraw", user_id, amount)
            and 0 <= (request["sent_at"] - row["created_at"]).total_seconds() <= 300
            for row in self.rows
        )
        if (
            owns_account
            and request["cash"]["agree_terms"]
            and is_valid_amount
            and not is_duplicate
        ):
            self._add(request, type="withdraw", status="pending")
            self.done[user_id]["queued"] += 1

    def _decide(self, row: dict, decision: str) -> None:
        user_id = row["user_id"]
        delta = {"deposit": row["net_amount"], "withdraw": -row["amount"]}.get(
            row["type"], 0
        )
        has_funds = row["type"] != "withdraw" or self.cash[user_id] + delta >= 0
        outcome = (
            "rejected"
            if decision == "reject"
            else "approved" if has_funds else "uncovered"
        )
        self.cash[user_id] += delta * (outcome == "approved")
        self.done[user_id][outcome] += 1
        row.update(
            status="completed" if outcome == "approved" else "failed",
            completed_at="now",
        )

    def _notify(self) -> None:
        pending_notices = defaultdict(list)
        for row in self.rows:
            is_final = {"failed": True, "completed": row.get("completed_at")}.get(
                row["status"]
            )
            is_notified = "đã thông báo" in (row["notes"] or "").lower()
            if row["type"] == "withdraw" and is_final and not is_notified:
                pending_notices[row["user_id"], row["status"]].append(row)
        for (user_id, _), rows in pending_notices.items():
            for row in rows[:5]:
                row["notes"] = "đã thông báo"
                self.done[user_id]["notices"] += 1


def replay_account_changes(
    data_dir: str,
) -> tuple[dict[int, set], dict[int, int | None]]:
    """Replay all requests and return each user's bank accounts and default account."""
    user_accounts = defaultdict(set)
    default_accounts = {}
    owners = {}
    existing_accounts = read(data_dir, "bank_accounts")
    for account in sorted(
        existing_accounts, key=lambda row: (row["updated_at"], row["bank_account_id"])
    ):
        user_accounts[account["user_id"]].add(account["bank_account_id"])
        if account["is_default"]:
            default_accounts[account["user_id"]] = account["bank_account_id"]
    validation_results = query(data_dir, users_sql.VALIDATE_BANK_ACCOUNTS).to_pylist()
    valid_save_ids = {
        row["request_id"] for row in validation_results if row["reject_reason"] is None
    }
    cash_txns = read(data_dir, "cash_txns")
    accounts_in_use = {
        row["bank_account_id"] for row in cash_txns if row["status"] == "pending"
    }

    for request in read_ordered_requests(data_dir):
        user_id = request["user_id"]
        account = request["bank_account_id"]
        action = request["action"]
        if (
            request["request_id"] in valid_save_ids
            and owners.setdefault(account, user_id) == user_id
        ):
            is_default = request["account"]["is_default"] or not user_accounts[user_id]
            user_accounts[user_id].add(account)
        elif action == "account_default" and account in user_accounts[user_id]:
            is_default = True
        elif (
            action == "account_delete"
            and account in user_accounts[user_id] - accounts_in_use
        ):
            is_default = False
            user_accounts[user_id].remove(account)
        else:
            continue
        if is_default or default_accounts.get(user_id) == account:
            default_accounts[user_id] = account if is_default else None
    return user_accounts, default_accounts


def _round_money(amount: Decimal | int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
