"""Operators for wallets, deposits, withdrawals and the underlying bank statement."""
