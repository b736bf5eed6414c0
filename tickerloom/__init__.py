"""Market indicators, portfolio accounting and cash-ledger jobs for a stock portfolio service."""

__version__ = "0.1.0"
