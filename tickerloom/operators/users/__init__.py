"""Operators for users, bank accounts, searches and chat messages."""
