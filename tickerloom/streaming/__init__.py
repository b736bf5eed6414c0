"""Structured Streaming queries that keep warehouse tables current."""
