"""Market data operators for bars, quotes, history messages, indicators and assets."""
