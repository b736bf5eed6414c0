"""Orders, trades, positions and portfolio valuation."""
