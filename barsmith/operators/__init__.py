"""DataFrame-to-DataFrame operators over daily bars keyed by (symbol, ts)."""
