"""Column expressions for period labels, timezone-naive timestamps and amounts."""
