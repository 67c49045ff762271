"""Column expressions for exact monetary arithmetic, UTC dates, safe parsing and string cleanup."""
