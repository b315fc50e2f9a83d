"""Column expressions for rounding, timezone-naive timestamps, text, CSV parsing and geometry."""
