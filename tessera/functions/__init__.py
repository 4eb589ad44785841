"""Column expressions and per-row helpers."""
