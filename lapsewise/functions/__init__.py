"""Column expressions: exact rounding, calendar arithmetic, text validation and the churn rules."""
