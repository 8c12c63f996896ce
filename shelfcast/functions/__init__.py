"""Column expressions: calendar arithmetic, text parsing, null-safe sums, error metrics, labels."""
