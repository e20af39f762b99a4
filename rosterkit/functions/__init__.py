"""Column expressions: clock times, calendar rules, category labels and day masks."""
