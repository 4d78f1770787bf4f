"""Column expressions: dates, labels and cleaning rules."""
