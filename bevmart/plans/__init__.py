"""The warehouse model, its loads, reports and quality checks."""
