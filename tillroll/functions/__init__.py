"""Column expressions for the log's values: text, numbers and dates."""
