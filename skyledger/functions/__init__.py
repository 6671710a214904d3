"""Column expressions for JSON parsing, timestamps, labels, range checks and geometry."""
