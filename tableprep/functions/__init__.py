"""Column expressions for timestamps, text, numbers and CSV records, using Spark's built-in functions."""
