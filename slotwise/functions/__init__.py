"""Column expressions: Unicode whitespace, time-of-day parsing and resource
tokens, built from Spark's own functions."""
