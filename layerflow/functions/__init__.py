"""Column expressions and small DataFrame helpers that use only Spark built-in functions."""
