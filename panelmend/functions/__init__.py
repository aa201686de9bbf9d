"""Column expressions for cleaning individual values. All are native Spark expressions and preserve nulls."""
