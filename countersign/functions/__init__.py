"""Column expressions for row-level business rules, using only built-in Spark functions."""
