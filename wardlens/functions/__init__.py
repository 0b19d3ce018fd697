"""Column expressions. Each takes columns or column names and uses only built-in Spark functions."""
