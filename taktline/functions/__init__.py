"""Column expressions shared by the operators, using only Spark's built-in functions."""
