"""Column expressions shared by all jobs, implemented using only Spark built-in functions."""
