"""Column expressions shared by every job, using only built-in Spark functions."""
