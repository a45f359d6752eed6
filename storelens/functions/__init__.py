"""Column expressions shared by all operators. They use built-in Spark functions only."""
