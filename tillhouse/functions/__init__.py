"""Column expressions shared by the models. All use only built-in Spark functions."""
