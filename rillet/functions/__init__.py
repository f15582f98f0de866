"""Column-level functions: every helper returns a Column built from Spark built-ins."""
