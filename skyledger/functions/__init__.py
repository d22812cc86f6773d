"""Column expressions. All except those in `polylines` use only built-in Spark functions."""
