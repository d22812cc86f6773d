"""Aircraft position feeds, live tables, flight history and traffic analytics on Apache Spark."""

__version__ = "0.1.0"
