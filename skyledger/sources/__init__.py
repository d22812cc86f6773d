"""Data sources and sinks: files, topics, the table store and relational databases."""
