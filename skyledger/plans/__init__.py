"""Domain-agnostic query patterns that keep partitions balanced under key skew."""
