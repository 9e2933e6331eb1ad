"""General-purpose DataFrame operators with exact results and balanced partitions under key skew."""
