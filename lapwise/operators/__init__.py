"""Domain-independent DataFrame operators that give exact results on heavily skewed data."""
