"""Short-term rental listings warehouse: histories, dimensions, fact, marts, analyses, tests."""
