"""Generic operators on DataFrames: type-2 history, as-of lookups, grouping helpers, joins, data tests."""
