"""Operators on DataFrames: counts, geo filters and regions, joins, merges, searches, sketches, models."""
