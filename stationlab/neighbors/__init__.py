"""Exact nearest-neighbor and radius searches between two tables of vectors."""
