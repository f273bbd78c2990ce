"""Relational operators of the warehouse: normalize, dedupe, counts, maintenance, checks."""
