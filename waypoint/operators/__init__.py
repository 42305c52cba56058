"""Reusable relational operators: ordered numbering, temporal joins, checks."""
