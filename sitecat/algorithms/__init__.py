"""Skew-tolerant joins, window functions, searches and graph algorithms."""
