"""Readers, writers and parsers that convert between stored or fetched data and DataFrames."""
