"""Spark jobs that turn extracts of care sites, shifts and offers into a clean, geocoded map."""

__version__ = "0.1.0"
