"""Profiling and data-quality checks for any set of tables."""
