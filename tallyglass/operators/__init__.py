"""Batch jobs, one module per subject area. `sql/` holds the equivalent DuckDB queries used by the tests."""
